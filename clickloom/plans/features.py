"""The feature job, and the feature sets that models are trained on.

The job saves the base table, numeric blocks and sparse design matrix as tables in one folder.
``instance_id`` is not unique, so each row gets a surrogate key, ``row_id``, when the base table is
written. All other tables are derived from the saved base table and joined on that key, never by
position. They share the base table's bucketing, so training can join them without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.labels import label_or_sentinel
from clickloom.models.vectors import FeatureSet, SparseBlock
from clickloom.operators.categories import COLUMN
from clickloom.operators.lookups import validate_matching_keys
from clickloom.operators.rates import PERIOD
from clickloom.operators.sparse import (
    INDEX,
    INDICES,
    VALUES,
    WIDTH,
    DesignMatrix,
    VectorSegment,
    concat_segments,
)
from clickloom.operators.tokens import TOKEN_COUNTS, TOKEN_INDICES
from clickloom.plans import recipes
from clickloom.plans.base_table import BASE_ROLES, base_table
from clickloom.plans.blocks import BLOCKS
from clickloom.plans.designs import (
    BASELINE_INPUTS,
    build_baseline_design,
    build_category_design,
    build_tag_design,
)
from clickloom.schema import ID, LABEL, ROW_ID, TAGS
from clickloom.session import map_concurrently, setting, get_shuffle_partitions
from clickloom.sources.folders import BucketSpec, Folder
from clickloom.sources.parts import copartitioned_joins, materialize_partitions
from clickloom.sources.scratch import (
    passing_scratch,
    eager_shuffle_cleanup,
    materialize_as_table,
)

ROW_KEY = (ROW_ID, ID)

BASE_STAGE = "base"
DESIGN_STAGE = "design"
BASE_FEATURES = BASE_ROLES.numeric + BASE_ROLES.flags

ALL_STAGES = (DESIGN_STAGE, *BLOCKS)
NUMERIC_STAGES = ("codes", "exposure", "frequency", "hour_bands")
MODEL_STAGES = (DESIGN_STAGE, *NUMERIC_STAGES)

# Use one bucket per shuffle partition, unless buckets would hold fewer rows than this.
MIN_ROWS_PER_BUCKET = 32_000
# When enabled, Spark uses a bucketed scan only for joins and aggregations on the bucket key.
AUTO_BUCKETED_SCAN = "spark.sql.sources.bucketing.autoBucketedScan.enabled"


def build_features(
    log_df: DataFrame,
    folder: Folder,
    stages: Sequence[str] = ALL_STAGES,
    zone: str = "UTC",
) -> Folder:
    """Save the base table and the given stages for a ``union_logs`` log, skipping saved stages.

    Each stage's materialized data and shuffle files are released as soon as it is saved.
    """
    spark = folder.spark
    folder.claim(log_df, zone=zone)
    if not folder.has(BASE_STAGE):
        target_buckets = math.ceil(log_df.count() / MIN_ROWS_PER_BUCKET) or 1
        bucket_spec = BucketSpec(
            ROW_ID, min(target_buckets, get_shuffle_partitions(spark))
        )
        with eager_shuffle_cleanup(spark):
            folder.save_bucketed(
                BASE_STAGE, lambda: _with_row_ids(base_table(log_df, zone)), bucket_spec
            )
    base_df = folder.read(BASE_STAGE)
    buckets = folder.buckets(BASE_STAGE)

    def build_stage(stage: str) -> None:
        with passing_scratch(spark):
            if stage == DESIGN_STAGE:
                save_design(base_df, folder, ROW_KEY, buckets)
            else:
                build_block = partial(BLOCKS[stage], base_df, ROW_KEY, buckets)
                folder.save_bucketed(stage, build_block, buckets, in_place=True)

    with eager_shuffle_cleanup(spark), setting(spark, AUTO_BUCKETED_SCAN, "false"):
        map_concurrently(spark, build_stage, stages)
    return folder


def save_design(
    base_df: DataFrame,
    folder: Folder,
    keep_columns: Sequence[str],
    buckets: BucketSpec | None = None,
) -> DesignMatrix:
    """Save the baseline design matrix together with its feature table, and read them back.

    Without ``buckets``, the input is temporarily materialized by partition to avoid shuffling it.
    """
    spark = folder.spark

    def encode_and_save_features(
        staging: Folder, stored_df: DataFrame, bucket_spec: BucketSpec
    ) -> DataFrame:
        design = build_baseline_design(stored_df, buckets=bucket_spec)
        staging.save("features", lambda: design.features)
        return design.rows.select(*keep_columns, INDICES)

    def write_design(staging: Folder) -> None:
        if buckets:
            encoded_df = encode_and_save_features(staging, base_df, buckets)
            staging.save_bucketed("rows", lambda: encoded_df, buckets, in_place=True)
        else:
            input_df = base_df.select(*dict.fromkeys([*keep_columns, *BASELINE_INPUTS]))
            with passing_scratch(spark), eager_shuffle_cleanup(
                spark
            ), copartitioned_joins(spark):
                encoded_df = encode_and_save_features(
                    staging, *materialize_partitions(input_df)
                )
                staging.save("rows", lambda: encoded_df)

    folder.publish(DESIGN_STAGE, write_design)
    return load_design(folder)


def load_design(folder: Folder) -> DesignMatrix:
    features = (folder / DESIGN_STAGE).read("features")
    return DesignMatrix(
        (folder / DESIGN_STAGE).read("rows"), features, features.count()
    )


def load_features(
    folder: Folder, stages: Sequence[str] = MODEL_STAGES, carry: Sequence[str] = ()
) -> FeatureSet:
    """Load the base table's nine numeric features and the given saved stages.

    Raises if a stage's row keys do not exactly match the base table's. ``carry`` lists base
    columns to pass through in addition to the ids and the label.
    """
    tables = {
        BASE_STAGE: folder.read(BASE_STAGE).selectExpr(
            *ROW_KEY, *carry, LABEL, *BASE_FEATURES
        )
    }
    sparse_blocks = []
    for stage in stages:
        if stage == DESIGN_STAGE:
            design = load_design(folder)
            tables[stage] = design.rows
            sparse_blocks.append(build_indicator_block(design))
        else:
            tables[stage] = folder.read(stage)
    validate_matching_keys(tables, ROW_KEY)
    stage_dfs = [tables[stage].drop(ID) for stage in stages]
    numeric_columns = [*BASE_FEATURES, *_columns(stage_dfs, without=(ROW_ID, INDICES))]
    return FeatureSet(
        tables[BASE_STAGE],
        numeric_columns,
        sparse_blocks,
        stage_dfs,
        folder.buckets(BASE_STAGE),
    )


def assemble_matrix(features: FeatureSet) -> DataFrame:
    """Assemble one sparse vector per row: the sparse blocks followed by the numeric features."""
    segments = [
        VectorSegment.sparse(block.width, block.indices, block.counts)
        for block in features.sparse
    ]
    matrix = concat_segments(
        features.rows, [*segments, VectorSegment.numeric(features.numeric)]
    )
    return matrix.select(*features.carried, WIDTH, INDICES, VALUES)


def build_category_and_tag_features(log_df: DataFrame, zone: str = "UTC") -> FeatureSet:
    """Combine six numeric columns with the selected one-hot features and selected tag counts."""
    tag_design = build_tag_design(base_table(log_df, zone))
    category_design = build_category_design(tag_design.rows)
    features_df = category_design.rows.selectExpr(
        ID, LABEL, *BASE_ROLES.numeric, INDICES, TOKEN_INDICES, TOKEN_COUNTS
    )
    sparse_blocks = [
        build_indicator_block(category_design),
        SparseBlock(TOKEN_INDICES, tag_design.width, TOKEN_COUNTS),
    ]
    return FeatureSet(features_df, BASE_ROLES.numeric, sparse_blocks)


def build_recipe_features(log_df: DataFrame, zone: str = "UTC") -> FeatureSet:
    """Build the ad, media, context, ad diversity and historical click rate features.

    First-day rows are used only as history, so a row's own label never leaks into its rates.
    """
    df = materialize_with_row_ids(log_df.withColumn(LABEL, label_or_sentinel(LABEL)))
    passthrough_columns = (*ROW_KEY, PERIOD, LABEL)
    builders = [
        lambda: materialize_as_table(
            recipes.previous_rate_recipe(df, passthrough_columns, zone)
        ),
        lambda: recipes.media_rate_recipe(df, [ROW_ID], zone),
        lambda: recipes.ad_recipe(df, [ROW_ID]),
        lambda: recipes.media_recipe(df, [ROW_ID], zone).drop("app_paid"),
        lambda: recipes.context_recipe(df, [ROW_ID]),
        lambda: recipes.diversity_recipe(df, [ROW_ID]),
    ]
    main_df, *other_dfs = map_concurrently(
        df.sparkSession, lambda build: build(), builders
    )
    return FeatureSet(
        main_df,
        _columns([main_df, *other_dfs], without=passthrough_columns),
        others=other_dfs,
    )


def materialize_with_row_ids(rows: DataFrame) -> DataFrame:
    """Materialize rows from outside the feature job with a ``row_id`` stable for this run."""
    return materialize_as_table(_with_row_ids(rows))


def build_indicator_block(design: DesignMatrix) -> SparseBlock:
    """Build a sparse block that marks each non-tag column's indicators as mutually exclusive."""
    one_hot_groups = design.features.filter(f"{COLUMN} != '{TAGS}'").groupBy(COLUMN)
    index_ranges = one_hot_groups.agg(F.min(INDEX), F.max(INDEX) + 1).collect()
    return SparseBlock(
        INDICES, design.width, exclusive=[range(*bounds) for _, *bounds in index_ranges]
    )


def _with_row_ids(rows: DataFrame) -> DataFrame:
    """Add unique row ids. They are not stable until the DataFrame is materialized."""
    return rows.withColumn(ROW_ID, F.monotonically_increasing_id())


def _columns(tables: Sequence[DataFrame], without: Sequence[str]) -> list[str]:
    return [name for table in tables for name in table.columns if name not in without]

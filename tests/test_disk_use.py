"""Tests for shuffle volume, storage and cleanup, which determine disk usage on large logs."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from clickloom.models.validation import cached_for_training
from clickloom.operators.lookups import Lookup, attach_lookups
from clickloom.operators.sparse import INDICES, one_hot_encode
from clickloom.operators.tokens import attach_token_counts
from clickloom.plans.blocks import BLOCKS
from clickloom.plans.designs import attach_baseline_design
from clickloom.plans.features import BASE_STAGE, ROW_KEY, build_features, save_design
from clickloom.queries.common import read_all_logs, load_base_table
from clickloom.queries.features import assemble_features
from clickloom.sources.parts import (
    PARTITION_COLUMN,
    copartitioned_joins,
    materialize_partitions,
)
from tests.support import (
    assert_rows,
    physical_plan,
    scratch_files,
    settings,
    shuffle_files,
    table,
)

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


def _shuffled_columns(rows) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue()
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.fixture
def moved_for_writing(monkeypatch) -> list[set[str]]:
    """Record the ``_shuffled_columns`` of every DataFrame written as plain Parquet."""
    shuffles = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        shuffles.extend(_shuffled_columns(writer._df))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return shuffles


def _small_feature_table(spark):
    entries = [("adid", str(ad)) for ad in range(100)] + [
        ("user_tags", "ag_1"),
        ("os", "2"),
    ]
    indexed_entries = [(index, *entry) for index, entry in enumerate(entries)]
    return table(
        spark, indexed_entries, "feature_index int, column_name string, category string"
    )


def test_blocks_shuffle_only_join_keys_and_clean_up_temp_files(spark, awkward_dir, out):
    stages = ["exposure", "crosses"]
    shuffle_before = shuffle_files(spark)
    scratch_before = scratch_files(spark)
    with settings(spark, {BROADCAST_THRESHOLD: "600"}):
        build_features(read_all_logs(spark, awkward_dir), out, stages)
        assert scratch_files(spark) <= scratch_before
        leftover_files = (
            shuffle_files(spark, once_down_to=shuffle_before) - shuffle_before
        )
        assert sum(file.stat().st_size for file in leftover_files) < 2000
        base_df = out.read(BASE_STAGE)
        shuffles = _shuffled_columns(
            BLOCKS["exposure"](base_df, ROW_KEY, out.buckets(BASE_STAGE))
        )
    assert shuffles and not any("instance_id" in columns for columns in shuffles)
    for stage in stages:
        assert_rows(out.read(stage), BLOCKS[stage](base_df, ROW_KEY))


def test_design_matrix_of_bucketed_table_shuffles_only_join_keys(
    spark, awkward_dir, out
):
    build_features(read_all_logs(spark, awkward_dir), out, [])
    base_df = out.read(BASE_STAGE)
    features_df = _small_feature_table(spark)
    expected_df = attach_baseline_design(base_df, features_df).select(*ROW_KEY, INDICES)
    with settings(spark, {BROADCAST_THRESHOLD: "-1"}):
        df = attach_baseline_design(
            base_df, features_df, out.buckets(BASE_STAGE)
        ).select(*ROW_KEY, INDICES)
        shuffles = _shuffled_columns(df)
        assert shuffles and not any("instance_id" in columns for columns in shuffles)
        assert_rows(df, expected_df)


def test_high_cardinality_join_does_not_shuffle_tag_lists(spark, awkward_dir):
    with settings(spark, {BROADCAST_THRESHOLD: "1k"}):
        df = attach_baseline_design(
            load_base_table(spark, awkward_dir), _small_feature_table(spark)
        )
        shuffled_columns = set().union(*_shuffled_columns(df.select(INDICES)))
    assert "adid" in shuffled_columns and "user_tags" not in shuffled_columns


def test_encodes_low_cardinality_columns_before_shuffle_join(spark):
    df = spark.range(3000).selectExpr("id", "repeat('x', int(1 + id % 2)) AS few")
    with settings(spark, {BROADCAST_THRESHOLD: "10k"}):
        encoded_df = one_hot_encode(df, ["id", "few"]).rows.select("id", INDICES)
        assert "SortMergeJoin" in physical_plan(encoded_df)
        assert not any("few" in columns for columns in _shuffled_columns(encoded_df))
        assert_rows(encoded_df, [(n, [n, 3000 + n % 2]) for n in range(3000)])


def test_training_partitions_match_core_count_until_size_limit(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(10)
    with settings(spark, {"spark.sql.shuffle.partitions": str(20 * cores)}):
        for rows_per_core, expected_partitions in [
            (400_000, cores),
            (900_000, 2 * cores),
        ]:
            with cached_for_training(df, "id", cores * rows_per_core) as cached_df:
                assert cached_df.rdd.getNumPartitions() == expected_partitions


def test_partitioned_rows_shuffle_only_distinct_keys_for_large_lookups(
    spark, as_if_large
):
    df = spark.range(0, 300, 1, 3).selectExpr(
        "id DIV 2 AS n", "nullif(id % 5, 0) AS key"
    )
    lookup = Lookup.build(
        spark.range(4).selectExpr("id AS key", "id * id AS square"), ["key"]
    )
    stored_df, partitions = materialize_partitions(df)
    with copartitioned_joins(spark):
        joined_df = attach_lookups(stored_df, lookup, buckets=partitions).drop(
            PARTITION_COLUMN
        )
        shuffles = _shuffled_columns(joined_df)
        assert len(shuffles) == 3 and not any("n" in columns for columns in shuffles)
        assert_rows(joined_df, attach_lookups(df, lookup))
    assert_rows(
        attach_lookups(stored_df, lookup, buckets=partitions).drop(PARTITION_COLUMN),
        attach_lookups(df, lookup),
    )


def test_partitioned_texts_shuffle_only_distinct_tokens_for_large_vocabulary(
    spark, as_if_large
):
    texts = ["bb,aa,bb", None, "", "zz", "bb,aa,bb", "cc,zz,cc,cc"]
    stored_df, partitions = materialize_partitions(
        table(spark, list(enumerate(texts)), "n int, tags string")
    )
    vocab_df = table(
        spark, [("aa", 0), ("bb", 1), ("cc", 5)], "token string, token_index int"
    )
    scratch_before = scratch_files(spark)
    with copartitioned_joins(spark):
        counts_df = attach_token_counts(stored_df, "tags", vocab_df, partitions).drop(
            PARTITION_COLUMN, "tags"
        )
        shuffled_columns = set().union(*_shuffled_columns(counts_df))
        assert "token" in shuffled_columns and not shuffled_columns & {
            "n",
            "tags",
            "_text",
        }
        expected_vectors = {0: ([0, 1], [1, 2]), 4: ([0, 1], [1, 2]), 5: ([5], [3])}
        assert_rows(
            counts_df,
            [(n, *expected_vectors.get(n, ([], []))) for n in range(len(texts))],
        )
    assert scratch_files(spark) <= scratch_before


def test_exposure_of_unbucketed_log_does_not_shuffle_rows(
    spark, awkward_dir, moved_for_writing, out
):
    with settings(spark, {BROADCAST_THRESHOLD: "600"}):
        out.save(
            "exposure", lambda: BLOCKS["exposure"](load_base_table(spark, awkward_dir))
        )
    shuffled_columns = set().union(*moved_for_writing)
    assert "adid" in shuffled_columns and "instance_id" not in shuffled_columns


def test_design_matrix_of_unbucketed_log_does_not_shuffle_rows(
    spark, awkward_dir, moved_for_writing, out
):
    scratch_before = scratch_files(spark)
    with settings(spark, {BROADCAST_THRESHOLD: "200"}):
        save_design(load_base_table(spark, awkward_dir), out, ["instance_id"])
    assert any(PARTITION_COLUMN in columns for columns in moved_for_writing)
    assert not any(
        {"instance_id", "token_indices"} <= columns for columns in moved_for_writing
    )
    assert scratch_files(spark) <= scratch_before


@pytest.mark.parametrize("stage", ["codes", "flag_statistics"])
def test_filling_nulls_preserves_block_bucketing(spark, awkward_dir, out, stage):
    build_features(read_all_logs(spark, awkward_dir), out, [])
    with settings(spark, {BROADCAST_THRESHOLD: "-1"}):
        shuffles = _shuffled_columns(
            BLOCKS[stage](out.read(BASE_STAGE), ROW_KEY, out.buckets(BASE_STAGE))
        )
    assert shuffles and not any("instance_id" in columns for columns in shuffles)


def test_matrix_and_row_level_tables_use_zstd_compression(spark, awkward_dir, out):
    assemble_features(spark, awkward_dir, out.path)
    for name in (BASE_STAGE, "codes", "exposure", "design/rows", "matrix"):
        assert {
            file.suffixes[-2] for file in Path(out.path, name).rglob("*.parquet")
        } == {".zstd"}

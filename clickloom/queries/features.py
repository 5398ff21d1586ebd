"""Queries that run the feature job and assemble tables from its saved outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.sampling import ROW_SET
from clickloom.plans.base_table import save_split
from clickloom.plans.features import (
    ALL_STAGES,
    MODEL_STAGES,
    NUMERIC_STAGES,
    assemble_matrix,
    build_features,
    load_features,
)
from clickloom.queries.common import read_all_logs
from clickloom.schema import ROW_ID
from clickloom.session import setting
from clickloom.sources.folders import FEATURE_CODEC, Folder


def materialize_features(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[str] = MODEL_STAGES,
    out: str | None = None,
) -> Folder:
    """Run the feature job on all three logs, writing to ``out`` or a scratch folder."""
    return build_features(read_all_logs(spark, data_dir), Folder.at(spark, out), stages)


def feature_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the base table, six feature blocks and sparse design matrix, and return them joined."""
    feature_folder = materialize_features(spark, data_dir, ALL_STAGES, out)
    return load_features(feature_folder, ALL_STAGES).rows.drop(ROW_ID)


def combine_blocks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join the saved feature blocks and return the 96 numeric model features as named columns."""
    feature_folder = materialize_features(spark, data_dir, NUMERIC_STAGES, out)
    return load_features(feature_folder, NUMERIC_STAGES).rows.drop(ROW_ID)


def assemble_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save and return the training and scoring matrices: sparse features, then 96 numeric ones."""
    feature_folder = materialize_features(spark, data_dir, MODEL_STAGES, out)
    with setting(spark, "spark.sql.parquet.compression.codec", FEATURE_CODEC):
        matrices = save_split(
            feature_folder, "matrix", assemble_matrix(load_features(feature_folder))
        )
    return matrices.together().drop(ROW_ID, ROW_SET)

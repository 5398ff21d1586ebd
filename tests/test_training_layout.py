"""Test how feature vectors are partitioned and stored during model training."""

from __future__ import annotations

import math
from dataclasses import replace

from clickloom.models import validation
from clickloom.models.vectors import FeatureSet
from clickloom.plans import backtest
from clickloom.plans.scoring import training_vectors
from clickloom.sources.folders import BucketSpec
from tests.support import physical_plan, scratch_files, settings


def test_large_bucketed_feature_set_avoids_shuffle(spark, out, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(validation, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(validation, "MOST_ROWS_PER_TASK", 50)
    for name in ("a", "b"):
        df = spark.range(100 * cores).selectExpr("id AS row_id", f"id AS {name}")
        out.save_bucketed(name, lambda df=df: df, BucketSpec("row_id", 2 * cores))
    features = FeatureSet(out.read("a"), ["a", "b"], others=[out.read("b")])
    with settings(spark, {"spark.sql.shuffle.partitions": str(cores)}):
        with training_vectors(features, bins=4) as vectors_df:
            assert "Exchange" not in physical_plan(vectors_df)
            actual = sorted(
                (key, *vector.toArray()) for key, vector in vectors_df.collect()
            )
    assert actual == [(key, key, key) for key in range(100 * cores)]


def test_concurrent_fits_share_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.shuffle.partitions": str(20 * cores)}):
        with validation.cached_for_training(
            spark.range(10), "id", cores * 150_000, 5
        ) as cached_df:
            assert cached_df.rdd.getNumPartitions() == math.ceil(2 * cores / 5)


def test_single_large_fit_reads_same_partitions_from_parquet(spark, out, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    bucket_spec = BucketSpec("row_id", 2 * cores)
    monkeypatch.setattr(validation, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(validation, "MOST_ROWS_PER_TASK", 50)
    for name in ("a", "b"):
        df = spark.range(100 * cores).selectExpr("id AS row_id", f"id AS {name}")
        out.save_bucketed(name, lambda df=df: df, bucket_spec)
    features = FeatureSet(out.read("a"), ["a", "b"], others=[out.read("b")])
    files_before = scratch_files(spark)
    with settings(spark, {"spark.sql.shuffle.partitions": str(cores)}):
        with training_vectors(features, bins=4) as vectors_df:
            expected = vectors_df.rdd.glom().collect()
        with training_vectors(
            replace(features, buckets=bucket_spec), bins=4
        ) as vectors_df:
            assert "InMemoryTableScan" not in physical_plan(vectors_df)
            assert vectors_df.rdd.glom().collect() == expected
    assert scratch_files(spark) <= files_before


def test_backtest_parallelism_decreases_with_history_size(spark):
    cores = spark.sparkContext.defaultParallelism
    sizes = (cores * rows_per_core for rows_per_core in (100_000, 250_000, 2_000_000))
    assert [
        backtest._choose_backtest_parallelism(spark.range(size)) for size in sizes
    ] == [10, 4, 2]

"""Materialize data in its existing partitions so that joins shuffle only the other side.

Spark skips shuffling one side of a join only if that side is bucketed by a join key. Here the key
is the ID of a *logical partition*: consecutive rows read by one task. The write therefore needs
no shuffle either.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.session import setting
from clickloom.sources.folders import BucketSpec, Folder

PARTITION_COLUMN = "_stored_part"
# A logical partition has at most 2**PARTITION_BITS rows, so its distinct keys fit in task memory.
PARTITION_BITS = 19
# Partition IDs are hashed into buckets, so extra buckets are needed to limit collisions.
BUCKETS_PER_PARTITION = 4


class PartitionBuckets(BucketSpec):
    """A bucket spec whose key is shared by all rows of a logical partition."""


def materialize_partitions(rows: DataFrame) -> tuple[DataFrame, PartitionBuckets]:
    """Save ``rows`` with partition IDs to a scratch folder; return the table and its bucket spec."""
    spark = rows.sparkSession
    folder = Folder.scratch(rows.sparkSession)
    max_partitions = rows.rdd.getNumPartitions() + (rows.count() >> PARTITION_BITS)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = PartitionBuckets(
        PARTITION_COLUMN, min(BUCKETS_PER_PARTITION * max_partitions or 1, max_buckets)
    )
    keyed_df = rows.withColumn(
        PARTITION_COLUMN, F.shiftright(F.monotonically_increasing_id(), PARTITION_BITS)
    )
    folder.save_bucketed("rows", lambda: keyed_df, buckets, in_place=True)
    return folder.read("rows"), buckets


def copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Preserve partitioning for joins on the partition ID plus other keys run in this context.

    Outside it, Spark shuffles both sides by all join keys, with the same result.
    """
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")

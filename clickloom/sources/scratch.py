"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from clickloom.session import setting

MATERIALIZED_TABLE_PREFIX = "pinned-table"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "passing_folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It gets a temporary folder until Python ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        if not checkpoint_dir:
            temp_dir = tempfile.TemporaryDirectory(
                prefix="clickloom-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            checkpoint_dir = temp_dir.name
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str = "scratch") -> str:
    """Return a unique path in the scoped scratch folder if set, else in the checkpoint folder."""
    return f"{_scoped_scratch_folder.get() or get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def passing_path(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder path on shared storage and delete it on exit."""
    folder = new_scratch_path(spark)
    try:
        yield folder
    finally:
        _delete_folder(spark, folder)


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Write data materialized in this context to a temporary folder that is deleted on exit.

    This prevents a long-running stream from leaking scratch files on every micro-batch.
    """
    with passing_path(spark) as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def drop_checkpoint(spark: SparkSession, items: RDD) -> None:
    """Delete the checkpoint files written for ``items`` in this run, if any."""
    if folder := items.getCheckpointFile():
        _delete_folder(spark, folder)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete the shuffle files of each query in this context as soon as it finishes.

    Otherwise they remain until the JVM garbage-collects the query plan.
    """
    return setting(spark, SHUFFLE_CLEANUP, "true")


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, or as Parquet within ``passing_scratch``."""
    if _scoped_scratch_folder.get():
        return materialize_as_table(rows)
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet, so reads benefit from column and partition pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, MATERIALIZED_TABLE_PREFIX)
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize ``build()`` as Parquet and delete its intermediate scratch and shuffle files."""
    path = new_scratch_path(spark, MATERIALIZED_TABLE_PREFIX)
    with passing_scratch(spark), eager_shuffle_cleanup(spark):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_materialized_file(path: str) -> bool:
    """Return whether ``materialize_as_table`` wrote this file. Such paths differ in every run."""
    return f"/{MATERIALIZED_TABLE_PREFIX}-" in path


def _delete_folder(spark: SparkSession, folder: str) -> None:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )

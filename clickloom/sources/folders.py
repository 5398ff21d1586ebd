"""Output folders with atomic, idempotent writes that make jobs restartable.

Every entry is written to a hidden staging path and renamed once it is complete. An existing
entry is therefore committed and is not rebuilt. Nothing is overwritten or deleted: staging
data from an interrupted run is left in place, and Spark's readers ignore it. This requires a
file system with atomic folder renames, and one job per folder at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.functions.quoting import identifier, text_literal
from clickloom.session import setting
from clickloom.sources.scratch import (
    is_materialized_file,
    passing_path,
    new_scratch_path,
)

SCHEMA_FILE = "_schema.json"
SETTINGS_FILE = "_settings.json"
BUCKETS_FILE = "_buckets.json"
# Feature tables are mostly encoded values with skewed frequencies, which Snappy compresses poorly.
FEATURE_CODEC = "zstd"
AUTO_BUCKETED_SCAN = "spark.sql.sources.bucketing.autoBucketedScan.enabled"


class BucketSpec(NamedTuple):
    """A layout of ``count`` sorted buckets by ``key``, for shuffle-free joins on that key."""

    key: str
    count: int


@dataclass(frozen=True)
class Folder:
    """A folder on any Hadoop file system, created on first write."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Folder:
        """Return a new folder under the cluster's shared checkpoint folder."""
        return cls(spark, new_scratch_path(spark))

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> Folder:
        """Return the folder at ``path``, or a scratch folder if no path is given."""
        return cls(spark, path) if path else cls.scratch(spark)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        return self._files.exists((self / name)._location)

    def entries(self) -> list[str]:
        """Return the sorted names of the committed entries."""
        if not self._files.exists(self._location):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def publish(self, name: str, write: Callable[[Folder], object]) -> Folder:
        """Call ``write`` on a staging path and rename it to ``name``, unless ``name`` exists."""
        target = self / name
        if not self.has(name):
            staging = self / f"_draft-{uuid.uuid4().hex}"
            write(staging)
            if self.has(name) or not self._files.rename(
                staging._location, target._location
            ):
                raise OSError(
                    f"Could not publish {target.path}; is another job writing there?"
                )
        return target

    def save(
        self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None
    ) -> None:
        """Build and save the Parquet table ``name`` if it does not exist."""

        def write(staging: Folder) -> None:
            df = build()
            df.write.parquet(staging.path, partitionBy=partition_by)
            (staging / SCHEMA_FILE)._write(df.schema.json().encode())

        self.publish(name, write)

    def save_bucketed(
        self,
        name: str,
        build: Callable[[], DataFrame | list[DataFrame]],
        buckets: BucketSpec,
        in_place: bool = False,
    ) -> None:
        """Like ``save``, with one sorted file per bucket.

        ``in_place`` skips the shuffle for data already partitioned by bucket. Each task then
        writes one file per bucket it has rows for. If ``build`` returns a list, the DataFrames
        are appended sequentially, each with its own files.
        """

        def write(staging: Folder) -> None:
            key, num_buckets = buckets
            result = build()
            with _temporary_table_name(self.spark) as table:
                for df in result if isinstance(result, list) else [result]:
                    if not in_place:
                        df = df.repartition(num_buckets, key).sortWithinPartitions(key)
                    _append_bucketed(df, buckets, table, staging.path)
            (staging / SCHEMA_FILE)._write(df.schema.json().encode())
            (staging / BUCKETS_FILE)._write(json.dumps(buckets).encode())

        self.publish(name, write)

    def buckets(self, name: str) -> BucketSpec | None:
        """Return the bucket spec of the table ``name``, or None if it is not bucketed."""
        table = self / name
        return (
            BucketSpec(*table.read_json(BUCKETS_FILE))
            if table.has(BUCKETS_FILE)
            else None
        )

    def table(
        self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None
    ) -> DataFrame:
        """``save`` a table and read it back."""
        self.save(name, build, partition_by)
        return self.read(name)

    def read(self, *names: str) -> DataFrame:
        """Read one or more tables with the same columns, using the last one's saved schema."""
        schema = StructType.fromJson((self / names[-1]).read_json(SCHEMA_FILE))
        if len(names) == 1 and (buckets := self.buckets(*names)):
            return (self / names[0])._read_bucketed(schema, buckets)
        df = self.spark.read.schema(schema).parquet(
            *[(self / name).path for name in names]
        )
        return df.selectExpr(*map(identifier, schema.names))

    def csv(self, name: str, rows: DataFrame) -> None:
        """Save ``rows`` as a folder of CSV files with headers if ``name`` does not exist."""
        self.publish(name, lambda staging: rows.write.csv(staging.path, header=True))

    def file(self, name: str, content: bytes) -> Folder:
        """Save the small file ``name`` if it does not exist."""
        return self.publish(name, lambda staging: staging._write(content))

    def json(self, name: str, build: Callable[[], Any]) -> Any:
        """Read the small JSON document ``name``, building and saving it first if it is missing."""
        self.publish(
            name, lambda staging: staging._write(json.dumps(build(), indent=2).encode())
        )
        return self.read_json(name)

    def read_json(self, name: str) -> Any:
        if not self.has(name):
            raise FileNotFoundError(
                f"{self.path} holds no finished output ({name} is missing)"
            )
        stream = self._files.open((self / name)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def claim(self, source: DataFrame | None = None, **settings: Any) -> None:
        """Record or validate the run fingerprint, so a restart cannot reuse another run's output.

        The fingerprint consists of the settings and the paths, sizes and modification times of
        the input files of ``source``, excluding materialized intermediate tables.
        """
        settings["input_files"] = None if source is None else _file_checksum(source)
        expected = json.loads(json.dumps(settings, default=repr))
        stored = self.json(SETTINGS_FILE, lambda: expected)
        changed_keys = sorted(
            key for key in {*stored, *expected} if stored.get(key) != expected.get(key)
        )
        if changed_keys:
            raise ValueError(
                f"{self.path} holds a run with other {', '.join(changed_keys)}; choose a new folder"
            )

    def _read_bucketed(self, schema: StructType, buckets: BucketSpec) -> DataFrame:
        key = identifier(buckets.key)
        with _temporary_table_name(self.spark) as table:
            self.spark.sql(
                f"""CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet
                    CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets.count} BUCKETS
                    LOCATION {text_literal(self.path)}"""
            )
            return self.spark.table(table)

    def _write(self, content: bytes) -> None:
        stream = self._files.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()


@contextmanager
def passing_buckets(rows: DataFrame, buckets: BucketSpec) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary bucketed table that is deleted on exit.

    The input must already be partitioned by bucket. Partitioning, sort order and data types,
    including vector types, are preserved.
    """
    spark = rows.sparkSession
    with passing_path(spark) as path, _temporary_table_name(spark) as table:
        _append_bucketed(rows, buckets, table, path)
        with setting(spark, AUTO_BUCKETED_SCAN, "false"):
            yield spark.table(table)


def _append_bucketed(
    rows: DataFrame, buckets: BucketSpec, table: str, path: str
) -> None:
    writer = (
        rows.write.format("parquet")
        .bucketBy(buckets.count, buckets.key)
        .sortBy(buckets.key)
    )
    writer.mode("append").options(compression=FEATURE_CODEC).saveAsTable(
        table, path=path
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark reads bucket specs only from the catalog.

    Dropping the table on exit does not affect its files or the DataFrames that read them.
    """
    name = f"clickloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _file_checksum(source: DataFrame) -> int | None:
    paths = [
        unquote(name) for name in source.inputFiles() if not is_materialized_file(name)
    ]
    if not paths:
        return None
    escaped_paths = [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in paths]
    # binaryFile reads only file metadata when the content column is not selected.
    files_df = source.sparkSession.read.format("binaryFile").load(escaped_paths)
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]

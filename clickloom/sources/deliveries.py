"""Incrementally updated tables that apply each batch (delivery) exactly once."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.sources.folders import Folder
from clickloom.sources.scratch import pin

VERSION, PART = "_version", "_key_part"
# Number of hash partitions in a clustered table.
PARTS = 4096
KEYS_FILE = "_keys.json"
CLUSTER_FILE = "_cluster_by.json"
COMMIT_NAME = re.compile(r"(?P<version>\d{9})-(?P<kind>changes|whole)-(?P<delivery>.*)")


@dataclass(frozen=True)
class DeliveryTable:
    """A Parquet table with one subfolder per batch, named ``{version}-{kind}-{batch_id}``.

    A single atomic rename commits the rows and records the batch ID, so an interrupted job
    can neither lose nor duplicate a batch.

    Without ``keys``, batches are appended. With ``keys``, they are upserted: a batch contains
    only changed rows, and reads return the latest version of each key. After ``compact_after``
    commits, the next one compacts the table into a full snapshot to limit read amplification.
    The keys are stored in the table metadata, so readers can omit them.

    With ``cluster_by``, a subset of the keys, rows are sorted by hash partition so a merge can
    skip unaffected data within the files. With ``sole_writer``, the commit listing is cached for
    writes, so this instance must be the folder's only writer for as long as it is used.
    """

    folder: Folder
    keys: Sequence[str] = ()
    compact_after: int = 16
    cluster_by: Sequence[str] = ()
    sole_writer: bool = False

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        active_commits = _get_active_commits(self._commits())
        if not active_commits:
            raise FileNotFoundError(f"{self.folder.path} has had no delivery yet")
        return self._read(active_commits)

    def append(self, batch_id: str, build: Callable[[], DataFrame]) -> bool:
        """Commit the result of ``build()``, or return False if the batch is already committed."""
        return self._commit(batch_id, lambda commits: build())

    def merge(
        self, batch_id: str, build_changes: Callable[[DataFrame | None], DataFrame]
    ) -> bool:
        """Like ``append``, but commit ``build_changes(existing_df)``. The first batch gets None."""
        return self._commit(
            batch_id,
            lambda commits: build_changes(self._read(commits) if commits else None),
        )

    def combine(
        self,
        batch_id: str,
        batch_df: DataFrame,
        build_changes: Callable[[DataFrame | None, DataFrame], DataFrame],
    ) -> bool:
        """Like ``merge``, but commit ``build_changes(existing_df, batch_df)``.

        Only the hash partitions present in ``batch_df`` are read.
        """

        def merge_affected_partitions(active_commits: list[str]) -> DataFrame:
            if not active_commits:
                return build_changes(None, batch_df)
            df = pin(batch_df)
            partitions = [
                partition for (partition,) in df.select(self._part).distinct().collect()
            ]
            return build_changes(self._read(active_commits, partitions), df)

        return self._commit(batch_id, merge_affected_partitions)

    @property
    def _part(self) -> Column:
        """The hash partition ID. Keys are cast to string so type widening does not change it."""
        keys = (F.col(key).cast("string") for key in self.cluster_by)
        return F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int")

    def _commits(self) -> list[re.Match]:
        return [
            match
            for name in self.folder.entries()
            if (match := COMMIT_NAME.fullmatch(name))
        ]

    @cached_property
    def _own_commits(self) -> list[re.Match]:
        return self._commits()

    def _commit(
        self, batch_id: str, build_changes: Callable[[list[str]], DataFrame]
    ) -> bool:
        commits = self._own_commits if self.sole_writer else self._commits()
        batch_id = quote(batch_id, safe="")
        if any(commit["delivery"] == batch_id for commit in commits):
            return False
        keys = self.folder.json(KEYS_FILE, lambda: list(self.keys))
        if keys != list(self.keys):
            raise ValueError(f"{self.folder.path} holds a table with the keys {keys}")
        cluster_keys = self.folder.json(
            CLUSTER_FILE, lambda: [] if commits else list(self.cluster_by)
        )
        if cluster_keys != list(self.cluster_by):
            raise ValueError(
                f"{self.folder.path} holds a table clustered by {cluster_keys}"
            )
        active_commits = _get_active_commits(commits)
        version = int(commits[-1]["version"]) + 1 if commits else 0
        df, kind = (
            build_changes(active_commits).withColumn(VERSION, F.lit(version)),
            "changes",
        )
        if keys and len(active_commits) >= self.compact_after:
            existing_df = self.folder.read(*active_commits).drop(PART)
            df, kind = _get_latest_records(existing_df.unionByName(df), keys), "whole"
        if cluster_keys:
            df = (
                df.withColumn(PART, self._part)
                .repartition(PART)
                .sortWithinPartitions(PART)
            )
        name = f"{version:09d}-{kind}-{batch_id}"
        self.folder.save(name, lambda: df)
        commits.append(COMMIT_NAME.fullmatch(name))
        return True

    def _read(
        self, commits: list[str], partitions: Sequence[int] | None = None
    ) -> DataFrame:
        df = self.folder.read(*commits)
        keys = self.folder.read_json(KEYS_FILE)
        if partitions is not None and len(partitions) < PARTS:
            df = df.filter(f"{PART} IN ({', '.join(map(str, partitions)) or 'NULL'})")
        return (
            _get_latest_records(df, keys) if keys and len(commits) > 1 else df
        ).drop(VERSION, PART)


def _get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(VERSION)))
    return rows.withColumn("_age", row_number).filter("_age = 1").drop("_age")


def _get_active_commits(commits: Sequence[re.Match]) -> list[str]:
    """Return the commit folder names from the latest snapshot onward, or all if there is none."""
    snapshot_indices = [
        i for i, commit in enumerate(commits) if commit["kind"] == "whole"
    ]
    return [commit.string for commit in commits[max(snapshot_indices, default=0) :]]

"""The ingest job: parse TSV impression files into a typed table and quarantine invalid lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.labels import is_labelled
from clickloom.schema import ID, IMPRESSION_SCHEMA, LABEL, TIME
from clickloom.sources.folders import Folder
from clickloom.sources.tsv import (
    ACCEPTED,
    NON_DATA_STATUSES,
    REJECTED_STATUSES,
    STATUS,
    assign_line_ids,
    parse_lines,
    read_text,
)

OUTCOME = "outcome"


class IngestResult(NamedTuple):
    """The accepted lines as typed rows, and the quarantined lines with their ``reason``."""

    accepted: DataFrame
    quarantined: DataFrame

    @classmethod
    def from_sorted(cls, lines: DataFrame) -> IngestResult:
        """Split the saved output of ``classify_lines`` into accepted and quarantined rows."""
        accepted_df = lines.filter(f"{OUTCOME} = 'accepted'")
        quarantined_df = lines.filter(f"{OUTCOME} = 'quarantined'")
        return cls(
            accepted_df.selectExpr("line_id", "file_name", *IMPRESSION_SCHEMA.names),
            quarantined_df.selectExpr(
                "line_id", "file_name", f"{STATUS} AS reason", "line_text"
            ),
        )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and set their ``outcome``: accepted, quarantined, or skipped (headers, blanks).

    Partitioning the output by outcome writes the accepted and quarantined rows in a single pass.
    """
    outcome = (
        F.when(F.col(STATUS) == ACCEPTED, "accepted")
        .when(F.col(STATUS).isin(*NON_DATA_STATUSES), "skipped")
        .otherwise("quarantined")
    )
    unparsed_text = F.when(F.col(STATUS) != ACCEPTED, F.col("line_text"))
    return _parse(lines).withColumns({OUTCOME: outcome, "line_text": unparsed_text})


def land_files(path: str, folder: Folder) -> DataFrame:
    """Load the files under ``path`` into a landing table, giving each raw line a stable id."""
    text_df = read_text(folder.spark.read, path)
    folder.claim(text_df)
    return folder.table("lines", lambda: assign_line_ids(text_df))


def ingest_lines(lines: DataFrame, folder: Folder) -> IngestResult:
    """Parse a table of raw lines into ``folder``. Reruns on the same folder are idempotent."""
    folder.claim(lines)
    return IngestResult.from_sorted(
        folder.table("log", lambda: classify_lines(lines), OUTCOME)
    )


def ingest_files(path: str, folder: Folder) -> IngestResult:
    """Parse the TSV files under ``path`` into ``folder``."""
    return ingest_lines(land_files(path, folder / "landing"), folder)


def build_validation_report(lines: DataFrame) -> DataFrame:
    """Count each file's data lines by status, and its accepted lines' labels and distinct ids."""
    statuses = (*REJECTED_STATUSES, ACCEPTED)
    is_accepted = F.col(STATUS) == ACCEPTED
    return (
        _parse(lines)
        .groupBy("file_name")
        .agg(
            *[
                F.expr(f"count_if({STATUS} = '{status}') AS {status}")
                for status in statuses
            ],
            F.count_if(is_accepted & is_labelled(LABEL)).alias("labelled"),
            F.count_distinct(F.when(is_accepted, F.col(ID))).alias("distinct_ids"),
        )
    )


def _parse(lines: DataFrame) -> DataFrame:
    return parse_lines(lines, IMPRESSION_SCHEMA, required=[ID, TIME])

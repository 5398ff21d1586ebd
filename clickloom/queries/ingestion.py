"""Queries that parse and validate the raw TSV log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.plans.ingest import ingest_lines, build_validation_report
from clickloom.queries.common import each
from clickloom.schema import IMPRESSION_SCHEMA
from clickloom.sources.folders import Folder
from clickloom.sources.tables import read_table

_COLUMN_NAMES = IMPRESSION_SCHEMA.names
_PARSE_SQL = {
    "string": "raw_$ AS $",
    "bigint": "CASE WHEN raw_$ SIMILAR TO '-?[0-9]+' THEN try_cast(raw_$ AS BIGINT) END AS $",
    "int": "CASE WHEN raw_$ SIMILAR TO '-?[0-9]+' THEN try_cast(raw_$ AS INT) END AS $",
    "boolean": "CASE lower(raw_$) WHEN 'true' THEN true WHEN 'false' THEN false END AS $",
}
_TYPED_SQL = ", ".join(
    each(_PARSE_SQL[field.dataType.simpleString()], [field.name])
    for field in IMPRESSION_SCHEMA
)
_PARSED_LINES_CTE = f"""
    WITH lines AS (
        SELECT line_id, file_name, min(line_id) OVER (PARTITION BY file_name) AS header_id,
               string_split(regexp_replace(line_text, '\\r\\z', ''), chr(9)) AS fields
        FROM log_lines),
    texts AS (
        SELECT line.line_id, line.file_name, len(line.fields) = len(header.fields) AS complete,
               {each("nullif(nullif(line.fields[list_position(header.fields, '$')], ''), 'NaN')"
                     " AS raw_$", _COLUMN_NAMES)}
        FROM lines AS line JOIN lines AS header ON header.line_id = line.header_id
        WHERE line.line_id != line.header_id AND line.fields != ['']),
    typed AS (SELECT *, {_TYPED_SQL} FROM texts),
    parsed AS (
        SELECT *, CASE WHEN NOT complete THEN 'wrong_field_count'
                       WHEN {each("raw_$ IS NOT NULL AND $ IS NULL", _COLUMN_NAMES, " OR ")}
                            THEN 'bad_value'
                       WHEN instance_id IS NULL OR time IS NULL THEN 'missing_key'
                       ELSE 'accepted' END AS status
        FROM typed)"""


def log_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Save valid lines as typed rows, quarantine invalid lines, and return the typed rows."""
    return ingest_lines(
        read_table(spark, data_dir, "log_lines"), Folder.at(spark, out)
    ).accepted


LOG_INGEST_SQL = f"""{_PARSED_LINES_CTE}
    SELECT line_id, file_name, {each("$", _COLUMN_NAMES)} FROM parsed WHERE status = 'accepted'"""


def log_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input file's accepted lines, and its rejected lines by reason."""
    return build_validation_report(read_table(spark, data_dir, "log_lines"))


LOG_VALIDATION_REPORT_SQL = f"""{_PARSED_LINES_CTE}
    SELECT file_name,
           count(*) FILTER (status = 'wrong_field_count') AS wrong_field_count,
           count(*) FILTER (status = 'bad_value') AS bad_value,
           count(*) FILTER (status = 'missing_key') AS missing_key,
           count(*) FILTER (status = 'accepted') AS accepted,
           count(*) FILTER (status = 'accepted' AND click IN (0, 1)) AS labelled,
           count(DISTINCT instance_id) FILTER (status = 'accepted') AS distinct_ids
    FROM (SELECT DISTINCT file_name FROM log_lines) LEFT JOIN parsed USING (file_name)
    GROUP BY file_name"""

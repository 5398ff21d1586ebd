"""Parse tab-separated files with a header, isolating errors to the malformed line.

Files may differ in their columns and column order, so each is parsed using its own header.
Spark's CSV reader cannot do this because it matches columns by position. Parsing operates on a
DataFrame of ``(line_id, file_name, line_text)``, where a file's lowest ``line_id`` is its header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from clickloom.functions.quoting import identifier, text_literal
from clickloom.operators.lookups import Lookup, attach_lookups

STATUS = "status"
ACCEPTED = "accepted"
REJECTED_STATUSES = ("wrong_field_count", "bad_value", "missing_key")
NON_DATA_STATUSES = ("header", "blank")

NULL_MARKERS = ("", "NaN")
INTEGER_PATTERN = r"\A-?[0-9]+\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"

# Added to the ids of lines outside a file's first split, so that the header's id is the lowest.
LATER_SPLIT_OFFSET = 2**62

_SPLIT_FIELDS_SQL = r"""
    split(IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text), '\t')
"""


def read_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the files under ``path`` as lines, using ``spark.read`` or ``spark.readStream``."""
    return reader.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def assign_line_ids(text_df: DataFrame) -> DataFrame:
    """Assign a ``line_id`` to each row returned by ``read_text``.

    Ids depend on how Spark splits the files, so materialize the result before reusing it.
    """
    return text_df.selectExpr(
        f"monotonically_increasing_id() + IF(split_start = 0, 0, {LATER_SPLIT_OFFSET}) AS line_id",
        "file_name",
        "line_text",
    )


def parse_lines(
    lines_df: DataFrame, schema: StructType, required: Sequence[str]
) -> DataFrame:
    """Add a ``status`` and the typed columns of ``schema`` to every line.

    The status is the first match among ``header``, ``blank``, ``wrong_field_count``,
    ``bad_value`` (a field does not parse), ``missing_key`` (a ``required`` column is null) and
    ``accepted``. One trailing carriage return is dropped; nothing is unquoted or trimmed. Header
    names outside the schema are ignored, and duplicate names resolve to the first occurrence.
    """
    raw_columns = {field.name: f"_raw_{i}" for i, field in enumerate(schema)}
    null_markers_sql = ", ".join(map(text_literal, NULL_MARKERS))
    bad_value_sql = " OR ".join(
        f"({identifier(name)} IS NULL AND {raw_column} NOT IN ({null_markers_sql}))"
        for name, raw_column in raw_columns.items()
    )
    missing_key_sql = (
        " OR ".join(f"{identifier(name)} IS NULL" for name in required) or "false"
    )
    status_sql = f"""
        CASE WHEN line_id = _header_id THEN 'header'
             WHEN _fields = array('') THEN 'blank'
             WHEN size(_fields) != _header_size THEN 'wrong_field_count'
             WHEN {bad_value_sql} THEN 'bad_value'
             WHEN {missing_key_sql} THEN 'missing_key'
             ELSE '{ACCEPTED}' END AS {STATUS}"""
    raw_exprs = [
        f"get(_fields, _places[{i}]) AS {raw_column}"
        for i, raw_column in enumerate(raw_columns.values())
    ]
    return (
        attach_lookups(
            lines_df,
            Lookup.build(_parse_headers(lines_df, schema.names), ["file_name"]),
        )
        .selectExpr("*", f"{_SPLIT_FIELDS_SQL} AS _fields")
        .selectExpr("*", *raw_exprs)
        .selectExpr(
            "*",
            *[
                _strict_cast_sql(raw_columns[field.name], field, null_markers_sql)
                for field in schema
            ],
        )
        .selectExpr(
            "line_id",
            "file_name",
            "line_text",
            status_sql,
            *map(identifier, schema.names),
        )
    )


def get_header_lines(lines_df: DataFrame) -> DataFrame:
    """Return each file's first line, selected by id to avoid shuffling or sorting other text."""
    header_ids_df = lines_df.groupBy("file_name").agg(F.min("line_id").alias("_first"))
    headers_df = attach_lookups(
        lines_df, Lookup.build(header_ids_df, ["file_name"])
    ).filter("line_id = _first")
    return headers_df.select("line_id", "file_name", "line_text").distinct()


def _parse_headers(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return each file's header id, field count and 0-based column positions (-1 if absent)."""
    names_sql = ", ".join(map(text_literal, column_names))
    return (
        get_header_lines(lines_df)
        .selectExpr("*", f"{_SPLIT_FIELDS_SQL} AS names")
        .selectExpr(
            "file_name",
            "line_id AS _header_id",
            "size(names) AS _header_size",
            f"transform(array({names_sql}), name -> int(array_position(names, name)) - 1) AS _places",
        )
    )


def _strict_cast_sql(raw_column: str, field: StructField, null_markers_sql: str) -> str:
    """Build a SQL cast that rejects the padding, plus signs and yes/no values Spark accepts."""
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        is_valid_sql = f"{raw_column} RLIKE {text_literal(INTEGER_PATTERN)}"
    elif isinstance(data_type, BooleanType):
        is_valid_sql = f"{raw_column} RLIKE {text_literal(BOOLEAN_PATTERN)}"
    else:
        is_valid_sql = f"{raw_column} NOT IN ({null_markers_sql})"
    value_sql = (
        raw_column
        if isinstance(data_type, StringType)
        else f"try_cast({raw_column} AS {data_type.simpleString()})"
    )
    return f"IF({is_valid_sql}, {value_sql}, NULL) AS {identifier(field.name)}"

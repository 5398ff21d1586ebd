"""The base table: the cleaned impression log from which all features are derived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.labels import label_or_sentinel, is_labelled
from clickloom.functions.text import code_level, field_count, first_matching_rule
from clickloom.functions.times import hour_of_day, log_day
from clickloom.operators.cleaning import SOURCE_NUMBER, TrainScoreSplit, fill_missing
from clickloom.operators.sampling import ROW_SET
from clickloom.schema import (
    AD_CATEGORIES,
    CONSTANT_FLAGS,
    CONTEXT_CATEGORIES,
    FLAGS,
    ID,
    INDUSTRY,
    INDUSTRY_FIRST,
    INDUSTRY_SECOND,
    LABEL,
    MEDIA_CATEGORIES,
    TAGS,
    TIME,
    ColumnRoles,
)
from clickloom.sources.folders import Folder

BASE_ROLES = ColumnRoles(
    categorical=AD_CATEGORIES + MEDIA_CATEGORIES + CONTEXT_CATEGORIES,
    numeric=(
        "creative_width",
        "creative_height",
        "day",
        "hour",
        "area",
        "user_tags_length",
    ),
    flags=FLAGS,
)

# Sort keys that define first-seen order: source log, then time, then id.
ARRIVAL_ORDER = (SOURCE_NUMBER, TIME, ID)

# (substring, brand) pairs matched against the device make, in priority order.
BRAND_RULES = (
    ("vivo", "vivo"),
    ("iphone", "APPLE"),
    ("iPhone", "APPLE"),
    ("OPPO", "OPPO"),
    ("xiaomi", "Xiaomi"),
    ("Xiaomi", "Xiaomi"),
    ("HUAWEI", "HUAWEI"),
    ("Huawei", "HUAWEI"),
    ("Apple", "APPLE"),
    ("Lenovo", "Lenovo"),
    ("iPad", "APPLE"),
    ("Meizu", "Meizu"),
    ("SAMSUNG", "SAMSUNG"),
    ("samsung", "SAMSUNG"),
    ("Philips", "Philips"),
    ("Hisense", "Hisense"),
)


def base_table(log: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Drop the constant flags, fill nulls with -1, and derive time, industry, size and tag columns.

    Columns are derived after filling nulls, and the label is -1 unless it is 0 or 1. Nulls remain
    only where an industry code has no second level. The transformation is stateless, so it also
    works on streaming DataFrames.
    """
    return fill_missing(log.drop(*CONSTANT_FLAGS)).withColumns(
        {
            LABEL: label_or_sentinel(LABEL),
            "day": log_day(TIME, time_zone),
            "hour": hour_of_day(TIME, time_zone),
            INDUSTRY_FIRST: code_level(INDUSTRY, 0),
            INDUSTRY_SECOND: code_level(INDUSTRY, 1),
            "area": F.try_multiply("creative_height", "creative_width"),
            "user_tags_length": field_count(TAGS),
        }
    )


def attach_brand(log: DataFrame) -> DataFrame:
    """Add ``brand``: free-text ``make`` mapped to one of ten brands, or unchanged if unmatched."""
    return log.withColumn("brand", first_matching_rule("make", BRAND_RULES))


def save_split(folder: Folder, name: str, rows: DataFrame) -> TrainScoreSplit:
    """Save labelled rows and rows to score as two tables in one pass, and read both back.

    They are written as the ``row_set=train`` and ``row_set=score`` partitions of ``name``.
    """
    row_set = F.when(is_labelled(LABEL), "train").otherwise("score")
    split_df = rows.withColumns({LABEL: label_or_sentinel(LABEL), ROW_SET: row_set})
    folder.save(name, lambda: split_df, partition_by=ROW_SET)
    return load_split(folder, name)


def load_split(folder: Folder, name: str) -> TrainScoreSplit:
    """Load the train and score tables written by ``save_split``."""
    split_df = folder.read(name)
    return TrainScoreSplit(
        split_df.filter(f"{ROW_SET} = 'train'"), split_df.filter(f"{ROW_SET} = 'score'")
    )

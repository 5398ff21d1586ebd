"""Preprocessing queries that build the base table or run a single cleaning step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.labels import label_or_sentinel
from clickloom.functions.text import code_level, field_count
from clickloom.functions.times import day_of_month, hour_of_day, log_day
from clickloom.operators import cleaning
from clickloom.operators.cleaning import SOURCE, SOURCE_NUMBER
from clickloom.operators.sampling import ROW_SET
from clickloom.plans.base_table import BRAND_RULES, attach_brand, save_split
from clickloom.plans.blocks import hour_band_block
from clickloom.queries.common import (
    ALL_LOGS_CTE,
    read_all_logs,
    load_base_table,
    each,
    read_labelled_logs,
    read_main_log,
)
from clickloom.schema import (
    CONSTANT_FLAGS,
    FLAGS,
    ID,
    INDUSTRY,
    INDUSTRY_FIRST,
    INDUSTRY_SECOND,
    LABEL,
    TAGS,
    TIME,
)
from clickloom.sources.folders import Folder


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base table from all three logs. See ``BASE_ROLES`` for the column roles."""
    return load_base_table(spark, data_dir).drop(SOURCE, SOURCE_NUMBER)


PREPROCESS_SQL = f"{ALL_LOGS_CTE} SELECT * EXCLUDE (source_no) FROM base"


def split_labelled(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the logs as training and scoring tables, and return each row's split assignment."""
    logs_df = read_all_logs(spark, data_dir).drop(SOURCE_NUMBER)
    split = save_split(Folder.at(spark, out), "logs", logs_df)
    return split.together().select(ID, TIME, SOURCE, ROW_SET, LABEL)


SPLIT_LABELLED_SQL = f"""{ALL_LOGS_CTE}
    SELECT instance_id, time, source_log,
           CASE WHEN click IN (0, 1) THEN 'train' ELSE 'score' END AS row_set,
           CASE WHEN click IN (0, 1) THEN click ELSE -1 END AS click
    FROM logs"""


def hour_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the UTC hour ranges that each impression falls in."""
    return hour_band_block(
        read_all_logs(spark, data_dir).withColumn("hour", hour_of_day(TIME))
    )


HOUR_BANDS_SQL = f"""{ALL_LOGS_CTE}
    SELECT instance_id,
           (hour <= 3)::INT AS hour_isin_03,
           (hour BETWEEN 4 AND 6)::INT AS hour_isin_46,
           (hour BETWEEN 7 AND 12)::INT AS hour_isin_712,
           (hour BETWEEN 12 AND 19)::INT AS hour_isin_1219,
           (hour >= 20)::INT AS hour_isin_2023
    FROM base"""


def normalize_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression's raw device make and normalized brand."""
    return attach_brand(read_main_log(spark, data_dir).select(ID, "make"))


NORMALIZE_BRAND_SQL = (
    "SELECT instance_id, make, CASE "
    + " ".join(
        f"WHEN make LIKE '%{substring}%' THEN '{brand}'"
        for substring, brand in BRAND_RULES
    )
    + " ELSE make END AS brand FROM impressions"
)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the two labelled batches without deduplicating."""
    return read_labelled_logs(spark, data_dir)


UNION_BATCHES_SQL = "FROM early_impressions UNION ALL BY NAME FROM impressions"


def union_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the labelled logs with the scoring log, using -1 for missing labels."""
    logs_df = read_all_logs(spark, data_dir).drop(SOURCE, SOURCE_NUMBER)
    return logs_df.withColumn(LABEL, label_or_sentinel(LABEL))


UNION_TRAIN_SCORE_SQL = f"""{ALL_LOGS_CTE}
    SELECT * EXCLUDE (source_log, source_no)
           REPLACE (CASE WHEN click IN (0, 1) THEN click ELSE -1 END AS click)
    FROM logs"""


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric, boolean and string values in the main log with -1."""
    return cleaning.fill_missing(read_main_log(spark, data_dir))


FILL_MISSING_SQL = f"""
    SELECT coalesce(COLUMNS(*), '-1')
    FROM (SELECT * REPLACE ({each("$::INT AS $", FLAGS + CONSTANT_FLAGS)}) FROM impressions)"""


def flags_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each impression's six boolean flags to 0 or 1."""
    return cleaning.flags_to_int(
        read_main_log(spark, data_dir).select(ID, *FLAGS, *CONSTANT_FLAGS)
    )


FLAGS_TO_INT_SQL = f"""
    SELECT instance_id, {each("$::INT AS $", FLAGS + CONSTANT_FLAGS)} FROM impressions"""


def time_parts(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Extract each impression's day of month and hour in the given time zone."""
    time_columns = {"day": day_of_month(TIME, zone), "hour": hour_of_day(TIME, zone)}
    return read_all_logs(spark, data_dir).select(ID, TIME).withColumns(time_columns)


TIME_PARTS_SQL = f"""{ALL_LOGS_CTE}
    SELECT instance_id, time, (day - 1) % 31 + 1 AS day, hour FROM base"""


def unwrap_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each impression's period: its day of month, without resetting at month end."""
    return (
        read_all_logs(spark, data_dir)
        .select(ID, TIME)
        .withColumn("period", log_day(TIME))
    )


UNWRAP_DAY_SQL = f"{ALL_LOGS_CTE} SELECT instance_id, time, day AS period FROM base"


def split_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each impression's two industry code levels and slot ID prefix."""
    return read_all_logs(spark, data_dir).select(
        ID,
        code_level(INDUSTRY, 0).alias(INDUSTRY_FIRST),
        code_level(INDUSTRY, 1).alias(INDUSTRY_SECOND),
        code_level("inner_slot_id", 0).alias("inner_slot"),
    )


SPLIT_CODE_SQL = f"""{ALL_LOGS_CTE}
    SELECT instance_id,
           string_split(advert_industry_inner, '_')[1] AS advert_industry_inner_first,
           string_split(advert_industry_inner, '_')[2] AS advert_industry_inner_second,
           string_split(inner_slot_id, '_')[1] AS inner_slot
    FROM logs"""


def creative_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each impression's creative area in pixels, or null if a dimension is missing."""
    area = F.try_multiply("creative_height", "creative_width")
    return read_all_logs(spark, data_dir).select(ID, area.alias("creative_area"))


CREATIVE_AREA_SQL = f"""{ALL_LOGS_CTE}
    SELECT instance_id, creative_height * creative_width AS creative_area FROM logs"""


def tag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields in each impression's tag list."""
    return read_all_logs(spark, data_dir).select(
        ID, field_count(TAGS).alias("user_tags_length")
    )


TAG_COUNT_SQL = f"{ALL_LOGS_CTE} SELECT instance_id, user_tags_length FROM base"

"""Numeric feature blocks. Each takes the base table and returns ``keep`` columns plus features.

No block reads the label, so all are computed over both labelled and unlabelled rows.
If the base table is stored in ``buckets`` by a unique key in ``keep``, the bucketing is preserved.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import band_flags
from clickloom.operators.cleaning import fill_missing
from clickloom.operators.crosses import attach_code_crosses
from clickloom.operators.encoding import encode, fit_lexical
from clickloom.operators.exposure import attach_exposure
from clickloom.operators.statistics import attach_flag_statistics, attach_frequencies
from clickloom.schema import FLAGS, ID, INDUSTRY, INDUSTRY_FIRST, INDUSTRY_SECOND
from clickloom.sources.folders import BucketSpec, Folder
from clickloom.sources.parts import copartitioned_joins, materialize_partitions
from clickloom.sources.scratch import materialize_with_cleanup

# Input columns for each block, in the order their features appear in the matrix.
CODED_COLUMNS = (
    "city",
    "province",
    "make",
    "model",
    "osv",
    "adid",
    "advert_id",
    "orderid",
    INDUSTRY_SECOND,
    INDUSTRY,
    "campaign_id",
    "creative_id",
    "app_cate_id",
    INDUSTRY_FIRST,
    "app_id",
    "inner_slot_id",
    "advert_name",
    "f_channel",
    "creative_tp_dnf",
    "carrier",
    "user_tags",
)
EXPOSURE_COLUMNS = (
    "model",
    "make",
    "os",
    "city",
    "province",
    "user_tags",
    "f_channel",
    "app_id",
    "carrier",
    "nnt",
    "devtype",
    "app_cate_id",
    "inner_slot_id",
)
FREQUENCY_COLUMNS = (
    "city",
    "adid",
    "advert_id",
    "app_id",
    INDUSTRY,
    "make",
    "model",
    "os",
    "f_channel",
)
FLAG_KEYS = (
    "adid",
    "advert_id",
    "orderid",
    INDUSTRY_SECOND,
    INDUSTRY,
    "campaign_id",
    "creative_id",
    INDUSTRY_FIRST,
    "advert_name",
    "creative_tp_dnf",
)
CROSS_AD_COLUMNS = (INDUSTRY, "campaign_id", "creative_id", "advert_id")
CROSS_SETTING_COLUMNS = ("app_id", "inner_slot_id", "city", "make", "model", "hour")

# Inclusive hour range of each time-of-day band. Hour 12 falls in two bands.
HOUR_BANDS = ((0, 3), (4, 6), (7, 12), (12, 19), (20, 23))


def code_block(
    base: DataFrame, keep: Sequence[str] = (ID,), buckets: BucketSpec | None = None
) -> DataFrame:
    """Label-encode 21 categorical columns, including whole tag lists, in lexicographic order."""
    rows = _fill_missing_keys(base.selectExpr(*keep, *CODED_COLUMNS), buckets)
    return encode(rows, fit_lexical(rows, CODED_COLUMNS), CODED_COLUMNS, buckets)


def exposure_block(
    base: DataFrame, keep: Sequence[str] = (ID,), buckets: BucketSpec | None = None
) -> DataFrame:
    """Build 52 exposure counts: each ad's reach across categories, and ads per category value."""
    rows = base.selectExpr(*keep, "adid", *EXPOSURE_COLUMNS)

    def compute_exposure(bucketed_df: DataFrame, bucket_spec: BucketSpec) -> DataFrame:
        enriched_df = attach_exposure(
            bucketed_df, "adid", EXPOSURE_COLUMNS, buckets=bucket_spec
        )
        return select_added_columns(enriched_df, bucketed_df, keep)

    if buckets:
        return compute_exposure(rows, buckets)
    with copartitioned_joins(base.sparkSession):
        return materialize_with_cleanup(
            base.sparkSession, lambda: compute_exposure(*materialize_partitions(rows))
        )


def frequency_block(
    base: DataFrame, keep: Sequence[str] = (ID,), buckets: BucketSpec | None = None
) -> DataFrame:
    """Count-encode nine categorical columns."""
    rows = base.selectExpr(*keep, *FREQUENCY_COLUMNS)
    return select_added_columns(
        attach_frequencies(rows, FREQUENCY_COLUMNS, buckets=buckets), rows, keep
    )


def flag_block(
    base: DataFrame, keep: Sequence[str] = (ID,), buckets: BucketSpec | None = None
) -> DataFrame:
    """Build 90 features: mean, variance and sum of three creative flags by ten ad columns."""
    rows = _fill_missing_keys(base.selectExpr(*keep, *FLAG_KEYS, *FLAGS), buckets)
    return select_added_columns(
        attach_flag_statistics(rows, FLAG_KEYS, FLAGS, buckets), rows, keep
    )


def hour_band_block(
    base: DataFrame, keep: Sequence[str] = (ID,), buckets: BucketSpec | None = None
) -> DataFrame:
    """Build a 0/1 flag for each of the five time-of-day bands."""
    flags = band_flags(F.col("hour"), HOUR_BANDS, prefix="hour_isin_")
    return select_added_columns(base.withColumns(flags), base, keep)


def cross_block(
    base: DataFrame, keep: Sequence[str] = (ID,), buckets: BucketSpec | None = None
) -> DataFrame:
    """Build 24 encoded feature crosses of ad columns with media, location, device and hour.

    Categorical columns are label-encoded in lexicographic order first; the hour is used as is.
    """
    input_cols = CROSS_AD_COLUMNS + CROSS_SETTING_COLUMNS
    categorical_cols = [name for name in input_cols if name != "hour"]
    rows = base.selectExpr(*keep, *input_cols)
    codes = encode(rows, fit_lexical(rows, categorical_cols), categorical_cols, buckets)
    if buckets:
        scratch = Folder.scratch(base.sparkSession)
        scratch.save_bucketed("codes", lambda: codes, buckets, in_place=True)
        codes = scratch.read("codes")
    crosses = attach_code_crosses(
        codes, CROSS_AD_COLUMNS, CROSS_SETTING_COLUMNS, buckets
    )
    return crosses.drop(*input_cols)


def select_added_columns(
    enriched_df: DataFrame, original_df: DataFrame, keep: Sequence[str] = (ID,)
) -> DataFrame:
    """Select the ``keep`` columns of ``enriched_df`` plus any that are not in ``original_df``."""
    return enriched_df.selectExpr(
        *keep, *[c for c in enriched_df.columns if c not in original_df.columns]
    )


def _fill_missing_keys(rows: DataFrame, buckets: BucketSpec | None) -> DataFrame:
    """Fill nulls except in the bucket key; Spark would treat it as a new column and reshuffle."""
    return fill_missing(rows, but=[buckets.key] if buckets else [])


BLOCKS: dict[
    str, Callable[[DataFrame, Sequence[str], BucketSpec | None], DataFrame]
] = {
    "codes": code_block,
    "exposure": exposure_block,
    "frequency": frequency_block,
    "flag_statistics": flag_block,
    "hour_bands": hour_band_block,
    "crosses": cross_block,
}

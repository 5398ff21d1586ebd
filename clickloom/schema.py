"""Input table schemas and column roles for the impression log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ID = "instance_id"
ROW_ID = "row_id"
TIME = "time"
LABEL = "click"
TAGS = "user_tags"
INDUSTRY = "advert_industry_inner"
INDUSTRY_FIRST = "advert_industry_inner_first"
INDUSTRY_SECOND = "advert_industry_inner_second"
LEARNER_SCORES = ("pred_1", "pred_2", "pred_3")


def _schema(*groups: tuple[DataType, str]) -> StructType:
    return StructType(
        [StructField(name, dtype) for dtype, names in groups for name in names.split()]
    )


IMPRESSION_SCHEMA = _schema(
    (LongType(), "instance_id time"),
    (
        LongType(),
        "adid advert_id orderid campaign_id creative_id creative_type creative_tp_dnf",
    ),
    (StringType(), "advert_name advert_industry_inner"),
    (LongType(), "creative_width creative_height"),
    (BooleanType(), "creative_is_jump creative_is_download creative_has_deeplink"),
    (BooleanType(), "creative_is_js creative_is_voicead app_paid"),
    (LongType(), "app_cate_id app_id"),
    (StringType(), "f_channel inner_slot_id"),
    (LongType(), "city province carrier nnt devtype os"),
    (StringType(), "os_name osv make model user_tags"),
    (IntegerType(), "click"),
)

LINE_SCHEMA = _schema((LongType(), "line_id"), (StringType(), "file_name line_text"))

HOLDOUT_SCORE_SCHEMA = _schema(
    (LongType(), "instance_id"),
    (IntegerType(), "fold"),
    (DoubleType(), "pred_1 pred_2 pred_3"),
    (IntegerType(), "click"),
)

FOLD_SCORE_SCHEMA = _schema(
    (LongType(), "instance_id"),
    (IntegerType(), "run_no fold"),
    (DoubleType(), "pred_1 pred_2 pred_3"),
)

FLAGS = ("creative_is_jump", "creative_is_download", "creative_has_deeplink")

# Flags that are logged but have only ever held one value.
CONSTANT_FLAGS = ("creative_is_js", "creative_is_voicead", "app_paid")

# Categorical columns of the base table: ad, media placement and user context.
AD_CATEGORIES = (
    "adid",
    "advert_id",
    "orderid",
    "campaign_id",
    "creative_id",
    "creative_type",
    "creative_tp_dnf",
    "advert_name",
    INDUSTRY,
    INDUSTRY_FIRST,
    INDUSTRY_SECOND,
)
MEDIA_CATEGORIES = ("app_cate_id", "app_id", "f_channel", "inner_slot_id")
CONTEXT_CATEGORIES = (
    "city",
    "province",
    "carrier",
    "nnt",
    "devtype",
    "os",
    "os_name",
    "osv",
    "make",
    "model",
)


@dataclass(frozen=True)
class ColumnRoles:
    """A table's feature columns, grouped by feature type."""

    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()

    @property
    def features(self) -> tuple[str, ...]:
        return self.categorical + self.numeric + self.flags

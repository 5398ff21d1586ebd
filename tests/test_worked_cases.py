"""Check hand-computed results and explicit column names on four synthetic impressions."""

from __future__ import annotations

import math

import pytest
from clickloom.operators import encoding as encoders
from clickloom.operators.tokens import attach_token_counts
from clickloom.queries import encoding, rates, sparse, statistics
from clickloom.schema import IMPRESSION_SCHEMA
from tests import made_up
from tests.support import assert_rows, tuples

DEFAULT_VALUES = {
    field.name: {"string": "x_y", "boolean": False}.get(field.dataType.typeName(), 5)
    for field in IMPRESSION_SCHEMA
}
VARYING_COLUMNS = (
    "instance_id",
    "time",
    "adid",
    "app_id",
    "city",
    "model",
    "creative_is_jump",
    "click",
)
EVENING = made_up.JULY_27 + 20 * 3600
ROWS = [
    (1, EVENING - 5 * 3600, 10, 7, 30, "b", True, 1),
    (2, EVENING, 10, None, 4, "a", False, 0),
    (3, EVENING + made_up.DAY, 2, 7, 4, "b", False, 1),
    (4, EVENING + made_up.DAY, 10, None, 4, None, False, 0),
]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    rows = [DEFAULT_VALUES | dict(zip(VARYING_COLUMNS, row)) for row in ROWS]
    return made_up.write_tables(
        tmp_path_factory.mktemp("worked"), {"impressions": rows}
    )


def _columns(rows) -> dict[str, list]:
    return rows.toArrow().sort_by("instance_id").drop_columns("instance_id").to_pydict()


def _parse_ddl(ddl: str) -> list[tuple[str, ...]]:
    return [tuple(column.split()) for column in ddl.split(",")]


def test_exposure_features(spark, worked_dir):
    result_df = statistics.exposure_features(spark, worked_dir)
    keys = """model make os city province user_tags f_channel app_id carrier nnt devtype app_cate_id
        inner_slot_id""".split()
    names = ("{}_adid_nunique", "{}_adid_count", "adid_{}_nunique", "adid_{}_count")
    assert result_df.dtypes[1:] == [
        (name.format(key), "bigint") for key in keys for name in names
    ]
    assert list(_columns(result_df).values())[:8] == [
        [3, 3, 1, 3],
        [3, 3, 1, 3],
        [2, 1, 2, 1],
        [2, 1, 2, 1],
        [1, 1, 1, 1],
        [3, 3, 1, 3],
        [2, 2, 2, 2],
        [4, 4, 4, 4],
    ]


def test_ad_diversity_features(spark, worked_dir):
    result_df = statistics.ad_diversity_features(spark, worked_dir)
    keys = (
        """advert_id orderid advert_industry_inner advert_name campaign_id creative_id
        app_cate_id app_id inner_slot_id city province nnt make osv""".split()
    )
    names = [f"adid_{key}_{stat}" for stat in ("nunique", "count") for key in keys]
    assert result_df.dtypes[1:] == [(name, "bigint") for name in names]
    actual = _columns(result_df)
    assert (actual["adid_city_nunique"], actual["adid_city_count"]) == (
        [1, 2, 2, 2],
        [1, 3, 3, 3],
    )


def test_flag_statistics(spark, worked_dir):
    actual = _columns(statistics.flag_statistics(spark, worked_dir))
    keys = """adid advert_id orderid advert_industry_inner_second advert_industry_inner campaign_id
        creative_id advert_industry_inner_first advert_name creative_tp_dnf""".split()
    flags = ("creative_is_jump", "creative_is_download", "creative_has_deeplink")
    stats = ("mean", "var", "sum")
    names = [f"{flag}_{key}_{stat}" for key in keys for flag in flags for stat in stats]
    assert list(actual) == names
    assert actual["creative_is_jump_adid_mean"] == pytest.approx(
        [1 / 3, 1 / 3, 0, 1 / 3]
    )
    assert actual["creative_is_jump_adid_var"] == pytest.approx(
        [1 / 3, 1 / 3, 0, 1 / 3]
    )
    assert actual["creative_is_jump_orderid_sum"] == [1, 1, 1, 1]


def test_ad_media_and_context_features(spark, worked_dir):
    ad_df = encoding.ad_features(spark, worked_dir)
    assert ad_df.dtypes == _parse_ddl(
        """instance_id bigint, adid bigint, advert_id bigint, orderid bigint,
        advert_industry_inner bigint, advert_name bigint, campaign_id bigint, creative_id bigint,
        creative_tp_dnf bigint, ad_industry_one bigint, ad_industry_two bigint,
        creative_type bigint,
        creative_is_jump int, creative_is_download int, creative_has_deeplink int,
        creative_height bigint, creative_area bigint, creative_width bigint"""
    )
    assert min(tuples(ad_df)) == (1, 1, *[0] * 9, 5, 1, 0, 0, 5, 25, 5)

    media_df = encoding.media_features(spark, worked_dir)
    assert media_df.dtypes == _parse_ddl(
        """instance_id bigint, app_cate_id bigint, app_id bigint, f_channel bigint, app_paid bigint,
        inner_slot_id bigint, inner_slot bigint, time_hour int"""
    )
    assert sorted(tuples(media_df))[:2] == [
        (1, 0, 1, 0, 0, 0, 0, 15),
        (2, 0, 0, 0, 0, 0, 0, 20),
    ]

    context_df = encoding.context_features(spark, worked_dir)
    names = "instance_id city province make carrier nnt devtype osv os_name model os".split()
    assert context_df.dtypes == [(name, "bigint") for name in names]
    assert min(tuples(context_df)) == (1, 1, 0, 0, 5, 5, 5, 0, 0, 2, 5)


def test_baseline_design_matrix(spark, worked_dir, out):
    # Selection keeps 30 of 32 indicators. Constant ones score 0; it drops the last two (os, make).
    actual = _columns(sparse.baseline_design(spark, worked_dir, out.path))
    features = sorted(tuples((out / "design").read("features")))
    assert [name for _, name, *_ in features] == """adid adid advert_id orderid
        advert_industry_inner_first advert_industry_inner advert_name campaign_id creative_id
        creative_type creative_tp_dnf creative_has_deeplink creative_is_jump creative_is_jump
        creative_is_download app_cate_id f_channel app_id app_id inner_slot_id city city carrier
        province nnt devtype osv model model model""".split()
    zero_indices = [
        sorted(set(range(30)) - set(indices)) for indices in actual["feature_indices"]
    ]
    assert zero_indices == [
        [1, 13, 18, 21, 28, 29],
        [1, 12, 17, 20, 27, 29],
        [0, 12, 18, 20, 28, 29],
        [1, 12, 17, 20, 27, 28],
    ]


def test_one_hot_design_matrix(spark, worked_dir):
    # 19 of the 21 constant columns are selected, followed by adid, app_id, city and model.
    actual = _columns(sparse.one_hot_design(spark, worked_dir))
    varying_indices = [
        [25, 27, 29, 31],
        [25, 28, 30, 32],
        [26, 27, 30, 31],
        [25, 28, 30, 33],
    ]
    assert actual["feature_indices"] == [
        [*range(25), *indices] for indices in varying_indices
    ]
    assert actual["feature_values"][0] == [5, 5, 15, 27, 25, 1, *[1] * 23]


def test_rate_backtest(spark, worked_dir):
    constant_columns = (
        """advert_id advert_industry_inner advert_name campaign_id creative_height
        creative_tp_dnf creative_width province f_channel inner_slot_id""".split()
    )
    assert_rows(
        rates.rate_backtest(spark, worked_dir),
        [(key, 28, 2, math.log(2), 0.5) for key in constant_columns]
        + [("app_id", 28, 2, 0.0, 1.0), ("model", 28, 2, 0.0, 1.0)],
    )


def test_token_counts_preserve_non_contiguous_vocabulary_indices(spark, either_size):
    vocab_df = spark.createDataFrame(
        [("aa", 2), ("cc", 7)], "token string, token_index int"
    )
    counts_df = attach_token_counts(
        spark.sql("SELECT 'cc,bb,aa,cc' AS tags"), "tags", vocab_df
    )
    assert tuples(counts_df) == [("cc,bb,aa,cc", [2, 7], [1, 2])]


def test_long_format_dummies_have_no_cardinality_limit(spark, monkeypatch):
    monkeypatch.setattr(encoders, "MOST_DUMMY_COLUMNS", 1)
    df = spark.createDataFrame([(1, 12), (2, 4), (3, None)], "id int, n int")
    assert_rows(
        encoders.list_dummies(df, "n"),
        [(key, "n_4", 0, int(key == 2)) for key in (1, 2, 3)]
        + [(key, "n_12", 1, int(key == 1)) for key in (1, 2, 3)],
    )

from __future__ import annotations

from pathlib import Path

import pytest

from clickloom.plans.features import (
    BASE_FEATURES,
    build_features,
    build_category_and_tag_features,
    load_features,
    build_recipe_features,
)
from clickloom.queries import encoding, features, preparation, rates, sparse, statistics
from clickloom.queries.common import read_all_logs
from tests.support import assert_matches_sql, assert_rows, run_sql, tuples

NUMERIC_BLOCKS_SQL = (
    f"SELECT instance_id, {', '.join(BASE_FEATURES)} FROM ({preparation.PREPROCESS_SQL})",
    encoding.ENCODE_LEXICAL_SQL,
    statistics.EXPOSURE_FEATURES_SQL,
    statistics.FREQUENCY_FEATURES_SQL,
    preparation.HOUR_BANDS_SQL,
)


def _assert_columns_match_sql(rows, data_dir, sql) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert_rows(rows.select(columns), expected)


def test_saved_stages_contain_all_feature_blocks(spark, awkward_dir):
    features_df = features.feature_job(spark, awkward_dir).cache()
    design_sql = f"SELECT * EXCLUDE (feature_count) FROM ({sparse.BASELINE_DESIGN_SQL})"
    optional_blocks_sql = (statistics.FLAG_STATISTICS_SQL, encoding.CROSS_FEATURES_SQL)
    for sql in (*NUMERIC_BLOCKS_SQL, *optional_blocks_sql, design_sql):
        _assert_columns_match_sql(features_df, awkward_dir, sql)
    # IDs are not unique across logs, so check that each block is joined to the correct row.
    mismatch_condition = (
        "city_count_num != adid_city_count OR hour_isin_03 != int(hour <= 3)"
    )
    assert features_df.filter(mismatch_condition).isEmpty()
    features_df.unpersist()


def test_matrix_appends_96_numeric_features_to_baseline_design(spark, awkward_dir):
    design_rows, numeric_rows = [], []
    for key, label, feature_count, indices, values in tuples(
        features.assemble_features(spark, awkward_dir)
    ):
        assert indices == sorted(set(indices)) and 0 not in values
        entries, start = dict(zip(indices, values, strict=True)), feature_count - 96
        indicators = [i for i in indices if i < start and entries[i] == 1]
        design_rows.append((key, label, start, indicators))
        numeric_rows.append(
            (key, [int(entries.get(i, 0)) for i in range(start, feature_count)])
        )
    assert_rows(design_rows, run_sql(awkward_dir, sparse.BASELINE_DESIGN_SQL)[1])
    combined_df = features.combine_blocks(spark, awkward_dir).drop("click")
    assert_rows(combined_df, [(key, *row) for key, row in numeric_rows])

    start = 0
    for sql in NUMERIC_BLOCKS_SQL:
        columns, expected = run_sql(awkward_dir, sql)
        end = start + len(columns) - 1
        assert_rows([(key, *row[start:end]) for key, row in numeric_rows], expected)
        start = end
    assert start == 96


def test_resumed_job_builds_only_missing_stages(spark, small_dir, out, stop_before):
    log_df = read_all_logs(spark, small_dir)
    stages = ["hour_bands", "frequency"]
    with stop_before("frequency"):
        build_features(log_df, out, stages)
    assert out.entries() == ["base", "hour_bands"]
    existing_files = set(Path(out.path).glob("[!_]*/*.parquet"))

    build_features(log_df, out, stages)
    assert existing_files < set(Path(out.path).glob("[!_]*/*.parquet"))
    frequencies_df = out.read("frequency").drop("row_id")
    assert_matches_sql(frequencies_df, small_dir, statistics.FREQUENCY_FEATURES_SQL)


def test_rejects_block_with_missing_rows(spark, small_dir, out):
    build_features(read_all_logs(spark, small_dir), out, ["hour_bands"])
    out.save("frequency", lambda: out.read("hour_bands").filter("hour_isin_03 = 0"))
    with pytest.raises(ValueError, match="frequency"):
        load_features(out, ["frequency"])


def test_recipe_features_cover_every_day_but_the_first(spark, awkward_dir):
    feature_set = build_recipe_features(read_all_logs(spark, awkward_dir))
    assert len(feature_set.numeric) == 17 + 6 + 10 + 28 + 9 + 3
    assert feature_set.carried == ["row_id", "instance_id", "period", "click"]
    _assert_columns_match_sql(
        feature_set.rows, awkward_dir, rates.PREVIOUS_PERIOD_RATE_SQL
    )


def test_category_and_tag_features_contain_selected_tag_counts(spark, awkward_dir):
    feature_set = build_category_and_tag_features(read_all_logs(spark, awkward_dir))
    assert feature_set.carried == ["instance_id", "click"]
    tags_df = feature_set.rows.select(
        "instance_id", "click", "token_indices", "token_counts"
    )
    assert_rows(tags_df, run_sql(awkward_dir, sparse.TAG_FEATURES_SQL)[1])

"""Test that streaming jobs match batch results regardless of micro-batching and restarts."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickloom.models.learners import Boosting
from clickloom.plans.serving import Enricher, Scorer
from clickloom.queries import streams
from clickloom.queries.common import read_labelled_logs, read_main_log
from clickloom.queries.ingestion import LOG_VALIDATION_REPORT_SQL
from clickloom.schema import IMPRESSION_SCHEMA, LINE_SCHEMA
from clickloom.sources.deliveries import DeliveryTable
from clickloom.sources.scratch import get_checkpoint_folder, pin
from clickloom.sources.tables import read_table
from clickloom.streaming import jobs
from clickloom.streaming.runner import append_stream
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_predictive,
    assert_rows,
    run_sql,
    tuples,
)


def _delete_last_commit(table_path: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing the last batch."""
    commits_dir = Path(table_path, "_checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def rough_ride(spark, awkward_dir, tmp_path, out, stop_before):
    """Stream a table as four files, injecting one batch replay and one pre-commit failure."""

    def run_with_failures(job, table_name="impressions"):
        rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet").to_pylist()
        input_dir = tmp_path / "inbox"

        def process_parts(*parts):
            for part in parts:
                made_up.write_rows(
                    input_dir / f"{part}.parquet", rows[part::4], table_name
                )
            reader = spark.readStream.schema(IMPRESSION_SCHEMA).option(
                "maxFilesPerTrigger", 1
            )
            return job(reader.parquet(str(input_dir)), out / "table").finish()

        process_parts(0, 1)
        _delete_last_commit((out / "table").path)
        with stop_before("batch_2"):
            process_parts(2)
        result_df = process_parts(3)
        assert len((out / "table").entries()) == 4
        return result_df

    return run_with_failures


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.base_table_stream, streams.STREAM_PREPROCESS_SQL),
        (jobs.daily_rate_stream, streams.STREAM_DAILY_RATES_SQL),
        (jobs.ad_exposure_stream, streams.STREAM_AD_EXPOSURE_SQL),
    ],
    ids=["base_table", "daily_rates", "ad_exposure"],
)
def test_rows_are_processed_exactly_once(awkward_dir, rough_ride, job, sql):
    assert_matches_sql(rough_ride(job), awkward_dir, sql)


def test_streamed_rows_do_not_modify_lookup_tables(spark, awkward_dir, out, rough_ride):
    Enricher.fit(read_labelled_logs(spark, awkward_dir), out / "lookups")
    enriched_df = rough_ride(
        lambda df, sink: jobs.enrich_stream(df, out / "lookups", sink),
        "score_impressions",
    )
    assert_matches_sql(enriched_df, awkward_dir, streams.STREAM_FEATURE_LOOKUP_SQL)


def test_streamed_scores_equal_batch_scores(
    spark, awkward_dir, small_dir, out, rough_ride
):
    train_df = read_table(spark, small_dir, "early_impressions")
    Scorer.fit(train_df, out / "model", Boosting(depth=3, round_limit=3))
    scores_df = rough_ride(lambda df, sink: jobs.score_stream(df, out / "model", sink))
    assert_rows(
        scores_df, Scorer.load(out / "model")(read_main_log(spark, awkward_dir))
    )
    assert all(0 <= score <= 1 for _, _, score in tuples(scores_df))


def test_model_trained_on_first_batch_is_predictive_on_second(spark, medium_dir):
    scores_pdf = streams.stream_scoring(spark, medium_dir).toPandas()
    assert len(scores_pdf) == read_main_log(spark, medium_dir).count()
    labelled_pdf = scores_pdf[scores_pdf.click >= 0]
    assert_predictive(labelled_pdf.click, labelled_pdf.predicted_score)


def test_new_files_are_ingested_exactly_once(awkward_dir, tmp_path, out, stop_before):
    input_dir = tmp_path / "inbox"
    made_up.write_tsv_files(input_dir, awkward_dir, only=["a.tsv", "only_header.tsv"])
    jobs.ingest_file_stream(str(input_dir), out).finish()
    _delete_last_commit((out / "accepted").path)
    made_up.write_tsv_files(input_dir, awkward_dir, only=["b.tsv", "no_names.tsv"])
    with stop_before("accepted/000000001"):
        jobs.ingest_file_stream(str(input_dir), out).finish()
    accepted_df = jobs.ingest_file_stream(str(input_dir), out).finish()

    sql = f"SELECT * EXCLUDE (file_name) FROM ({streams.STREAM_LOG_INGEST_SQL})"
    assert_matches_sql(accepted_df.drop("line_id", "file_name"), awkward_dir, sql)
    num_rejected = sum(
        sum(row[1:4]) for row in run_sql(awkward_dir, LOG_VALIDATION_REPORT_SQL)[1]
    )
    assert DeliveryTable(out / "quarantined").read().count() == num_rejected > 0


def test_file_split_across_batches_loses_no_lines(
    spark, awkward_dir, tmp_path, out, stop_before
):
    lines = (
        pq.read_table(f"{awkward_dir}/log_lines.parquet").sort_by("line_id").to_pylist()
    )

    def ingest(name, rows):
        made_up.write_rows(tmp_path / "inbox" / f"{name}.parquet", rows, "log_lines")
        stream_df = spark.readStream.schema(LINE_SCHEMA).parquet(
            str(tmp_path / "inbox")
        )
        return jobs.ingest_line_stream(stream_df, out).finish().drop("line_id")

    ingest("first", lines[:60])
    with stop_before("accepted/000000001"):
        ingest("second", lines[60:180])
    assert_matches_sql(
        ingest("third", lines[180:]), awkward_dir, streams.STREAM_LOG_INGEST_SQL
    )


def test_exposure_stream_uses_rocksdb_state_store(spark, small_dir, tmp_path, out):
    rows = pq.read_table(f"{small_dir}/impressions.parquet").to_pylist()
    made_up.write_rows(tmp_path / "inbox" / "first.parquet", rows[:10])
    stream_df = spark.readStream.schema(IMPRESSION_SCHEMA).parquet(
        str(tmp_path / "inbox")
    )
    job = jobs.ad_exposure_stream(stream_df, out)
    job.finish()
    [state_operator] = job.query.lastProgress["stateOperators"]
    assert any(name.startswith("rocksdb") for name in state_operator["customMetrics"])


def test_micro_batches_do_not_leak_scratch_files(spark, tmp_path, out):
    (tmp_path / "inbox").mkdir()
    for i in range(50):
        (tmp_path / "inbox" / f"{i}.txt").write_text("line")
    scratch_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    files_before = set(scratch_dir.iterdir())
    lines_df = spark.readStream.option("maxFilesPerTrigger", 1).text(
        str(tmp_path / "inbox")
    )
    assert (
        append_stream(lines_df, out, pin).finish().count() == len(out.entries()) == 50
    )
    assert set(scratch_dir.iterdir()) <= files_before


def test_stream_with_trigger_interval_keeps_running(spark, small_dir, tmp_path, out):
    rows = pq.read_table(f"{small_dir}/impressions.parquet").to_pylist()
    made_up.write_rows(tmp_path / "inbox" / "first.parquet", rows[:10])
    stream_df = spark.readStream.schema(IMPRESSION_SCHEMA).parquet(
        str(tmp_path / "inbox")
    )
    job = jobs.base_table_stream(stream_df, out, every="100 milliseconds")
    try:
        job.query.processAllAvailable()
        made_up.write_rows(tmp_path / "second.parquet", rows[10:30])
        (tmp_path / "second.parquet").rename(tmp_path / "inbox" / "second.parquet")
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert job.table.read().count() == 30

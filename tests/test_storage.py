from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from clickloom.plans.incremental import merge_daily_counts, merge_dictionary
from clickloom.queries.encoding import DICTIONARY_MERGE_SQL
from clickloom.queries.rates import DAILY_COUNTS_MERGE_SQL
from clickloom.sources.deliveries import DeliveryTable
from clickloom.sources.folders import Folder
from clickloom.sources.scratch import get_checkpoint_folder
from clickloom.sources.tables import read_logs
from tests.support import assert_matches_sql, assert_rows, tuples


def test_existing_table_is_not_rebuilt(spark, out):
    out.save("numbers", lambda: spark.range(3))
    assert_rows(
        out.table("numbers", lambda: pytest.fail("built twice")), [(0,), (1,), (2,)]
    )


def test_failed_write_leaves_no_partial_table(spark, out):
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "IF(id = 7, raise_error('stop'), id) AS id"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        out.save("numbers", lambda: failing_df)
    assert out.entries() == []
    with pytest.raises(FileNotFoundError):
        out.read("numbers")
    assert out.table("numbers", lambda: spark.range(8)).count() == 8


def test_unrelated_files_are_not_overwritten(spark, out):
    unrelated_file = Path(out.path, "numbers", "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(FileNotFoundError):
        out.table("numbers", lambda: spark.range(3))
    assert unrelated_file.read_text() == "keep me"


def test_claim_rejects_modified_input_file(spark, tmp_path, out):
    input_file = tmp_path / "in box" / "log [1].txt"
    input_file.parent.mkdir()
    input_file.write_text("one\n")
    out.claim(spark.read.text(str(input_file.parent)))
    out.claim(spark.read.text(str(input_file.parent)))
    input_file.write_text("one\ntwo\n")
    with pytest.raises(ValueError, match="input_files"):
        out.claim(spark.read.text(str(input_file.parent)))


def test_claim_rejects_different_parameters_or_inputs(spark, small_dir, out):
    early_df, main_df, _ = read_logs(spark, small_dir).values()
    out.claim(early_df, seeds=(1, 2))
    out.claim(early_df, seeds=[1, 2])
    with pytest.raises(ValueError, match="seeds"):
        out.claim(early_df, seeds=[1])
    with pytest.raises(ValueError, match="input_files"):
        out.claim(main_df, seeds=[1, 2])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_upsert_keeps_latest_record_per_key_across_compactions(spark, out):
    table = DeliveryTable(out, keys=["k"], compact_after=2)
    expected = {}
    for batch_id, keys in enumerate([(1, 2), (2, 3), (3,), (1,), (4,), (3,)]):
        batch_df = spark.createDataFrame(
            [(key, batch_id) for key in keys], "k int, v int"
        )
        assert table.append(f"logs/day-{batch_id} *", lambda: batch_df)
        expected |= dict.fromkeys(keys, batch_id)
        assert_rows(DeliveryTable(out).read(), list(expected.items()))
    assert sum("-whole-" in entry for entry in out.entries()) == 2
    assert not table.append("logs/day-0 *", lambda: pytest.fail("stored twice"))
    with pytest.raises(ValueError, match="keys"):
        DeliveryTable(out, keys=["v"]).append("another", lambda: batch_df)


def test_clustered_table_aggregates_across_compactions_and_empty_batches(spark, out):
    def merge_counts(stored_df, new_df):
        df = (
            new_df
            if stored_df is None
            else new_df.union(stored_df.join(new_df, "id", "semi"))
        )
        return df.groupBy("id").sum("n").toDF("id", "n")

    table = DeliveryTable(out, ["id"], compact_after=2, cluster_by=["id"])
    sizes = (30, 0, 50, 3)
    for size in sizes:
        assert table.combine(
            str(size), spark.range(size).selectExpr("id", "1L AS n"), merge_counts
        )
    expected = [(key, sum(key < size for size in sizes)) for key in range(50)]
    assert_rows(DeliveryTable(out).read(), expected)
    with pytest.raises(ValueError, match="clustered"):
        DeliveryTable(out, ["id"]).append("another", table.read)


def test_small_batch_prunes_clustered_table_scan(spark, out):
    def assert_scan_pruned(stored_df, new_df):
        assert (7,) in stored_df.collect()
        scan = stored_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < 50_000
        return new_df

    table = DeliveryTable(out, ["id"], cluster_by=["id"])
    table.append("large", lambda: spark.range(1_000_000))
    assert table.combine("small", spark.range(7, 8), assert_scan_pruned)


def test_sole_writer_caches_directory_listing(spark, out, monkeypatch):
    table = DeliveryTable(out, sole_writer=True)
    table.append("first", lambda: spark.range(1))
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "entries", lambda folder: pytest.fail("listed again"))
        assert table.append("second", lambda: spark.range(1, 2))
        assert not table.append("second", lambda: pytest.fail("stored twice"))
    assert_rows(table.read(), [(0,), (1,)])


def test_merge_daily_counts_is_order_independent_and_idempotent(
    spark, awkward_dir, out
):
    logs = read_logs(spark, awkward_dir)
    for name in ("impressions", "early_impressions", "impressions"):
        counts_table = merge_daily_counts(logs[name], name, out)
    assert_matches_sql(counts_table.read(), awkward_dir, DAILY_COUNTS_MERGE_SQL)


def test_dictionary_codes_are_stable_across_failure_and_retry(
    spark, awkward_dir, out, stop_before
):
    previous_entries = set()
    for name, log_df in read_logs(spark, awkward_dir).items():
        with stop_before(name):
            merge_dictionary(log_df, name, out)
        merge_dictionary(log_df, name, out)
        dictionary_df = merge_dictionary(log_df, name, out).read()
        assert previous_entries <= set(tuples(dictionary_df))
        previous_entries = set(tuples(dictionary_df))
    assert_matches_sql(dictionary_df, awkward_dir, DICTIONARY_MERGE_SQL)

from __future__ import annotations

import shutil

import pytest

from clickloom import cli
from clickloom.sources.deliveries import DeliveryTable
from clickloom.sources.folders import Folder
from clickloom.sources.tables import ALL_LOGS, read_table
from tests import made_up
from tests.support import read_csv_folder

FAST_TRAINING_ARGS = ["--round-limit", "1", "--bins", "64"]


@pytest.fixture(scope="module")
def features(spark, small_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("features"))
    cli.main(
        ["build-features", *[f"{small_dir}/{log}.parquet" for log in ALL_LOGS], folder],
        spark,
    )
    return folder


@pytest.mark.parametrize(
    "command",
    [
        "score --folds 2",
        "score-holdout --stages codes crosses",
        "score-seeds --folds 2 --seeds 5 6 --stages codes",
        "score-leaves --stages hour_bands",
        "score-stack --folds 2 --stages codes",
    ],
)
def test_scores_saved_features(spark, small_dir, features, out, command):
    name, *options = command.split()
    cli.main([name, features, out.path, *options, *FAST_TRAINING_ARGS], spark)
    scored_ids = {
        int(row["instance_id"]) for row in read_csv_folder((out / "submission").path)
    }
    expected = (
        read_table(spark, small_dir, "score_impressions")
        .select("instance_id")
        .collect()
    )
    assert scored_ids >= {key for (key,) in expected}


def test_ablation_writes_report(spark, features, out):
    cli.main(["ablate", features, out.path, "--round-limit", "1"], spark)
    assert len(read_csv_folder((out / "ablation").path)) == 6


def test_validates_ingests_and_scores_files(spark, small_dir, tmp_path, out):
    files = made_up.write_tsv_files(tmp_path / "files", small_dir)
    cli.main(["validate", files, (out / "checked").path], spark)
    cli.main(["ingest", files, (out / "checked").path], spark)
    cli.main(
        [
            "run",
            files,
            (out / "run").path,
            "--folds",
            "2",
            "--zone",
            "+08:00",
            *FAST_TRAINING_ARGS,
        ],
        spark,
    )
    base_df = (out / "run" / "features").read("base")
    assert base_df.filter("hour != pmod(time DIV 3600 + 8, 24)").isEmpty()
    report = read_csv_folder((out / "checked" / "validation").path)
    accepted_count = spark.read.parquet(
        f"{out.path}/checked/log/outcome=accepted"
    ).count()
    assert sum(int(row["accepted"]) for row in report) == accepted_count
    assert (out / "run").read("scores").count() == accepted_count > 0


@pytest.mark.parametrize("command", ["merge-counts", "merge-dictionary"])
def test_log_merge_is_idempotent(spark, small_dir, out, command):
    early_path, main_path = (f"{small_dir}/{log}.parquet" for log in ALL_LOGS[:2])
    cli.main([command, early_path, out.path], spark)
    cli.main([command, early_path, main_path, out.path], spark)
    assert len(out.entries()) == 2 and not DeliveryTable(out).read().isEmpty()


@pytest.mark.parametrize(
    ("fit", "stream"),
    [
        (None, "stream-base"),
        (None, "stream-rates"),
        (None, "stream-exposure"),
        ("fit-lookups", "stream-features"),
        ("fit-scorer --round-limit 1", "stream-scores"),
    ],
)
def test_streams_process_available_files(spark, small_dir, tmp_path, out, fit, stream):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(f"{small_dir}/impressions.parquet", input_dir)
    artifact_args = [str(tmp_path / "fitted")] if fit else []
    if fit:
        cli.main(
            [*fit.split(), f"{small_dir}/early_impressions.parquet", *artifact_args],
            spark,
        )
    cli.main([stream, str(input_dir), *artifact_args, out.path], spark)
    assert not DeliveryTable(Folder(spark, out.path)).read().isEmpty()


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "stream-ingest" in capsys.readouterr().out

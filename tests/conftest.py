from __future__ import annotations

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from clickloom.sources.folders import Folder
from tests import made_up
from tests.support import physical_plan, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def _data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write tables with nulls, duplicates, hot keys, ids shared between logs and unusual text."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def out(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast joins and partition coalescing to exercise large-data code paths."""
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_data_conf):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def pinned_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plans of checkpointed DataFrames, which the final query plan omits."""
    dataframe_cls = type(spark.range(0))
    plans = []
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    return plans


@pytest.fixture
def stop_before():
    """Inject a failure after an entry is staged but before it is published."""
    original_publish = Folder.publish

    @contextmanager
    def inject_failure(path_part: str):
        def patched_publish(folder, name, write):
            def write_then_fail(staging):
                write(staging)
                raise RuntimeError("stopped by the test")

            should_fail = path_part in f"{folder.path.rpartition('/')[2]}/{name}"
            return original_publish(
                folder, name, write_then_fail if should_fail else write
            )

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by"
        ):
            patch.setattr(Folder, "publish", patched_publish)
            yield

    return inject_failure

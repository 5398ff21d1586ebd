"""Test garbage collection in Python workers between tasks."""

from __future__ import annotations

import gc

import numpy as np

from clickloom.llm.tasks import map_batches


def test_post_task_garbage_collection_skips_imported_libraries(spark):
    def check_numpy_tracked(batches):
        for _ in batches:
            yield [[any(obj is vars(np) for obj in gc.get_objects())]]

    df = map_batches(
        spark.range(2, numPartitions=2), check_numpy_tracked, "searched boolean"
    )
    assert df.collect() == [(False,), (False,)]

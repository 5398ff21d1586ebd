from __future__ import annotations

import tracemalloc

import numpy as np
from pyspark.sql import DataFrameWriter

from clickloom.llm import key_tables
from clickloom.llm.key_tables import SUMS_SCHEMA, KeyArrays, KeyTable
from clickloom.llm.parcels import pack_sorted
from clickloom.llm.texts import mix64
from clickloom.sources.scratch import eager_shuffle_cleanup
from tests.support import shuffle_files


def test_large_table_is_aggregated_in_batches_with_shuffle_cleanup(
    spark, out, monkeypatch
):
    num_keys = 400 * spark.sparkContext.defaultParallelism
    keys = np.sort(mix64(np.arange(num_keys, dtype=np.uint64)).view(np.int64))
    packed_sums = [
        pack_sorted([batch_keys, np.arange(len(batch_keys))])
        for batch_keys in (keys, keys, keys[:1])
    ]
    sums_df = spark.createDataFrame(
        list(zip([num_keys, num_keys, 1], packed_sums)), SUMS_SCHEMA
    )
    initial_files = shuffle_files(spark)
    remaining_bytes = []
    original_save = DataFrameWriter.saveAsTable

    def save_and_record_shuffle_size(writer, *args, **options):
        original_save(writer, *args, **options)
        files = shuffle_files(spark, once_down_to=initial_files) - initial_files
        remaining_bytes.append(sum(file.stat().st_size for file in files))

    monkeypatch.setattr(key_tables, "SHARD_SUMS", 250)
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", save_and_record_shuffle_size)
    with eager_shuffle_cleanup(spark):
        table = KeyTable.build(sums_df, lambda totals: totals, ["total"], out)
    assert len(remaining_bytes) == 4 and max(remaining_bytes) < 2000
    assert table.toArrow().to_pydict() == {
        "key": list(keys),
        "total": list(range(0, 2 * num_keys, 2)),
    }


def test_indexing_peak_memory_is_close_to_index_size():
    keys = np.sort(mix64(np.arange(2**20, dtype=np.uint64)).view(np.int64))
    arrays = KeyArrays.of_sorted([keys, np.arange(len(keys), dtype=np.float32)])
    tracemalloc.start()
    actual = arrays.find(np.append(keys[[7, -1]], keys[7] + 1))
    retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        actual.tolist() == [[7, len(keys) - 1, 0]] and peak_bytes < 1.2 * retained_bytes
    )

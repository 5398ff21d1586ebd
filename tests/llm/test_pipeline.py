from __future__ import annotations

from collections import Counter

import corpus_pipeline
from clickloom.sources.scratch import materialize_as_table
from tests.llm.prose import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import table, tuples


def _with_char_count(rows):
    return rows.selectExpr("*", "bigint(length(text)) AS n_chars")


def test_each_stage_transforms_previous_stage_output(spark):
    # The email address is synthetic.
    pii_text = (
        f"{generate_prose(500, 80)} ida.berg@mail.example.org {generate_prose(501, 80)}"
    )
    clean = [
        (n, generate_prose(n, 150), "aa", ["a", "b", None][n % 3]) for n in range(60)
    ]
    clean += [(60, pii_text, "aa", "a"), (61, generate_prose(61, 9000), None, "a")]
    duplicates = [
        (70, clean[0][1], "aa", "b"),
        (71, clean[1][1] + " ka", "aa", "b"),
        clean[2],
    ]
    low_quality = [
        (80 + n, text, "aa", "a")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "spam " * 50])
    ]
    docs_df = _with_char_count(
        table(spark, clean + duplicates + low_quality, DOCUMENT_SCHEMA)
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_df = with_conflicting_columns(results[-1] if results else docs_df)
        results.append(materialize_as_table(stage(spark, input_df, "")))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])

    filtered, deduplicated, masked, mixed, packed = map(tuples, results)
    assert Counter(row[:4] for row in filtered) == Counter(clean + duplicates)
    assert Counter(row[:4] for row in deduplicated) == Counter(clean)
    [changed] = set(masked) - set(deduplicated)
    assert (
        len(masked) == len(deduplicated)
        and changed[0] == 60
        and "ida.berg" not in changed[1]
    )
    assert set(mixed) == set(masked) and set(Counter(mixed).values()) == {1, 2}
    assert Counter(row[0] for row in packed if row[1] == 0) == Counter(
        row[0] for row in mixed
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    _with_char_count(documents(spark, [])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and not tuples(packed_df)

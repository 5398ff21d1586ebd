"""Generate test text in synthetic languages. All vocabulary is synthetic."""

from __future__ import annotations

import random
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

SYLLABLES = {
    "aa": "ka lo mi ren tas vu ne sho".split(),
    "bb": "zé qui bor dä fy gua xel pé".split(),
    "cc": "да ми ро ску вет на ли жо".split(),
}
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12 34",
    "\u00a0\u3000",
    "𠮷 \x00 \x1c é",
    "long" * 50_000,
]


@cache
def _lexicon(language: str) -> list[str]:
    rng = random.Random(language)
    lengths = (1 + rank.bit_length() // 3 for rank in range(600))
    return ["".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths]


def generate_prose(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate sentences of Zipf-distributed words with occasional line breaks."""
    rng = random.Random(seed)
    lexicon = _lexicon(language)
    tokens = []
    for word in rng.choices(
        lexicon, [1 / rank for rank in range(1, len(lexicon) + 1)], k=num_words
    ):
        is_sentence_start = not tokens or "." in tokens[-1]
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        tokens.append((word.title() if is_sentence_start else word) + separator)
    return "".join(tokens).strip()


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with list indices as ids and a fixed language and source."""
    return table(
        spark,
        [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with operators' output and temporary columns."""
    default_names = (
        "row",
        "id",
        "key",
        "size",
        "group",
        "_0",
        "_origin",
        "_salt",
        "a.b",
    )
    return rows.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*default_names, *names))
    )

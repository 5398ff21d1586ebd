"""Group exact and near duplicates so that heavily duplicated texts do not bias statistics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.frames import join_to_corpus, text_column
from clickloom.llm.near_duplicates import near_duplicate_classes
from clickloom.sources.scratch import materialize_with_cleanup


@dataclass(frozen=True)
class NearDuplicateGroups:
    """Near-duplicate groups in the ``text`` column of ``documents``.

    ``text_key`` is a hash of the text, so exact duplicates share a key. The materialized table
    ``variants`` maps each non-canonical key to its group's canonical key, ``original``.
    """

    documents: DataFrame
    text: str
    variants: DataFrame

    @classmethod
    def find(cls, documents: DataFrame, text_col: str) -> NearDuplicateGroups:
        def build_variants() -> DataFrame:
            classes = near_duplicate_classes(
                _with_text_key(documents, text_col), doc_id="text_key"
            )
            duplicates = classes.filter("NOT kept")
            return duplicates.selectExpr(
                "doc_id text_key", "class_id original"
            ).distinct()

        return cls(
            documents,
            text_col,
            materialize_with_cleanup(documents.sparkSession, build_variants),
        )

    def originals(self) -> DataFrame:
        """Return the ``text`` of every row that is not a near-duplicate variant of another."""
        joined_df = join_to_corpus(
            _with_text_key(self.documents, self.text), self.variants, "text_key"
        )
        return joined_df.filter("original IS NULL").select("text")


def _with_text_key(documents: DataFrame, text_col: str) -> DataFrame:
    return documents.select(text_column(text_col)).withColumn(
        "text_key", F.xxhash64("text")
    )

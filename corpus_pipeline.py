"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Results
are materialized as Parquet so that a failure does not recompute earlier stages. All stages except
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm.kneser_ney import fit_kneser_ney
from clickloom.llm.mixing import mix_sources
from clickloom.llm.near_duplicates import drop_near_duplicates
from clickloom.llm.quality import drop_low_quality
from clickloom.llm.queries import (
    MIX_CONFIG,
    packing_layout,
    read_corpus_table,
    surrogate_key,
)
from clickloom.llm.surrogates import replace_personal_data
from clickloom.sources.scratch import materialize_as_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, or outside their perplexity bands."""
    return drop_low_quality(docs, fit_kneser_ney(docs)).select(*DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogate values. No rows are dropped."""
    masked_df = replace_personal_data(docs, surrogate_key(spark))
    n_chars_sql = "IF(n_entities > 0, length(text), n_chars) AS n_chars"
    return masked_df.selectExpr(*DOCUMENT_COLUMNS[:-1], n_chars_sql)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice appears twice."""
    return mix_sources(docs, MIX_CONFIG).documents.select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("pii_surrogates", mask_personal_data),
    ("source_mix", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs

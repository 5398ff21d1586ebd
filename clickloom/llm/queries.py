"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and reads full Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.extraction import extract_main_text, fit_token_weights
from clickloom.llm.kneser_ney import fit_kneser_ney
from clickloom.llm.language import fit_language_filters, identify_languages
from clickloom.llm.mixing import MixConfig, mix_sources
from clickloom.llm.near_duplicates import near_duplicate_classes
from clickloom.llm.packing import pack_pieces
from clickloom.llm.pivot_index import link_embeddings
from clickloom.llm.pseudo_likelihood import fit_masked_model, score_texts
from clickloom.llm.quality import evaluate_quality
from clickloom.llm.surrogates import replace_personal_data
from clickloom.llm.tokenizing import token_pieces
from clickloom.llm.url_filter import ALLOW, BLOCK, extract_alias_links, evaluate_urls
from clickloom.operators.lookups import Lookup, attach_lookups

SEQUENCE_TOKENS = 2048
# Weights cycle through 5, 2 and 1 over the sources, sorted by code point.
MIX_CONFIG = MixConfig(
    lambda sources: list(islice(cycle((5, 2, 1)), len(sources))), scale=1.5
)

# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.clickloom.surrogate.secret"
PUBLIC_SURROGATE_KEY = "clickloom"

# The (host, path, verdict) rules applied by ``url_verdicts``.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. The default is public and for testing only."""
    return spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY)


def packing_layout(documents: DataFrame) -> DataFrame:
    """Return each piece's position in its sequence, with a checksum instead of its token ids."""
    pieces = token_pieces(documents, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogates, and count the replacements."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return replace_personal_data(documents, surrogate_key(spark))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shards for a mix of 150% of the corpus."""
    mix = mix_sources(read_corpus_table(spark, data_dir), MIX_CONFIG)
    assignments = F.sort_array(F.collect_set(F.struct("epoch", "shard")))
    shards_by_key = mix.documents.groupBy("mix_key").agg(
        assignments["shard"].alias("shards")
    )
    taken_expr = "size * coalesce(array_size(shards), 0) AS taken"
    return attach_lookups(
        mix.sizes, Lookup.build(shards_by_key, ["mix_key"])
    ).selectExpr(
        "doc_id", "size", "source_size", "target", taken_expr, "source", "shards"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are held out from training."""
    fold = F.expr("crc32(string(doc_id)) % 4")
    documents = read_corpus_table(spark, data_dir)
    filters = fit_language_filters(documents.filter(fold != 2))
    predictions = identify_languages(documents, filters, keep=["doc_id"])
    held_out = fold.eqNullSafe(2).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, using weights fitted on the same pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        pages, fit_token_weights(pages), keep=["page_id", "url"]
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, in-corpus perplexity and quality filter result."""
    documents = read_corpus_table(spark, data_dir)
    return evaluate_quality(documents, fit_kneser_ney(documents)).drop("fingerprint")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its own URL rule, falling back to the rules of its aliases."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    return evaluate_urls(
        pages.select("page_id", "url"), rules, extract_alias_links(pages)
    ).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the document to keep in each cluster."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences using best-fit bin packing."""
    return packing_layout(read_corpus_table(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and connected component at cosine similarity >= 0.9."""
    return link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the corpus."""
    documents = read_corpus_table(spark, data_dir)
    return score_texts(documents, fit_masked_model(documents), keep=["doc_id"])

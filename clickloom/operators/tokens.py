"""Bag-of-words encoding for a text column.

A *vocabulary* is a table of ``token`` and ``token_index``, both unique. Indices may have gaps.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.labels import label_counts
from clickloom.functions.quoting import identifier
from clickloom.functions.text import tokens
from clickloom.operators.lookups import (
    Lookup,
    attach_lookups,
    select_broadcast_tables,
    row_size_sql,
)
from clickloom.operators.ordering import NumberedRows
from clickloom.operators.sparse import index_features
from clickloom.sources.folders import BucketSpec
from clickloom.sources.parts import PartitionBuckets
from clickloom.sources.scratch import pin

TOKEN = "token"
TOKEN_INDEX = "token_index"
TOKEN_INDICES = "token_indices"
TOKEN_COUNTS = "token_counts"

# Approximate size of the placeholder for an unused index in a broadcast vocabulary.
PLACEHOLDER_BYTES = 56


def find_frequent_tokens(
    rows: DataFrame,
    text: str,
    min_rows: int,
    label: str | None = None,
    repeats: bool = False,
) -> DataFrame:
    """Return one row per ``token`` with a document frequency of at least ``min_rows``.

    If ``label`` is given, the same pass computes each token's ``labelled_rows`` and ``clicks``.
    These count a token once per row, or once per occurrence if ``repeats`` is set.
    """
    tokenised_df = rows.withColumn("_all", tokens(text)).withColumn(
        "_once", F.array_distinct("_all")
    )
    label_aggregates = label_counts("_label") if label else []
    # With repeats, emit the distinct tokens for document frequency, then all tokens for label counts.
    tokens_sql = "concat(_once, _all)" if repeats else "_once"
    # An inner explode would make Spark add a filter that tokenises every text a second time.
    exploded_df = tokenised_df.withColumn("_distinct", F.size("_once")).selectExpr(
        "*", f"posexplode_outer({tokens_sql}) AS (_place, {TOKEN})"
    )
    if label:
        include_label = F.expr("_place >= _distinct" if repeats else "true")
        exploded_df = exploded_df.withColumn(
            "_label", F.when(include_label, F.col(label))
        )
    return (
        exploded_df.groupBy(TOKEN)
        .agg(F.expr("count_if(_place < _distinct) AS row_count"), *label_aggregates)
        .filter(f"row_count >= {max(min_rows, 1)}")
    )


def build_vocabulary(tokens_df: DataFrame) -> NumberedRows:
    """Assign indices to a table of distinct tokens in code point order."""
    return index_features(tokens_df.select(TOKEN), [TOKEN], TOKEN_INDEX)


def attach_token_counts(
    rows: DataFrame, text: str, vocabulary: DataFrame, buckets: BucketSpec | None = None
) -> DataFrame:
    """Add ascending ``token_indices`` and their ``token_counts`` for in-vocabulary tokens.

    Both arrays are empty if a row has none. ``vocabulary`` must be saved or pinned. If it is small
    enough to broadcast, encoding needs no shuffle. Otherwise it uses joins, which shuffle the rows
    unless they are stored in ``buckets``.
    """
    vocab_df = vocabulary.select(TOKEN, TOKEN_INDEX)
    [(num_tokens, min_index, max_index, size_bytes)] = vocab_df.selectExpr(
        "count(*)",
        f"min({TOKEN_INDEX})",
        f"max({TOKEN_INDEX})",
        f"sum({row_size_sql(vocab_df.schema)})",
    ).collect()
    if num_tokens:
        indices = range(min_index, max_index + 1)
        padded_bytes = size_bytes + PLACEHOLDER_BYTES * (len(indices) - num_tokens)
        if all(select_broadcast_tables(rows.sparkSession, [padded_bytes])):
            return _count_with_vectorizer(rows, text, vocab_df, indices)
    count_tokens = (
        _count_by_partition
        if isinstance(buckets, PartitionBuckets)
        else _count_with_joins
    )
    return count_tokens(rows, text, Lookup(vocab_df, [TOKEN], size_bytes or 0), buckets)


def explode_token_counts(
    rows: DataFrame, text: str, vocabulary: DataFrame
) -> DataFrame:
    """Explode each row into its in-vocabulary tokens, each with its index and ``token_count``."""
    exploded_df = attach_token_counts(rows, text, vocabulary).select(
        *rows.columns,
        F.inline(F.arrays_zip(TOKEN_INDICES, TOKEN_COUNTS)).alias(
            TOKEN_INDEX, "token_count"
        ),
    )
    return attach_lookups(
        exploded_df,
        Lookup.from_stored(vocabulary.select(TOKEN, TOKEN_INDEX), [TOKEN_INDEX]),
    )


def _count_with_vectorizer(
    rows: DataFrame, text: str, vocabulary: DataFrame, indices: range
) -> DataFrame:
    """Encode with MLlib's ``CountVectorizerModel``, collecting the vocabulary within the JVM.

    The model indexes terms by position, so gaps are padded with placeholders that match no token.
    """
    spark = rows.sparkSession
    placeholders = spark.range(indices.start, indices.stop, 1, 1).selectExpr(
        "' ' || id", "int(id)"
    )
    # A placeholder starts with a space, so it sorts before any token with the same index.
    by_index = vocabulary.union(placeholders).coalesce(1).groupBy(TOKEN_INDEX)
    terms = by_index.agg(F.max(TOKEN).alias(TOKEN)).orderBy(TOKEN_INDEX).select(TOKEN)
    jvm_spark = spark._jvm.org.apache.spark
    jvm_terms = getattr(terms._jdf, "as")(jvm_spark.sql.Encoders.STRING())
    vectorizer = CountVectorizerModel(
        jvm_spark.ml.feature.CountVectorizerModel(jvm_terms.collect())
    )
    vectorizer.setInputCol("_tokens").setOutputCol("_vector")
    shifted_indices = f"transform(_bag.indices, place -> place + {indices.start})"
    return (
        vectorizer.transform(rows.withColumn("_tokens", tokens(text)))
        .withColumn("_bag", F.unwrap_udt("_vector"))
        .selectExpr(
            "*",
            f"{shifted_indices if indices.start else '_bag.indices'} AS {TOKEN_INDICES}",
            f"cast(_bag.values AS array<int>) AS {TOKEN_COUNTS}",
        )
        .drop("_tokens", "_vector", "_bag")
    )


def _count_by_partition(
    rows: DataFrame, text: str, vocabulary: Lookup, parts: PartitionBuckets
) -> DataFrame:
    """Encode each partition's distinct texts locally, shuffling only its distinct tokens.

    A hash of the text is the join key, so long texts are not copied to every token row.
    """
    join_keys = [parts.key, "_text"]
    hashed_df = rows.withColumn(
        "_text", F.unhex(F.sha2(F.col(text).cast("string"), 256))
    )
    texts = hashed_df.select(*join_keys, text).distinct()
    occurrences = texts.select(*join_keys, F.explode_outer(tokens(text)).alias(TOKEN))
    run_ends_sql = "transform(_all, (index, place) -> IF(index = get(_all, place + 1), 0, place + 1))"
    token_counts = (
        attach_lookups(occurrences, vocabulary, buckets=parts)
        .groupBy(*join_keys)
        .agg(F.sort_array(F.collect_list(TOKEN_INDEX)).alias("_all"))
        .withColumn("_ends", F.expr(f"array_remove({run_ends_sql}, 0)"))
        .selectExpr(
            *join_keys,
            f"transform(_ends, stop -> _all[stop - 1]) AS {TOKEN_INDICES}",
            f"transform(_ends, (stop, at) -> stop - nvl(get(_ends, at - 1), 0)) AS {TOKEN_COUNTS}",
        )
    )
    token_cols = [
        F.coalesce(name, F.array()).alias(name)
        for name in (TOKEN_INDICES, TOKEN_COUNTS)
    ]
    joined_df = hashed_df.join(token_counts.hint("shuffle_hash"), join_keys, "left")
    return joined_df.select(*map(identifier, rows.columns), *token_cols)


def _count_with_joins(
    rows: DataFrame, text: str, vocabulary: Lookup, buckets: BucketSpec | None
) -> DataFrame:
    """Encode each distinct text once, using a surrogate key to keep long texts off token rows."""
    texts = pin(
        rows.select(text)
        .distinct()
        .withColumn("_text", F.monotonically_increasing_id())
    )
    occurrences = texts.select("_text", F.explode(tokens(text)).alias(TOKEN))
    token_counts = (
        attach_lookups(occurrences, vocabulary)
        .groupBy("_text", TOKEN_INDEX)
        .agg(F.expr(f"int(count({TOKEN_INDEX})) AS n"))
        .filter("n > 0")
        .groupBy("_text")
        .agg(F.sort_array(F.collect_list(F.struct(TOKEN_INDEX, "n"))).alias("_bag"))
        .selectExpr(
            "_text",
            f"_bag.{TOKEN_INDEX} AS {TOKEN_INDICES}",
            f"_bag.n AS {TOKEN_COUNTS}",
        )
    )
    counts_by_text = texts.join(token_counts.hint("merge"), "_text").drop("_text")
    return attach_lookups(
        rows, Lookup.build(counts_by_text, [text]), buckets=buckets
    ).withColumns(
        {name: F.coalesce(name, F.array()) for name in (TOKEN_INDICES, TOKEN_COUNTS)}
    )

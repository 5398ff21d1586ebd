"""Cluster near-duplicate texts using ProbMinHash LSH banding and exact verification.

1. Sketch each text before any shuffle, and collapse exact duplicates into one row.
2. Group sketches that share a band and are similar overall into candidate clusters.
3. Shuffle only the candidate texts, and link those within each cluster by exact similarity.

Steps 2 and 3 emit spanning edges instead of all pairs, and split groups of any size into blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.components import connected_components
from clickloom.llm.frames import (
    join_to_corpus,
    column,
    restore_input_columns,
    nest_input_columns,
    text_column,
)
from clickloom.llm.probminhash import ShingleCounts
from clickloom.llm.tasks import annotate
from clickloom.llm.texts import GOLDEN_RATIO_64, WORD_PATTERN, mix64
from clickloom.llm.tiles import (
    Indices,
    find_component_roots,
    drop_singleton_groups,
    spanning_links,
)
from clickloom.operators.lookups import Lookup, attach_lookups
from clickloom.sources.scratch import materialize_as_table

# Skip verification if sketch similarity is more than this many standard errors below the threshold.
SKETCH_MARGIN = 4.5
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDuplicateSearch:
    """Settings for linking texts whose shingles reach a probability Jaccard ``threshold``.

    Recall is 0.9999 for pairs exactly at the default threshold and higher for more similar pairs.
    Each task compares two blocks of about ``block_rows`` rows or ``block_bytes`` bytes.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6
    block_rows: int = 512
    block_bytes: int = 4 << 20

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def sketch(self, texts: pa.Array) -> Sequence:
        """Return each text's band hashes and a digest with one byte per register."""
        sketches = ShingleCounts.of_texts(texts, self.shingle_words).sketches(
            self.registers
        )
        register_hashes = mix64(
            sketches + np.arange(self.registers, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        band_hashes = (
            register_hashes.reshape(len(texts), self.bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )
        return list(band_hashes), [
            digest.tobytes() for digest in register_hashes.astype(np.uint8)
        ]

    def connect_digests(
        self, payloads: np.ndarray, left: Indices, right: Indices
    ) -> Indices:
        """Cluster digests that are similar enough to be candidates for exact verification."""
        digests = np.frombuffer(b"".join(payloads), np.uint8).reshape(len(payloads), -1)
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / self.registers)
        min_matches = self.registers * (self.threshold - SKETCH_MARGIN * std_error)
        if (digests == digests[0]).sum(axis=1).min() >= min_matches:
            return np.zeros(len(payloads), np.int64)
        match_counts = (digests[left, None] == digests[right]).sum(
            axis=2, dtype=np.uint16
        )
        is_candidate = (match_counts >= min_matches) & (left[:, None] != right)
        return find_component_roots(len(payloads), left, right, is_candidate)

    def connect_texts(
        self, payloads: np.ndarray, left: Indices, right: Indices
    ) -> Indices:
        """Cluster texts whose exact similarity meets the threshold."""
        shingles = ShingleCounts.of_texts(
            pa.array(payloads, pa.binary()), self.shingle_words
        )
        min_similarity = self.threshold - ROUNDING_TOLERANCE
        is_candidate = shingles.similarity_bounds(left, right) >= min_similarity
        return find_component_roots(
            len(payloads),
            left,
            right,
            is_candidate,
            lambda *pair: shingles.similarity(*pair) >= min_similarity,
        )


def near_duplicate_classes(
    documents: DataFrame,
    search: NearDuplicateSearch = NearDuplicateSearch(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer ``doc_id``, ``class_id`` and ``kept`` flag for each row.

    The class id is the smallest id in the text's connected component, and that row is kept. A text
    with fewer than five words is a single shingle. A text that is null or has no words forms a
    singleton class. Duplicate rows get the same result. A row with a null id can only join the
    class of its exact duplicates.
    """
    doc_keys = documents.select(*_key_columns(doc_id, text))
    class_lookup = Lookup.from_stored(
        _build_class_table(documents, search, doc_id, text), ["text_key"]
    )
    return (
        attach_lookups(doc_keys, class_lookup)
        .selectExpr("id AS doc_id", "coalesce(class_id, id) AS class_id")
        .withColumn("kept", F.expr("doc_id <=> class_id"))
    )


def drop_near_duplicates(
    documents: DataFrame,
    search: NearDuplicateSearch = NearDuplicateSearch(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unchanged row per ``near_duplicate_classes`` class, even if that row is repeated."""
    classes = _build_class_table(documents, search, doc_id, text)
    labeled_docs = join_to_corpus(
        nest_input_columns(documents, *_key_columns(doc_id, text)), classes, "text_key"
    )
    representatives = labeled_docs.filter("id = class_id").dropDuplicates(["class_id"])
    return restore_input_columns(
        labeled_docs.filter("class_id IS NULL").unionByName(representatives)
    )


def _key_columns(doc_id: str, text: str) -> list[Column]:
    return [
        column(doc_id).cast("long").alias("id"),
        F.xxhash64(column(text)).alias("text_key"),
    ]


def _build_class_table(
    documents: DataFrame, search: NearDuplicateSearch, doc_id: str, text: str
) -> DataFrame:
    """Materialize the ``class_id`` of each ``text_key`` that has an exact or near duplicate."""
    docs = documents.select(*_key_columns(doc_id, text), text_column(text))
    docs = docs.filter(F.col("text").rlike(WORD_PATTERN))
    sketch_schema = "bands array<long>, payload binary"
    sketches = annotate(docs, "text", search.sketch, sketch_schema, ["id", "text_key"])
    distinct_texts = materialize_as_table(
        sketches.groupBy("text_key")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            *(F.any_value(name).alias(name) for name in ("bands", "payload")),
        )
        .filter("id IS NOT NULL")
    )

    row_load = F.lit(1 / search.block_rows)
    buckets = distinct_texts.select(
        F.explode("bands").alias("group"), "id", row_load.alias("load")
    )
    bucketed_digests = drop_singleton_groups(buckets).join(
        distinct_texts.select("id", "payload").hint("merge"), "id"
    )
    clusters = connected_components(
        spanning_links(bucketed_digests, search.connect_digests)
    )

    candidate_keys = materialize_as_table(
        distinct_texts.select("id", "text_key").join(clusters.toDF("id", "group"), "id")
    )
    load = F.greatest(
        row_load, F.least(F.octet_length("text") / search.block_bytes, F.lit(1.0))
    )
    candidates = materialize_as_table(
        join_to_corpus(docs, candidate_keys, "id", "text_key")
        .filter("group IS NOT NULL")
        .select(
            "group",
            "id",
            "text_key",
            load.alias("load"),
            F.expr("binary(text) AS payload"),
        )
        .dropDuplicates(["text_key"])
        .drop("text_key")
    )
    verified_clusters = connected_components(
        spanning_links(drop_singleton_groups(candidates), search.connect_texts)
    )
    return materialize_as_table(
        distinct_texts.join(verified_clusters.toDF("id", "component"), "id", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("text_key", "coalesce(component, id) AS class_id")
    )

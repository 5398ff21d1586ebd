"""Near-duplicate detection for embeddings using a pivot-permutation index.

Each vector is encoded as an ordered list of its nearest pivots and added to their posting lists.
Two vectors are candidates if they share enough pivots, and are linked if their exact cosine
similarity meets the threshold. Each pair is evaluated once, in the posting list of its lowest
shared pivot. Posting lists hold coarse sketches; a full vector is only shuffled to the lists in
which it may have a match.

Pivots are seeded random directions. The probability of finding a pair therefore depends only on
its angle, not on the data, so recall can be estimated on simulated pairs before building the index.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.coarse_vectors import may_reach_similarity, sketch
from clickloom.llm.components import connected_components
from clickloom.llm.frames import column
from clickloom.llm.tasks import Batches, Group, map_batches
from clickloom.llm.tiles import Indices, find_component_roots, map_tiles
from clickloom.operators.lookups import Lookup, attach_lookups
from clickloom.sources.scratch import materialize_as_table

TRIAL_PAIRS = 1000
# Maximum number of elements in a task's pivot matrix and in a single score matrix.
MAX_PIVOT_CELLS = 1 << 24
MAX_SCORE_CELLS = 1 << 21
# Dense clusters beyond this limit fall back to full pairwise comparison.
MAX_DENSE_CORES = 2048


@dataclass(frozen=True)
class PivotIndex:
    """Indexes vectors by their ``nearest`` pivots; candidates share at least ``min_shared``.

    The pivot count is chosen to meet the target ``recall`` for pairs exactly at the cosine
    ``threshold``; more similar pairs have higher recall. Each task compares two blocks of about
    ``block_rows`` rows.
    """

    threshold: float = 0.9
    nearest: int = 12
    min_shared: int = 2
    recall: float = 0.97
    block_rows: int = 512
    seed: int = 0

    def pivot_count(self, dimension: int, num_vectors: int) -> int:
        """Pick a pivot count balancing encoding and comparison cost, halved until recall is met."""
        count = min(
            int(self.nearest * math.sqrt(num_vectors)), MAX_PIVOT_CELLS // dimension
        )
        while (
            count > self.nearest
            and self.expected_recall(dimension, count) < self.recall
        ):
            count //= 2
        return max(count, self.nearest)

    def expected_recall(self, dimension: int, num_pivots: int) -> float:
        """Return the fraction of simulated pairs at the threshold that become candidates."""
        if dimension == 1:
            return 1.0
        base, orthogonal = np.random.default_rng([self.seed, 1]).normal(
            size=(2, TRIAL_PAIRS, dimension)
        )
        base = normalize_vectors(base)
        orthogonal = normalize_vectors(
            orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
        )
        rotated = self.threshold * base + math.sqrt(1 - self.threshold**2) * orthogonal
        shared = (
            self.describe(base, num_pivots)[:, None]
            == self.describe(rotated, num_pivots)[:, :, None]
        )
        return float((shared.sum(axis=(1, 2)) >= self.min_shared).mean())

    def describe(self, vectors: np.ndarray, num_pivots: int) -> np.ndarray:
        """Return the indices of each unit vector's nearest pivots, nearest first."""
        directions = _generate_pivots(self.seed, vectors.shape[1], num_pivots)
        results = []
        for chunk in np.array_split(
            vectors, math.ceil(len(vectors) * num_pivots / MAX_SCORE_CELLS)
        ):
            distances = -chunk.astype(np.float32) @ directions.T
            top_k = distances.argpartition(self.nearest - 1, axis=1)[:, : self.nearest]
            order = np.take_along_axis(distances, top_k, axis=1).argsort(axis=1)
            results.append(np.take_along_axis(top_k, order, axis=1).astype(np.int32))
        return np.concatenate(results)

    def candidates(self, rows: Group, left: Indices, right: Indices) -> np.ndarray:
        """Return a mask of pairs sharing enough pivots, none lower than the posting list's own."""
        row_pivots = np.stack(rows["pivots"])
        group_pivot = rows["group"][0] % 2**32
        pivots, inverse, counts = np.unique(
            row_pivots, return_inverse=True, return_counts=True
        )
        has_pivot = np.zeros((len(row_pivots), len(pivots)), bool)
        np.put_along_axis(has_pivot, inverse.reshape(row_pivots.shape), True, axis=1)

        def count_shared(pivot_mask: np.ndarray) -> np.ndarray:
            incidence = has_pivot[:, pivot_mask & (counts > 1)].astype(np.float32)
            return incidence[left] @ incidence[right].T

        is_candidate = count_shared(pivots < group_pivot) == 0
        is_candidate &= count_shared(pivots >= group_pivot) >= self.min_shared
        return np.triu(is_candidate, 1) if np.array_equal(left, right) else is_candidate

    def screen_tile(
        self, rows: Group, left: Indices, right: Indices
    ) -> Sequence[np.ndarray]:
        """Return the group and id of rows with a candidate that passes the sketch prefilter."""
        may_match = may_reach_similarity(
            rows["sketch"], rows["group"][0] >> 32, left, right, self.threshold
        )
        may_match &= left[:, None] != right
        if may_match.any():
            may_match &= self.candidates(rows, left, right)
        indices = np.union1d(left[may_match.any(axis=1)], right[may_match.any(axis=0)])
        return rows["group"][indices], rows["id"][indices]

    def link_tile(
        self, rows: Group, left: Indices, right: Indices
    ) -> Sequence[np.ndarray]:
        """Return the key, id, linked row count and component root of a tile's linked vectors."""
        vectors = normalize_vectors(np.stack(rows["vector"]))
        is_linked = self.candidates(rows, left, right)
        is_linked &= vectors[left] @ vectors[right].T >= self.threshold
        link_counts = np.zeros(len(vectors), np.int64)
        link_counts[left] += is_linked @ rows["copies"][right]
        link_counts[right] += rows["copies"][left] @ is_linked
        roots = rows["id"][find_component_roots(len(vectors), left, right, is_linked)]
        return [
            values[link_counts > 0]
            for values in (rows["key"], rows["id"], link_counts, roots)
        ]


def link_embeddings(
    embeddings: DataFrame,
    index: PivotIndex = PivotIndex(),
    vec_id_col: str = "vec_id",
    embedding_col: str = "embedding",
) -> DataFrame:
    """Return the integer ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag of each row.

    ``n_links`` counts the other directly linked rows, including duplicates. The component id is
    the smallest id in the connected component. The cosine threshold is inclusive. A row has no
    links if its id or vector is null, or if the vector is zero or has a null or non-finite
    element. Vectors of different dimensions are never linked.
    """
    is_valid = """id IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    rows = embeddings.select(
        column(vec_id_col).cast("long").alias("id"),
        column(embedding_col).alias("vector"),
    ).withColumn("key", F.expr(f"IF({is_valid}, xxhash64(vector), NULL)"))
    vectors = _assign_dense_cores(
        _add_pivots_and_sketches(rows.filter("key IS NOT NULL"), index), index
    )
    verified_links = _compare_candidates(vectors, index)
    core_members = vectors.filter("part IS NOT NULL")
    cores = core_members.groupBy("part").agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    core_members = core_members.join(F.broadcast(cores), "part")
    core_links = core_members.selectExpr("key", "id", "total - copies", "root")
    duplicate_links = vectors.filter("copies > 1").selectExpr(
        "key", "id", "copies - 1", "id"
    )
    all_links = materialize_as_table(
        verified_links.union(core_links).union(duplicate_links)
    )

    components = connected_components(all_links.select("id", "root")).toDF(
        "first_id", "component"
    )
    totals = all_links.groupBy("key").agg(
        F.min("id").alias("first_id"), F.sum("links").alias("links")
    )
    link_lookup = Lookup.build(totals.join(components, "first_id", "left"), ["key"])
    return (
        attach_lookups(rows.drop("vector"), link_lookup)
        .selectExpr(
            "id AS vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(component, first_id, id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@lru_cache(maxsize=2)
def _generate_pivots(seed: int, dimension: int, count: int) -> np.ndarray:
    directions = np.random.default_rng([seed, 0]).standard_normal(
        (count, dimension), np.float32
    )
    return directions / np.linalg.norm(directions, axis=1, keepdims=True)


def _add_pivots_and_sketches(rows: DataFrame, index: PivotIndex) -> DataFrame:
    """Deduplicate vectors and add ``pivots`` and ``sketch``. Each dimension has its own pivots."""
    vector_counts = (
        rows.groupBy(F.size("vector")).agg(F.count_distinct("key")).collect()
    )
    pivot_counts = {
        dimension: index.pivot_count(dimension, count)
        for dimension, count in vector_counts
    }
    distinct = rows.groupBy("key").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.expr("first(vector) vector"),
    )

    def encode(unit_vectors: np.ndarray) -> Sequence:
        return index.describe(
            unit_vectors, pivot_counts[unit_vectors.shape[1]]
        ), sketch(unit_vectors)

    return _add_columns(distinct, "pivots array<int>, sketch binary", encode)


def _compare_candidates(vectors: DataFrame, index: PivotIndex) -> DataFrame:
    """Prefilter the posting lists by sketch, then run ``link_tile`` on the remaining vectors."""
    load_expr = f"1D / {index.block_rows} AS load"
    group_expr = (
        f"explode(transform(pivots, pivot -> size(vector) * {2**32} + pivot)) AS group"
    )
    postings = vectors.selectExpr(
        "id", "part", "pivots", "sketch", group_expr, load_expr
    )
    screened = map_tiles(postings, index.screen_tile, "group long, id long")
    group_lookup = Lookup.build(
        screened.groupBy("id").agg(F.collect_set("group").alias("groups")), ["id"]
    )
    candidates = attach_lookups(vectors.drop("sketch"), group_lookup).selectExpr(
        "* EXCEPT (groups)", "explode(groups) AS group", load_expr
    )
    return map_tiles(
        candidates, index.link_tile, "key long, id long, links long, root long"
    )


def _assign_dense_cores(vectors: DataFrame, index: PivotIndex) -> DataFrame:
    """Add ``part``: the id of the dense core containing the vector, or null.

    One vector from each oversized pivot cell is used as a centre. By the triangle inequality, all
    vectors within half the threshold angle of it are linked, so they need no pairwise comparison.
    """
    cells = vectors.groupBy(F.size("vector"), F.col("pivots")[0]).agg(
        F.count("*").alias("rows"), F.min("key").alias("key")
    )
    oversized = cells.filter(F.col("rows") > index.block_rows).orderBy(
        F.desc("rows"), "key"
    )
    keys = [cell.key for cell in oversized.take(MAX_DENSE_CORES)]
    if not keys:
        return vectors.withColumn("part", F.lit(None).cast("long"))
    centres = dict(
        vectors.filter(F.col("key").isin(keys)).select("key", "vector").collect()
    )
    centres = [normalize_vectors(np.array([centres[key]]))[0] for key in keys]
    core_threshold = math.sqrt((1 + index.threshold) / 2) + 1e-12

    def assign_core_ids(unit_vectors: np.ndarray) -> Sequence:
        core_ids = np.full(len(unit_vectors), None)
        for core_id, centre in reversed(list(enumerate(centres))):
            if len(centre) == unit_vectors.shape[1]:
                core_ids[unit_vectors @ centre >= core_threshold] = core_id
        return [core_ids]

    return _add_columns(vectors, "part long", assign_core_ids)


def _add_columns(
    vectors: DataFrame, fields: str, compute: Callable[[np.ndarray], Sequence]
) -> DataFrame:
    """Add columns computed from the unit vectors of each dimension and materialize the result."""

    def process_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            dimensions, results_by_row = (
                pc.list_value_length(batch["vector"]).to_numpy(),
                {},
            )
            for dimension in np.unique(dimensions):
                indices = np.flatnonzero(dimensions == dimension)
                values = batch["vector"].take(indices).flatten().to_numpy()
                columns = compute(normalize_vectors(values.reshape(-1, dimension)))
                results_by_row.update(zip(indices, zip(*columns)))
            yield *batch.columns, *map(
                list, zip(*(results_by_row[i] for i in range(len(batch))))
            )

    schema = ", ".join([*map(" ".join, vectors.dtypes), fields])
    return materialize_as_table(map_batches(vectors, process_batches, schema))

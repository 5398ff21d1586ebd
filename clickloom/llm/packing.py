"""Bulk-synchronous best-fit bin packing of pieces into fixed-capacity sequences.

Each sweep range-sorts the pending pieces together with the gaps (free space in sequences), largest
first. Best fit then reduces to bracket matching, with gaps as opening brackets and pieces as
closing ones: a piece gets the nearest preceding gap not taken by a larger piece. Matching brackets
have the same depth, which is derived from a row's rank, so all pieces are assigned in parallel
without conflicts. The largest unmatched pieces open new sequences, up to a lower bound on the
number needed, and the gaps are updated for the next sweep. Only counts per length are collected to
the driver, and every sweep is materialized.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.frames import column, restore_input_columns, nest_input_columns
from clickloom.operators.ordering import add_row_numbers
from clickloom.sources.scratch import materialize_as_table


@dataclass(frozen=True)
class SizeHistogram:
    """Counts of pending ``pieces`` and open ``gaps``, indexed by size from 0 to the capacity."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> SizeHistogram:
        counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, size, row_count in (
            state.groupBy("is_gap", "size").count().collect()
        ):
            counts[int(is_gap), size] = row_count
        return cls(*counts)

    @property
    def sizes(self) -> np.ndarray:
        return np.arange(len(self.pieces))

    @cached_property
    def slots(self) -> np.ndarray:
        """The number of equal slots each gap size is split into, so tiny pieces need few sweeps."""
        pieces_per_gap = self.sizes // np.flatnonzero(self.pieces)[-1]
        return pieces_per_gap.clip(
            1, -(-self.pieces.sum() // max(self.gaps[pieces_per_gap > 1].sum(), 1))
        )

    @cached_property
    def offers(self) -> np.ndarray:
        """The number of slots of each size."""
        counts = np.zeros_like(self.gaps)
        np.add.at(counts, self.sizes // self.slots, self.gaps * self.slots)
        return counts

    def needed_sequences(self) -> int:
        """Return a lower bound on the number of new sequences.

        For every size, there must be space for all pieces of that size or larger.
        """
        capacity, sizes = len(self.pieces) - 1, self.sizes
        token_bound = (
            _reverse_cumsum((self.pieces - self.gaps) * sizes).max() / capacity
        )
        cumulative_pieces = _reverse_cumsum(self.pieces)
        cumulative_gaps = _reverse_cumsum(self.gaps)
        count_bounds = (
            (cumulative_pieces[size] - cumulative_gaps[size::size].sum())
            / (capacity // size)
            for size in np.flatnonzero(self.pieces)
        )
        return int(np.ceil(max(0, token_bound, *count_bounds)))

    def openings(self, limit: int) -> dict[int, int]:
        """Plan up to ``limit`` new sequences for the largest unmatched pieces.

        Return a mapping from pieces per sequence to the number of such sequences.
        """
        capacity = len(self.pieces) - 1
        sequence_counts = {}
        num_placed = 0
        unmatched = np.maximum.accumulate((self.pieces - self.offers)[::-1].cumsum())
        for size, num_unmatched in zip(range(capacity, 0, -1), unmatched.tolist()):
            pieces_per_sequence = capacity // size
            if (
                count := min(
                    limit, -(-(num_unmatched - num_placed) // pieces_per_sequence)
                )
            ) > 0:
                sequence_counts[pieces_per_sequence] = (
                    sequence_counts.get(pieces_per_sequence, 0) + count
                )
                num_placed = num_placed + count * pieces_per_sequence
                limit = limit - count
        return sequence_counts


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, length: str = "length"
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Sweeps repeat until every piece is placed, and only open sequences guaranteed to be needed.
    Length ties are broken by a row hash, so the result is independent of the input partitioning.
    Duplicate rows are packed separately. Both columns are null if the length is null, less than 1
    or greater than ``capacity``. An empty input produces an empty result.
    """
    staged_pieces = materialize_as_table(
        nest_input_columns(
            pieces, column(length).try_cast("int").alias("size")
        ).selectExpr(
            "*", "xxhash64(to_json(row)) AS tie", "monotonically_increasing_id() AS id"
        )
    )
    state = staged_pieces.filter(F.col("size").between(1, capacity))
    state = state.selectExpr("id", "tie", "size", "false AS is_gap")
    assignments = [state.limit(0).selectExpr("id", "tie", "size", "id AS sequence_id")]
    num_sequences = 0
    while (histogram := SizeHistogram.of(state, capacity)).pieces.any():
        if num_over_half := histogram.pieces[capacity // 2 + 1 :].sum():
            max_new_sequences = num_over_half
        else:
            max_new_sequences = histogram.needed_sequences()
        openings = histogram.openings(int(max_new_sequences))
        sweep_result = materialize_as_table(
            _sweep(state, histogram, openings, num_sequences)
        )
        assignments.append(sweep_result.filter("sequence_id IS NOT NULL"))

        gap_deltas = state.filter("is_gap").select("id", "size")
        gap_deltas = gap_deltas.union(
            assignments[-1].selectExpr("sequence_id", "-size")
        )
        gap_size = F.expr(
            f"int(sum(size) + IF(id < {num_sequences}, 0, {capacity})) AS size"
        )
        gaps = materialize_as_table(
            gap_deltas.groupBy("id").agg(gap_size).filter("size > 0")
        )
        pending = sweep_result.filter("sequence_id IS NULL").selectExpr(
            "id", "tie", "size", "false is_gap"
        )
        state = pending.union(
            gaps.selectExpr("id", "id AS tie", "size", "true AS is_gap")
        )
        num_sequences += sum(openings.values())

    # A sequence holds at most ``capacity`` pieces, so the window partitions are small.
    window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "tie", "id")
    offset = F.sum("size").over(window) - F.col("size")
    placements = reduce(DataFrame.union, assignments).select(
        "id", "sequence_id", offset.alias("offset")
    )
    return restore_input_columns(
        staged_pieces.join(placements, "id", "left"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed ``token_pieces`` into training rows of token ``ids`` and piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, next) -> so_far || next) AS ids",
            "pieces.offset AS offsets",
        )
    )


def _sweep(
    state: DataFrame, census: SizeHistogram, openings: dict[int, int], first_new: int
) -> DataFrame:
    """Assign each pending piece an existing or new ``sequence_id``, or null if it is not placed."""
    min_piece_size = np.flatnonzero(census.pieces)[0]
    pieces_and_slots = (
        state.filter(f"size >= {min_piece_size}")
        .withColumn(
            "slots", F.when(F.col("is_gap"), _lookup_by_size(census.slots)).otherwise(1)
        )
        .withColumn(
            "size", F.expr("explode(array_repeat(int(size DIV slots), int(slots)))")
        )
        .drop("slots")
    )
    ranked = add_row_numbers(
        pieces_and_slots, [F.desc("size"), F.desc("is_gap"), "tie", "id"], "rank"
    ).rows

    larger_pieces = _lookup_by_size(_reverse_cumsum(census.pieces) - census.pieces)
    fitting_slots = _lookup_by_size(_reverse_cumsum(census.offers))
    depth = F.when(F.col("is_gap"), F.col("rank") + 1 - 2 * larger_pieces)
    # Each depth has at most one gap and one piece per size, so the window partitions are small.
    prev_gap_id = F.lag(F.expr("IF(is_gap, id, NULL)")).over(
        Window.partitionBy("depth").orderBy("rank")
    )

    # Unmatched pieces have depths 0, -1, -2 and so on, in descending size order.
    new_sequence_ids, num_placed = [], 0
    for pieces_per_sequence, count in openings.items():
        sequence_id_sql = (
            f"{first_new} + (-depth - {num_placed}) DIV {pieces_per_sequence}"
        )
        num_placed = num_placed + pieces_per_sequence * count
        first_new = first_new + count
        new_sequence_ids.append(
            F.expr(f"IF(-depth < {num_placed}, {sequence_id_sql}, NULL)")
        )
    return (
        ranked.withColumn("depth", depth.otherwise(2 * fitting_slots - F.col("rank")))
        .withColumn("matched", prev_gap_id)
        .filter("NOT is_gap")
        .select(
            "id",
            "tie",
            "size",
            F.coalesce("matched", *new_sequence_ids).alias("sequence_id"),
        )
    )


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    """Return suffix sums: for each size, the total count of that size or larger."""
    return counts[::-1].cumsum()[::-1]


def _lookup_by_size(values: np.ndarray) -> Column:
    return F.split(F.lit(" ".join(map(str, values))), " ").cast("array<long>")[
        F.col("size")
    ]

"""Pairwise comparison within groups of any size, without materializing pairs or skewing tasks.

Each group is split into blocks of bounded size, and a task compares one pair of blocks (a *tile*)
at a time. Members already known to be connected form a *part*, which is never compared with itself.
The cost for a large group of near duplicates is therefore linear in its size, while every pair
that could still add an edge is compared.

Members have an integer ``group`` and ``id``, and a ``load``: the fraction of a block they occupy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.frames import join_to_corpus
from clickloom.llm.tasks import Group, map_groups
from clickloom.operators.lookups import Lookup, attach_lookups
from clickloom.sources.scratch import materialize_as_table

Indices = np.ndarray
# Takes payloads and a tile's left and right indices; returns the lowest index in each row's component.
Connector = Callable[[np.ndarray, Indices, Indices], Indices]

# About this many members of a large group are replicated to all its blocks to link components.
NUM_ANCHORS = 16
# Minimum fraction of its block that a component must cover to become a separate part.
MIN_PART_SHARE = 1 / 16


def map_tiles(
    members: DataFrame,
    func: Callable[[Group, Indices, Indices], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Call ``func(rows, left, right)`` for each tile of the materialized ``members``, sorted by id.

    Each pair in a group is compared in exactly one tile, unless it shares a non-null ``part``.
    ``left`` and ``right`` are the two blocks' row indices, equal if a block is paired with itself.
    """
    parts = (
        members.groupBy("group", "part")
        .agg(F.ceil(F.sum("load")).alias("blocks"))
        .groupBy("group")
        .agg(F.collect_list(F.struct("part", "blocks")).alias("parts"))
    )
    own_block = "xxhash64(part, pmod(xxhash64(id), filter(parts, p -> p.part <=> part)[0].blocks))"
    other_blocks = """flatten(transform(
        filter(parts, p -> coalesce(p.part != part, true)),
        p -> transform(sequence(0L, p.blocks - 1), number -> xxhash64(p.part, number))))"""
    tiles = (
        join_to_corpus(members, materialize_as_table(parts), "group")
        .selectExpr("*", f"{own_block} AS block")
        .selectExpr("* EXCEPT (parts, part, load)", f"explode({other_blocks}) AS other")
        .selectExpr(
            "*", "xxhash64(group, least(block, other), greatest(block, other)) AS tile"
        )
        .selectExpr(
            "* EXCEPT (block, other)",
            "block <= other AS left",
            "block >= other AS right",
        )
    )

    def process_tile(rows: Group) -> Sequence[np.ndarray]:
        return func(rows, np.flatnonzero(rows["left"]), np.flatnonzero(rows["right"]))

    return map_groups(tiles, ["tile"], ["id"], process_tile, schema)


def drop_singleton_groups(members: DataFrame) -> DataFrame:
    """Drop single-member groups and add each remaining group's ``size`` and ``blocks`` count."""
    sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), F.ceil(F.sum("load")).alias("blocks")
    )
    return attach_lookups(
        members, Lookup.build(sizes.filter("size > 1"), ["group"])
    ).filter("size > 1")


def spanning_links(members: DataFrame, connect: Connector) -> DataFrame:
    """Return ``(id, root)`` edges giving the same components as an all-pairs comparison per group.

    ``members`` comes from ``drop_singleton_groups`` and has a binary ``payload`` for ``connect``.
    Components are first found within each block, which resolves single-block groups. In larger
    groups, members connected to the same anchor form a part, and tiles compare the remaining pairs.
    """

    def connect_block(rows: Group) -> Sequence[np.ndarray]:
        indices = np.arange(len(rows["id"]))
        roots = connect(rows["payload"], indices, indices)
        in_part = rows["anchor"][roots] & (
            np.bincount(roots)[roots] >= MIN_PART_SHARE * len(indices)
        )
        payload = np.where(rows["continues"], rows["payload"], None)
        return (
            rows["group"],
            rows["id"],
            rows["id"][roots],
            in_part,
            rows["load"],
            payload,
        )

    def connect_tile(
        rows: Group, left: Indices, right: Indices
    ) -> Sequence[np.ndarray]:
        roots = rows["id"][connect(rows["payload"], left, right)]
        return rows["id"][roots != rows["id"]], roots[roots != rows["id"]]

    own_block = "pmod(xxhash64(id), blocks)"
    blocks = (
        members.withColumn(
            "anchor", F.expr(f"blocks > 1 AND pmod(hash(id), size) < {NUM_ANCHORS}")
        )
        .selectExpr(
            "*",
            f"explode(IF(anchor, sequence(0L, blocks - 1), array({own_block}))) AS block",
        )
        .selectExpr(
            "* EXCEPT (size, blocks)",
            f"blocks > 1 AND block = {own_block} AS continues",
        )
    )
    schema = (
        "group long, id long, root long, in_part boolean, load double, payload binary"
    )
    anchors_first = [F.desc("anchor"), "id"]
    connected = map_groups(
        blocks, ["group", "block"], anchors_first, connect_block, schema
    )
    block_components = materialize_as_table(
        connected.filter("id != root OR payload IS NOT NULL")
    )
    edges = block_components.select("id", "root")
    multi_block_members = block_components.filter("payload IS NOT NULL").selectExpr(
        "group", "id", "IF(in_part, root, NULL) AS part", "load", "payload"
    )
    if multi_block_members.isEmpty():
        return edges
    return edges.union(
        map_tiles(multi_block_members, connect_tile, "id long, root long")
    )


def find_component_roots(
    n_nodes: int,
    left: Indices,
    right: Indices,
    candidates: np.ndarray,
    is_match: Callable[[int, int], bool] | None = None,
) -> Indices:
    """Return the lowest index in each node's connected component.

    ``candidates[i, j]`` marks a candidate edge between ``left[i]`` and ``right[j]``. If given,
    ``is_match`` verifies the edge, and is only called for nodes that are not yet connected.
    """
    roots = np.arange(n_nodes)
    for row in np.flatnonzero(candidates.any(axis=1)):
        node = left[row]
        neighbors = right[candidates[row]]
        while len(neighbors := neighbors[roots[neighbors] != roots[node]]):
            neighbor, neighbors = neighbors[0], neighbors[1:]
            if is_match is None or is_match(node, neighbor):
                low, high = sorted((roots[node], roots[neighbor]))
                roots[roots == high] = low
    return roots

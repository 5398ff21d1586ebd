from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np

from clickloom.llm.components import connected_components
from clickloom.llm.tiles import map_tiles
from tests.llm.brute_force import smallest_reachable
from tests.support import table, tuples


def test_components_match_brute_force_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(40), 40)))
    edges += [(500, leaf) for leaf in range(100, 900) if leaf != 500] * 2
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(90)]
    ignored_edges = [(None, 1), (2000, None), (3000, 3000)]
    result_df = connected_components(
        table(spark, edges + ignored_edges, "a long, b long")
    )
    assert dict(tuples(result_df)) == smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )


def test_empty_edge_list_returns_no_nodes(spark):
    assert not tuples(connected_components(table(spark, [], "a string, b string")))


def test_map_tiles_pairs_group_members_once_unless_in_same_part(spark, either_size):
    members = [(n % 2, n, [None, 7, 7, 7, 8][n % 5], 1 / 8) for n in range(150)]

    def generate_pairs(tile, left, right):
        ids = tile["id"]
        pairs = {tuple(sorted((a, b))) for a in ids[left] for b in ids[right] if a != b}
        return (
            np.array([(*pair, len(ids)) for pair in pairs], np.int64).reshape(-1, 3).T
        )

    members_df = table(spark, members, "group long, id long, part long, load double")
    actual = tuples(
        map_tiles(members_df, generate_pairs, "a long, b long, tile_rows long")
    )
    assert Counter(row[:2] for row in actual) == Counter(
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and (a[2] or 0) != b[2]
    )
    assert max(tile_rows for *_, tile_rows in actual) < 32

"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_bag(text: str | None) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def probability_jaccard(x: Counter, y: Counter) -> Fraction:
    count_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(
            n * max(Fraction(a, x_count), Fraction(b, y_count))
            for (a, b), n in count_pairs.items()
        )
        for (x_count, y_count), count in count_pairs.items()
        if x_count and y_count
    )


def smallest_reachable(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids

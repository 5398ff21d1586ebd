from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.keys import KeyIndex, sort_keys

KEYS = st.integers(-(2**63), 2**63 - 1) | st.integers(-40, 40)


@settings(deadline=None)
@given(st.lists(KEYS), st.sampled_from([np.int64, np.uint64]))
def test_sort_keys_is_stable_even_when_only_low_bits_differ(values, dtype):
    keys = np.array(values, np.int64).view(dtype)
    order, sorted_keys = sort_keys(keys)
    assert order.tolist() == np.argsort(keys, kind="stable").tolist()
    assert sorted_keys.tolist() == sorted(keys.tolist())


@settings(deadline=None)
@given(st.lists(KEYS, unique=True), st.lists(KEYS))
def test_lookup_matches_only_indexed_keys(indexed_keys, other_keys):
    lookup_keys = other_keys + indexed_keys
    positions = KeyIndex.of(np.array(indexed_keys, np.int64)).places(
        np.array(lookup_keys, np.int64), -1
    )
    assert positions.tolist() == [
        indexed_keys.index(key) if key in indexed_keys else -1 for key in lookup_keys
    ]

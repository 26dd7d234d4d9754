"""Tests for suffix arrays and longest common prefix (LCP) arrays, checked against a naive suffix sort."""

from __future__ import annotations

from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from driftline.llm.suffix_arrays import lcp_array, suffix_array

BYTES = st.lists(st.sampled_from([0, 0, 1, 2, 255]), max_size=60)
SYMBOLS = BYTES | st.lists(st.sampled_from([0, 7, 2**61]), max_size=20)


@settings(deadline=None, max_examples=300)
@given(SYMBOLS, st.integers(1, 5))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols, repeats):
    symbols = symbols * repeats
    expected_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    expected_lcp = [
        len(commonprefix([symbols[left:], symbols[right:]]))
        for left, right in pairwise(expected_order)
    ]
    suffixes = suffix_array(np.array(symbols, np.int64))
    assert suffixes.tolist() == expected_order
    assert (
        lcp_array(np.array(symbols, np.int64), suffixes).tolist()
        == [0, *expected_lcp][: len(symbols)]
    )


def test_long_run_of_identical_bytes_avoids_quadratic_time():
    symbols = np.full(300_000, 255, np.uint8)
    suffixes = suffix_array(symbols)
    assert np.array_equal(suffixes[::-1], np.arange(len(symbols)))
    assert np.array_equal(lcp_array(symbols, suffixes), np.arange(len(symbols)))

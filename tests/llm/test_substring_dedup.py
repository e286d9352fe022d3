"""Test induced suffix sorting and sharded substring deduplication against brute force."""

from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugefold.llm import substring_dedup
from gaugefold.llm.substring_dedup import remove_repeated_strings
from gaugefold.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    replace_random_words,
    generate_text,
    find_true_runs,
    assert_rows_equal,
)

COLUMNS = ("doc_id", "n_bytes", "spans", "n_removed", "kept")


def brute_force_substring_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[start : start + length])
        for t in texts
        for start in range(len(t) - length + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        removed_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if window_counts[hash(data[start : start + length])] > 1:
                removed_mask[start : start + length] = [True] * length
        retained_bytes = bytes(
            byte for byte, removed in zip(data, removed_mask) if not removed
        )
        yield doc_id, len(data), find_true_runs(removed_mask), sum(
            removed_mask
        ), retained_bytes


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=30),
    st.integers(1, 6),
    st.lists(st.integers(1, 9)),
)
def test_suffix_array_and_lcp_match_naive_sort(pattern, n_repeats, filler):
    text = [*pattern * n_repeats, *filler, *pattern, 0]
    expected = sorted(range(len(text)), key=lambda pos: text[pos:])
    suffix_array = build_suffix_array(np.array(text))
    assert suffix_array.tolist() == expected
    predecessors, plcp = compute_permuted_lcp(np.array(text), suffix_array)
    assert plcp[expected[0]] == 0
    for prev_pos, pos in zip(expected, expected[1:]):
        assert (predecessors[pos], plcp[pos]) == (
            prev_pos,
            len(commonprefix([text[prev_pos:], text[pos:]])),
        )


def test_removes_injected_repeats_and_handles_edge_cases(spark):
    at_threshold, below_threshold, split_text = (
        "".join(Random(n).choices("abcdefgh", k=n)) for n in (400, 399, 600)
    )
    rows = [
        *enumerate(
            [
                f"1{at_threshold}1",
                f"2{at_threshold}2",
                f"3{below_threshold}3",
                f"4{below_threshold}4",
                below_threshold,
            ]
        ),
        *enumerate([split_text, split_text[:300], split_text[300:]], 10),
        (20, f"{generate_text('inside', 100)} | {generate_text('inside', 100)}"),
        *enumerate(["x" * 400, "y" * 401, "start " + "tick tock " * 500 + "end"], 30),
        *enumerate(
            [f"é{generate_text('cut', 100)}!", f"ĩ{generate_text('cut', 100)}?"], 40
        ),
        *[
            (50 + n, replace_random_words(generate_text("family", 1000), n, n))
            for n in range(12)
        ],
        (70, EDGE_CASE_DOCS[5][1][12_345:150_000]),
        *EDGE_CASE_DOCS,
    ]
    expected = list(brute_force_substring_dedup(rows, 400))
    assert [row[3] for row in expected[:8]] == [400, 400, 0, 0, 0, 0, 0, 0]
    result = remove_repeated_strings(documents(spark, rows))
    assert_rows_equal(result.select(*COLUMNS), expected)
    assert result.filter("doc_id = 40").first().text == "\ufffd!"


@pytest.mark.parametrize("length", [1, 12])
def test_short_repeats_over_binary_alphabet_match_brute_force(spark, length):
    rng = Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(60)]
    result = remove_repeated_strings(
        documents(spark, rows), length, max_anchor_bytes=500
    )
    assert_rows_equal(
        result.select(*COLUMNS), brute_force_substring_dedup(rows, length)
    )


def test_frequent_passage_is_split_across_size_bounded_shards(spark, monkeypatch):
    captured_dfs = []
    original_sort = substring_dedup._suffix_sorted_spans

    def sort_spy(pieces_df, length):
        captured_dfs.append(pieces_df)
        return original_sort(pieces_df, length)

    monkeypatch.setattr(substring_dedup, "_suffix_sorted_spans", sort_spy)
    passages = (
        generate_text("long passage", 150),
        generate_text("almost long enough", 100).encode()[:396].decode(),
    )
    rows = [
        (n, f"{generate_text(n, 70)} {passages[n % 2]} {generate_text(-n, 70)}")
        for n in range(300)
    ]
    result = remove_repeated_strings(documents(spark, rows), max_anchor_bytes=5000)
    assert_rows_equal(result.select(*COLUMNS), brute_force_substring_dedup(rows, 400))
    sizes_df = (
        captured_dfs[0].groupBy("anchor").agg(F.sum(F.length("data")).alias("size"))
    )
    assert 0 < sizes_df.agg(F.max("size")).first()[0] <= 5000


def test_empty_table(spark):
    assert remove_repeated_strings(documents(spark, [])).isEmpty()

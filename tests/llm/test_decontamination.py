"""Test winnowing-based decontamination against a brute-force n-gram search."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gaugefold.llm import decontamination
from gaugefold.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
)
from gaugefold.llm.hashing import rolling_hashes, winnow
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    find_true_runs,
    assert_rows_equal,
)

QUESTION = generate_text("question", 40)
COLUMNS = ("doc_id", "n_words", "spans", "item_ids", "n_hit", "contaminated")


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def slice_words(text, start, stop):
    return " ".join(text.split()[start:stop])


def brute_force_contamination(rows, benchmark):
    def split_words(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        words = split_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = split_words(text)
        hit, matched_ids = [False] * len(words), set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + width])):
                    hit[start : start + width] = [True] * width
                    matched_ids |= ids - {None}
        n_hit = sum(hit)
        yield doc_id, len(words), find_true_runs(hit), sorted(
            matched_ids
        ), n_hit, 20 * n_hit >= len(words) > 0


@given(st.lists(st.integers(-3, 3), max_size=40), st.integers(1, 9))
def test_winnow_selects_leftmost_minimum_of_each_window(ranks, width):
    windows = [range(start, start + width) for start in range(len(ranks) - width + 1)]
    min_positions = [min(window, key=ranks.__getitem__) for window in windows]
    selected, first_windows = winnow(np.array(ranks, np.int64) << 32, width)
    assert selected.tolist() == sorted(set(min_positions))
    assert first_windows.tolist() == [min_positions.index(pos) for pos in selected]


@given(st.lists(st.integers(1, 2), max_size=60), st.integers(1, 13))
def test_rolling_hashes_match_iff_windows_are_equal(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    pairs = set(
        zip(windows, rolling_hashes(np.array(values, np.int64), width), strict=True)
    )
    assert len(pairs) == len(set(windows)) == len({digest for _, digest in pairs})


def test_detects_injected_passages_and_handles_edge_cases(spark):
    ngram = slice_words(QUESTION, 5, 18)
    benchmark = [
        (10, QUESTION),
        (10, QUESTION),
        (9, ngram),
        (3, "ONE"),
        (4, None),
        (5, "?!"),
    ]
    benchmark += [
        (None, generate_text("no id", 20)),
        (6, slice_words(EDGE_CASE_DOCS[5][1], -15, None)),
    ]
    rows = [
        (1, f"{generate_text(1, 247)} {ngram}"),
        (2, f"{generate_text(2, 248)} {ngram}"),
        (3, slice_words(QUESTION, 5, 17)),
        (4, QUESTION.replace("a", "A").replace(" ", ",\n_")),
        (5, f"{ngram} {ngram} gap {slice_words(QUESTION, 27, 40)}"),
        *EDGE_CASE_DOCS,
    ]
    expected = list(brute_force_contamination(rows, benchmark))
    assert [row[-1] for row in expected[:5]] == [True, False, False, True, True]
    docs = documents(spark, rows)
    benchmark_df = items(spark, benchmark)
    assert_rows_equal(
        find_benchmark_overlaps(docs, benchmark_df).select(*COLUMNS), expected
    )
    clean_rows = [
        row for row, overlap in zip(docs.collect(), expected) if not overlap[-1]
    ]
    assert_rows_equal(drop_contaminated(docs, benchmark_df), clean_rows)


@pytest.mark.parametrize("gram", [3, 8, 13])
def test_repetitive_texts_match_brute_force_with_saturated_prefilter(
    spark, monkeypatch, gram
):
    monkeypatch.setattr(
        decontamination, "_screen", lambda *_: np.full(1, 255, np.uint8)
    )
    rng = Random(gram)

    def generate_repetitive_text(n_words):
        return " ".join(rng.choices("ab", (3, 1), k=n_words))

    benchmark = [(n, generate_repetitive_text(rng.randint(7, 30))) for n in range(25)]
    rows = [(n, generate_repetitive_text(rng.randint(0, 70))) for n in range(80)]
    rule = OverlapRule(gram=gram)
    overlaps_df = find_benchmark_overlaps(
        documents(spark, rows), items(spark, benchmark), rule
    )
    assert_rows_equal(
        overlaps_df.select(*COLUMNS), brute_force_contamination(rows, benchmark)
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, QUESTION)])
    assert_rows_equal(
        find_benchmark_overlaps(docs, items(spark, [])), [(1, 40, [], [], 0, False)]
    )
    assert find_benchmark_overlaps(
        docs.limit(0), items(spark, [(1, QUESTION)])
    ).isEmpty()

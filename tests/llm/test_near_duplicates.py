"""Test near-duplicate grouping against brute-force pairwise Jaccard similarity."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gaugefold.llm import near_duplicates
from gaugefold.llm.bottom_k import JaccardConfig
from gaugefold.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    replace_random_words,
    find_component_roots,
    generate_text,
    assert_rows_equal,
)

SMALL_SETS = st.sets(st.integers(-20, 20), min_size=1)


def brute_force_near_duplicates(rows):
    """Group near duplicates by comparing all pairs. Rows must be sorted by ID."""

    def get_shingles(text):
        words = text.encode().lower().split()
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    roots = find_component_roots(
        shingle_sets, lambda a, b: a and 100 * len(a & b) >= 75 * len(a | b)
    )
    return [
        (rows[n][0], len(shingle_sets[n]), rows[root][0], n == root)
        for n, root in enumerate(roots)
    ]


@given(SMALL_SETS, st.lists(SMALL_SETS, min_size=1, max_size=4))
def test_jaccard_estimate_is_shared_fraction_of_union_sketch(query, candidates):
    sketches = [sorted(query | candidate)[:8] for candidate in candidates]
    expected = [
        len(query & candidate & set(sketch)) / len(sketch)
        for candidate, sketch in zip(candidates, sketches)
    ]
    arrays = [np.array(sorted(values)) for values in (query, *candidates)]
    assert (
        JaccardConfig(sketch_size=8).estimates(arrays[0], arrays[1:]).tolist()
        == expected
    )


@pytest.mark.parametrize("union", [4, 100, 128, 132, 200, 256, 4000])
def test_sketches_accept_pairs_at_similarity_threshold(union):
    config = JaccardConfig()
    rng = np.random.default_rng(union)
    for _ in range(300):
        values = rng.integers(-(2**62), 2**62, union)
        offset = rng.integers(union // 4 + 1)
        left = np.sort(values[offset:])
        right = np.sort(values[: offset + union * 3 // 4])
        overlap = len(
            np.intersect1d(left[: config.sketch_size], right[: config.sketch_size])
        )
        assert overlap >= max(
            config.min_overlap(len(left)), config.min_overlap(len(right))
        )
        assert config.links(left, [right]).all()


@pytest.mark.parametrize("tile_shingles", [1500, near_duplicates.TILE_SHINGLES])
def test_clusters_chains_and_boilerplate_match_brute_force_across_tile_sizes(
    spark, tile_shingles
):
    rng = Random(1)
    chain = [generate_text("chain", 400)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 9, step))
    words = generate_text("threshold", 44).split()
    texts = [
        *chain,
        *[
            replace_random_words(generate_text("family", 150), rng.randint(0, 7), n)
            for n in range(120)
        ],
        *[
            replace_random_words(
                replace_random_words(generate_text("family", 150), 6, n // 3), 1, -n
            )
            for n in range(30)
        ],
        *[
            replace_random_words(generate_text(n // 2, 30 + 20 * (n // 2)), n // 3, n)
            for n in range(40)
        ],
        *[
            f"{generate_text('boilerplate', 80)} {generate_text(n, n)}"
            for n in range(60)
        ],
        *[" ".join(words[:length]) for length in (26, 34, 44)],
        *[
            "Few words",
            "FEW\twords ",
            "few words more",
            "É b",
            "é b",
            "a a a a a",
            "a a a a a a a",
        ],
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), tile_shingles=tile_shingles
    )
    assert_rows_equal(groups_df, brute_force_near_duplicates(rows))


def test_large_group_and_shared_passage_do_not_require_tiling(spark, monkeypatch):
    tile_dfs = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    duplicates = [
        replace_random_words(generate_text("popular", 200), n % 3, n)
        for n in range(600)
    ]
    texts_with_passage = [
        f"{generate_text('passage', 60)} {generate_text(n, 300)}" for n in range(600)
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(duplicates + texts_with_passage))
    )
    assert groups_df.filter("kept").count() == 601
    assert tile_dfs[0].isEmpty()


def test_edge_case_rows(spark):
    docs = documents(spark, [*EDGE_CASE_DOCS, (None, generate_text("tie", 90))])
    shingle_counts = [0, 0, 0, 1, 3, 59_996, 86, 86, 0, 86, 86, 86, 86, 86]
    representatives = [
        (doc_id, count, doc_id, True)
        for (doc_id, _), count in zip(EDGE_CASE_DOCS, shingle_counts)
    ]
    duplicates = [(doc_id, 86, -(2**63), False) for doc_id in (2**63 - 1, None)]
    assert_rows_equal(find_near_duplicate_groups(docs), representatives + duplicates)
    assert_rows_equal(drop_near_duplicates(docs), set(docs.collect()[:-2]))


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()

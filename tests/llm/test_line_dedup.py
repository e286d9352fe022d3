"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    sort_array,
    split,
    struct,
    xxhash64,
)

from gaugefold.llm import line_dedup
from gaugefold.llm.line_dedup import deduplicate_lines, drop_duplicate_lines
from gaugefold.llm.simhash import with_simhash
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    replace_random_words,
    find_component_roots,
    generate_text,
    assert_rows_equal,
)

NUM_LONGS = line_dedup.LineSimilarity().longs


def longs_to_int(longs):
    return sum(part % 2**64 << 64 * n for n, part in enumerate(longs))


def compute_reference_simhashes(spark, lines):
    """Return each line's SimHash as an integer, using a weighted majority vote per bit."""
    words_df = spark.createDataFrame(
        [(word,) for word in set(" ".join(lines).split())], "word string"
    )
    hash_rows = words_df.select(
        "word", *[xxhash64("word", lit(n)) for n in range(NUM_LONGS)]
    ).collect()
    hashes = {word: longs_to_int(longs) for word, *longs in hash_rows}

    def simhash(line):
        weighted = [
            (hashes[w], min((len(w.encode()) + 1) // 2, 4)) for w in set(line.split())
        ]
        votes = [
            sum(w if h >> bit & 1 else -w for h, w in weighted)
            for bit in range(64 * NUM_LONGS)
        ]
        return sum((vote > 0) << bit for bit, vote in enumerate(votes))

    return {line: simhash(line) for line in lines}


def edit_distance(one, other):
    row = list(range(len(other) + 1))
    for i, word in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, other_word in enumerate(other):
            row.append(
                min(prev_row[j] + (word != other_word), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def similar(one, other, percent=80):
    words = one.split(), other.split()
    max_edits = (100 - percent) * max(map(len, words)) // 100
    return (
        len(set(words[0]) - set(words[1])) <= max_edits
        and edit_distance(*words) <= max_edits
    )


def test_simhash_matches_reference_without_extra_shuffle(spark):
    lines = ["a", "a b", "a a a b", generate_text(1, 50), generate_text(2, 20_000)]
    lines_df = spark.createDataFrame(
        enumerate(lines), "n int, line string"
    ).repartition("n")
    hashed_df = with_simhash(lines_df, ["n"], split("line", " "), NUM_LONGS)
    actual = {lines[n]: longs_to_int(longs) for n, longs in hashed_df.collect()}
    assert actual == compute_reference_simhashes(spark, lines)
    assert get_physical_plan(hashed_df).count("Exchange") == 1


def test_groups_match_brute_force_when_buckets_contain_dissimilar_lines(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_LINES_PER_PART", 7)
    rng = Random(5)
    # Permutations of the same words share a fingerprint but are not similar by edit distance.
    permutations = [
        " ".join(rng.sample(generate_text("bag", 60).split(), 60)) for _ in range(4)
    ]
    lines = [replace_random_words(permutations[n % 4], n % 3, n) for n in range(90)]
    lines += [
        replace_random_words(generate_text(n // 3, 20 + 3 * (n // 3)), n % 3, n)
        for n in range(90)
    ]
    rng.shuffle(lines)
    keep_mask = [
        n == root for n, root in enumerate(find_component_roots(lines, similar))
    ]
    assert 34 <= sum(keep_mask) < len(set(lines)) - 20
    docs = documents(
        spark,
        [(start, "\n".join(lines[start : start + 6])) for start in range(0, 180, 6)],
    )
    expected = [
        (start, "\n".join(lines[n] for n in range(start, start + 6) if keep_mask[n]))
        for start in range(0, 180, 6)
    ]
    assert_rows_equal(deduplicate_lines(docs).select("doc_id", "text"), expected)


@pytest.mark.parametrize("percent", [80, 60])
def test_removes_lines_within_edit_limit_regardless_of_edit_positions(spark, percent):
    rng, lines = Random(8), []
    for n, length in enumerate([*range(2, 42), 57, 160] * 4):
        words = generate_text(("spread", n), length).split()
        lines.append(" ".join(words))
        # Evenly spaced edits affect the most windows. Some lines exceed the edit limit by one.
        n_edits = length * (100 - percent) // 100 + (n % 5 == 0)
        for edit in reversed(range(n_edits)):
            pos = (2 * edit + 1) * length // (2 * n_edits)
            new_word = f"longerthananyword{n}x{edit}"
            replacements = [[new_word], [], [new_word, words[pos]]]
            words[pos : pos + 1] = [*replacements, rng.choice(replacements)][n // 42]
        lines.append(" ".join(words))
    roots = find_component_roots(lines, lambda one, other: similar(one, other, percent))
    expected = [n for n, root in enumerate(roots) if n != root]
    assert 130 < len(expected) < len(lines) // 2
    docs = documents(spark, [(1, "\n".join(lines))])
    result = deduplicate_lines(docs, line_dedup.LineSimilarity(percent)).first()
    assert result.removed_lines == expected


def test_keeps_first_occurrence_and_groups_matches_transitively(spark):
    rows = [
        (2, "ALL rights -- reserved!\nown line\n\n---\nOwn line.\r"),
        (1, "All rights reserved.\n---"),
        # Swapping adjacent words costs two edits, which is the limit for a ten-word line.
        (
            3,
            "a b c d e f g h i j\nb a d c e f g h i j\nb a c d e f g h i j\nj i h g f e d c b a",
        ),
        (4, "k l m n o p q r s\nl k m n o p q r s"),
    ]
    assert_rows_equal(
        deduplicate_lines(documents(spark, rows)),
        [
            (1, "All rights reserved.\n---", 1, []),
            (2, "own line\n\n---", 3, [0, 4]),
            (3, "a b c d e f g h i j\nj i h g f e d c b a", 4, [1, 2]),
            (*rows[3], 2, []),
        ],
    )


def test_hash_collisions_do_not_match_lines_one_edit_over_limit(spark):
    lines = [
        f"considerable unquestionable {n} boilerplate {n + 1} everywhere"
        for n in range(900)
    ]
    assert (
        deduplicate_lines(documents(spark, [(1, "\n".join(lines))]))
        .first()
        .removed_lines
        == []
    )


def test_preserves_all_columns_for_edge_case_rows(spark):
    long_doc = (7, "\n".join(f"line {n}" for n in range(20_000)))
    docs = documents(
        spark, [long_doc, *EDGE_CASE_DOCS, (None, generate_text("tie", 90))]
    )
    assert_rows_equal(drop_duplicate_lines(docs), set(docs.collect()[:-2]))


def test_deduplicates_line_repeated_throughout_long_document(spark):
    docs = documents(spark, [(1, "again and again\n" * 50_000)])
    assert (
        drop_duplicate_lines(docs).filter("length(text) > 0").first().text
        == "again and again\n"
    )


def test_empty_table(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()


def test_cleans_up_staged_tables_except_retained_line_numbers(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "foreign").mkdir()
    deduped_df = drop_duplicate_lines(
        documents(session, [(1, generate_text(1, 30)), (2, generate_text(1, 29))])
    )
    assert len(list(tmp_path.glob("stage-*"))) == 1 and (tmp_path / "foreign").exists()
    assert_rows_equal(deduped_df.select("doc_id"), [(1,)])


def test_passage_shared_by_dissimilar_lines_does_not_materialize_all_pairs(
    spark, monkeypatch
):
    row_counts = []
    original_staged = line_dedup.staged

    def staged_spy(df):
        row_counts.append((staged_df := original_staged(df)).count())
        return staged_df

    monkeypatch.setattr(line_dedup, "staged", staged_spy)
    suffix_words = generate_text("own", 16).split()
    rng = Random(2)
    # These lines are permutations of the same words, so fingerprints cannot distinguish them.
    lines = [
        f"{generate_text('passage', 8)} {' '.join(rng.sample(suffix_words, 16))}"
        for _ in range(300)
    ]
    lines.append(replace_random_words(lines[7], 2, 0))
    result = deduplicate_lines(documents(spark, [(1, "\n".join(lines))])).first()
    assert result.removed_lines == [300]
    assert max(row_counts) <= 25 * len(lines)


def test_word_comparison_distinguishes_repetitive_lines_with_equal_fingerprints(spark):
    # A word that occurs an even number of times cancels out of the fingerprint.
    passage = generate_text("passage", 80)
    suffixes = [
        "tick " * 20,
        "tock " * 20,
        "tock " * 22,
        "tick tock " * 40,
        "tick " * 46,
        "",
    ]
    lines = [f"{passage} {suffix}".strip() for suffix in suffixes]
    similarity = line_dedup.LineSimilarity()
    text = col("text")
    features = {
        "spelling": line_dedup._encode_words_as_chars(text),
        "outline": similarity.outline(text),
    }
    lines_df = (
        documents(spark, enumerate(lines))
        .withColumns(features)
        .select(struct(text, *features))
    )
    one, other = col("one"), col("other")
    pairs_df = lines_df.toDF("one").crossJoin(lines_df.toDF("other"))
    assert pairs_df.filter(
        one.outline.fingerprint != other.outline.fingerprint
    ).isEmpty()
    assert_rows_equal(
        pairs_df.filter(one.text == lines[0]).select(
            other.text, similarity.share_words(one, other)
        ),
        zip(lines, [True, True, False, False, True, True]),
    )
    assert_rows_equal(
        pairs_df.select(one.text, other.text, similarity.links(one, other)),
        [
            (line, other_line, similar(line, other_line))
            for line in lines
            for other_line in lines
        ],
    )


def test_bucket_of_two_dissimilar_lines_is_compared_only_once(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "_group_links", lambda *_: pytest.fail("compared again")
    )
    lines = [
        f"{generate_text(('passage', n // 2), 20)} {generate_text(n, 20)}"
        for n in range(20)
    ]
    lines += [
        generate_text("copied", 40),
        replace_random_words(generate_text("copied", 40), 8, 0),
    ]
    result = deduplicate_lines(documents(spark, [(1, "\n".join(lines))])).first()
    assert result.removed_lines == [21]


def test_runs_of_whitespace_and_symbols_are_equivalent_word_separators(spark):
    # The garbled lines are synthetic test data.
    lines = ["Éa b\u0301 7", "  éa   b\u0301  7  ", "-éa - b\u0301,7 !"]
    lines += ["ÉA\t😀 b\u0301\u00a0 7\r", "éab\u0301 7", "éa b 7", " - ", " - "]
    result = deduplicate_lines(documents(spark, [(1, "\n".join(lines))])).first()
    assert (result.n_lines, result.removed_lines) == (6, [1, 2, 3])


def find_shared_windows(spark, lines):
    entries_df = spark.createDataFrame(enumerate(lines), "entry long, text string")
    return line_dedup._find_shared_windows(
        entries_df.withColumn("scope", lit(0)), width=4, turns=3
    )


def test_shared_passage_produces_one_bucket_regardless_of_length(spark):
    passages = [generate_text("long", 300), generate_text("short", 30)]
    lines = [" between ".join(passages), *passages, " amid ".join(passages)]
    windows_df = find_shared_windows(
        spark, [f"start{n} {line} end{n}" for n, line in enumerate(lines)]
    )
    buckets_df = windows_df.groupBy("bucket").agg(
        sort_array(collect_set("entry")), count("*")
    )
    assert_rows_equal(
        buckets_df.drop("bucket"), [([0, 1, 3], 3 * 297), ([0, 2, 3], 3 * 27)]
    )


def test_repetition_within_one_line_produces_no_shared_windows(spark):
    assert find_shared_windows(
        spark, [" ".join(["tick tock"] * 50), generate_text(1, 50)]
    ).isEmpty()


def test_normalised_words_contain_only_unicode_letters_and_digits(spark):
    # The garbled lines are synthetic test data.
    lines = [f"a{char}b ж{char}é {char}" for char in map(chr, range(0x130))]
    expected = [
        (
            n,
            " ".join(
                "".join(
                    c if c.isalpha() or c.isdecimal() else " " for c in line
                ).split()
            ),
        )
        for n, line in enumerate(map(str.lower, lines))
    ]
    docs = documents(spark, enumerate(lines))
    assert_rows_equal(
        docs.select("doc_id", line_dedup._normalise_line(col("text"))), expected
    )

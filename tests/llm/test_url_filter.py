"""Test site rules on handwritten cases and mined rules against brute force. URLs are synthetic."""

from collections import Counter
from itertools import combinations
from random import Random

from pyspark.sql.functions import lit

from gaugefold.llm.queries import SITE_RULES
from gaugefold.llm.url_filter import (
    MiningConfig,
    classify_urls,
    label_by_lists,
    mine_url_rules,
)
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, generate_text, assert_rows_equal


def pages(spark, rows):
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return spark.createDataFrame(rows, "page_id long, url string").withColumns(
        extra_columns
    )


def make_labelled_urls(spark, rows):
    return spark.createDataFrame(rows, "url string, blocked boolean")


def test_site_rules_take_precedence_over_mined_rules(spark):
    labelled_rows = [(f"http://win.casino.example.net/{n}", True) for n in range(3)]
    labelled_rows += [
        ("http://win.example.net/", False),
        ("http://casino.example.net/", False),
    ]
    rules_df = mine_url_rules(
        make_labelled_urls(
            spark, [*labelled_rows, (None, True), ("http://win.casino/", None)]
        )
    )
    long_path = "/" + "a/" * 50_000
    cases = {
        "HTTP://WWW.Example.ORG/es/x?y#z": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://É.example.com:80/de/": ("É.example.com:80", "/de/", None, "allow"),
        "x?y://a\n.test/p\n://b.com/de/": (
            "a\n.test",
            "/p\n://b.com/de/",
            None,
            "allow",
        ),
        "http://casino-win.test/": ("casino-win.test", "/", None, "block"),
        "http://casino.test/win": ("casino.test", "/win", None, "allow"),
        "http://casino-win.example.com/fr/": (
            "casino-win.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        f"http://win.casino{long_path}": ("win.casino", long_path, None, "block"),
        **dict.fromkeys(["example.org/es/", "://", "", None], ("", "", None, "allow")),
    }
    rows = [(page_id, url) for url in cases for page_id in (None, 1, 1)]
    classified_df = classify_urls(pages(spark, rows), SITE_RULES, rules_df)
    expected = [(page_id, *cases[url]) for page_id, url in rows]
    assert_rows_equal(
        classified_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(spark):
    rng = Random(3)
    rows = []
    total_counts = Counter()
    blocked_counts = Counter()
    for n in range(1500):
        site, tld, segment, key = map(rng.choice, ("abcdefgh", "xyz", "pqrs", "uvw"))
        blocked = (
            site == "a"
            or (tld, segment) == ("x", "p")
            or (site, segment, key) == tuple("bqu")
        )
        blocked ^= rng.random() < 0.03
        rows.append((f"http://{site}.{tld}/{segment}/{n}?{key}", blocked))
        tokens = f"host:{site}", f"host:{tld}", f"path:{segment}", f"query:{key}"
        subsets = [
            subset for size in range(1, 5) for subset in combinations(tokens, size)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets * blocked)
    valid_rules = {
        items: n
        for items, n in blocked_counts.items()
        if n >= 8 and n / total_counts[items] >= 0.9
    }
    minimal_rules = [
        items
        for items in valid_rules
        if not any(set(other) < set(items) for other in valid_rules)
    ]
    assert {len(items) for items in minimal_rules} == {1, 2, 3}
    config = MiningConfig(min_count=8, min_confidence=0.9)
    rules_df = mine_url_rules(make_labelled_urls(spark, rows + rows[:99]), config)
    expected = [
        (items, valid_rules[items], valid_rules[items] / total_counts[items])
        for items in minimal_rules
    ]
    assert_rows_equal(rules_df.select("items", "support", "confidence"), expected)


def test_many_constant_tokens_do_not_cause_combinatorial_explosion(spark):
    rows = [
        (f"http://spam.test/{generate_text(1, 60).replace(' ', '/')}/{n}", True)
        for n in range(5)
    ]
    tokens = {
        "host:spam",
        "host:test",
        *[f"path:{word}" for word in generate_text(1, 60).split()],
    }
    assert_rows_equal(
        mine_url_rules(make_labelled_urls(spark, rows)),
        [([token], token, 5, 1.0) for token in tokens],
    )


def test_low_confidence_tokens_combine_into_rules_for_long_urls(spark):
    words = sorted(set(generate_text(1, 60).split()))
    path = "/".join(words)
    rows = [(f"http://spam.test/{path}/{n}", True) for n in range(5)]
    rows += [(f"http://fine.test/{path}/{n}", False) for n in range(5)]
    rows += [(f"http://spam.test/{n}", False) for n in range(9)]
    expected = [
        (["host:spam", f"path:{word}"], f"path:{word}", 5, 1.0) for word in words
    ]
    assert_rows_equal(mine_url_rules(make_labelled_urls(spark, rows)), expected)


def test_labels_urls_by_site_rules_and_blocklisted_host_words(spark):
    expected = [
        ("http://cheap-pills.test/", True),
        ("http://spills.test/casino", False),
    ]
    expected += [
        ("http://example.com/de/", True),
        ("http://example.org/", False),
        (None, False),
    ]
    pages_df = pages(spark, [(1, url) for url, _ in expected])
    assert_rows_equal(label_by_lists(pages_df, SITE_RULES), expected)


def test_empty_tables(spark):
    rules_df = mine_url_rules(make_labelled_urls(spark, []))
    assert (
        rules_df.isEmpty()
        and classify_urls(pages(spark, []), SITE_RULES, rules_df).isEmpty()
    )
    assert (
        classify_urls(pages(spark, [(1, "http://a.test/")]), [], rules_df)
        .first()
        .verdict
        == "allow"
    )

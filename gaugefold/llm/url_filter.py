"""URL filtering by hand-written site rules and by association rules mined from labelled URLs.

FP-growth finds the token itemsets that are frequent among blocked URLs. Those that are rare among
allowed URLs become rules. Each rule is indexed by its rarest token, so a URL is only checked
against the rules indexed by its own tokens.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from gaugefold.llm.staging import staged

ALLOW, BLOCK = "allow", "block"

# Captures host, path and query; everything before the first "://" is the scheme.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Host name keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    "ads adult bets betting casino pills poker porn spam viagra xxx".split()
)


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host, its subdomains and a path prefix, e.g. ``net/docs/``."""

    verdict: str
    pattern: str

    def fits(self) -> Column:
        """Return whether the ``host`` and ``path`` columns match this rule."""
        host, slash, path = self.pattern.partition("/")
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        return host_matches & col("path").startswith(slash + path)


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule must match at least ``min_count`` blocked URLs and a ``min_support`` fraction of all
    blocked URLs, and reach ``min_confidence``. Mining uses every token of every URL.
    """

    min_support: float = 0.005
    min_count: int = 3
    min_confidence: float = 0.95


def _with_url_parts(df: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``tokens``: the URL's words, prefixed with their component."""
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )

    def tokenize(tag: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{tag}:"), word))

    tokens = concat(
        tokenize("host", host), tokenize("path", path), tokenize("query", query)
    )
    return df.withColumns(
        {
            "host": translate(host, _UPPER_CASE, _UPPER_CASE.lower()),
            "path": path,
            "tokens": sort_array(array_distinct(tokens)),
        }
    )


def _longest_matching_rule(site_rules: Sequence[SiteRule]) -> Column:
    """Return ``rule`` and ``verdict`` of the longest matching rule; block rules win ties."""
    sorted_rules = sorted(
        site_rules, key=lambda r: (-len(r.pattern), r.verdict != BLOCK, r.pattern)
    )
    schema = "struct<rule: string, verdict: string>"
    matches = [
        when(rule.fits(), struct(lit(rule.pattern), lit(rule.verdict)).cast(schema))
        for rule in sorted_rules
    ]
    return coalesce(*matches, lit(None).cast(schema))


def label_by_lists(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    blocked_words: Sequence[str] = UNWANTED_HOST_WORDS,
) -> DataFrame:
    """Return each ``url`` with a heuristic ``blocked`` label, for crawls without manual labels.

    A URL is blocked if a site rule blocks it or its host contains one of ``blocked_words``.
    """
    blocked_tokens = lit([f"host:{word}" for word in blocked_words]).cast(
        "array<string>"
    )
    blocked_by_rule = _longest_matching_rule(site_rules).verdict.eqNullSafe(BLOCK)
    is_blocked = blocked_by_rule | arrays_overlap("tokens", blocked_tokens)
    return _with_url_parts(pages.select("url")).select(
        "url", is_blocked.alias("blocked")
    )


def _matches(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``items`` are a subset of the row's ``tokens``."""
    postings = df.withColumn("token", explode("tokens"))
    return postings.join(rules, "token").filter(
        size(array_except("items", "tokens")) == 0
    )


def _merge_equivalent_tokens(token_sets: DataFrame, tokens: DataFrame) -> DataFrame:
    """Group tokens with identical URL sets into ``alike``, with one representative ``token``."""
    postings = token_sets.select(
        *[xxhash64(lit(half), "tokens").alias(half) for half in ("high", "low")],
        "tokens",
    ).select("high", "low", explode("tokens").alias("token"))
    digest = [bit_xor(half).alias(half) for half in ("high", "low")]
    fingerprints = postings.join(tokens, "token", "semi").groupBy("token").agg(*digest)
    merge_aggs = F.min("token").alias("token"), collect_list("token").alias("alike")
    return staged(fingerprints.groupBy("high", "low").agg(*merge_aggs))


def _expand_rules(rules: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Expand each rule into one rule per combination of its items' equivalent tokens."""
    expanded = rules.withColumn("chosen", array().cast("array<string>"))
    item, choice = col("item"), col("choice")
    for index in range(rules.agg(F.max(size("items"))).first()[0] or 0):
        expanded = (
            expanded.withColumn("item", get("items", index))
            .join(
                token_groups.select("token", explode("alike")).toDF("item", "choice"),
                "item",
                "left",
            )
            .withColumn("chosen", array_append("chosen", choice))
            .withColumn(
                "token", when(item == col("token"), choice).otherwise(col("token"))
            )
            .drop("item", "choice")
        )
    return expanded.withColumn("items", sort_array(array_compact("chosen"))).drop(
        "chosen"
    )


def _find_frequent_itemsets(
    postings: DataFrame, tokens: DataFrame, min_count: float
) -> DataFrame:
    """Return the itemsets of ``tokens`` in at least ``min_count`` URLs, as sorted ``items``."""
    items = collect_list("token").alias("items")
    baskets = staged(
        postings.join(tokens, "token").groupBy("url").agg(items).select("items")
    )
    if (n_baskets := baskets.count()) < min_count:
        return baskets.limit(0)
    # Subtract 0.5 so that rounding cannot drop an itemset exactly at the threshold.
    model = FPGrowth(minSupport=(min_count - 0.5) / n_baskets).fit(baskets)
    return model.freqItemsets.select(sort_array("items").alias("items"))


def _index_by_rarest_token(itemsets: DataFrame, token_stats: DataFrame) -> DataFrame:
    """Index each itemset by the member ``token`` that occurs in the fewest URLs."""
    frequency = struct((col("support") / col("confidence")).alias("urls"), "token")
    members = itemsets.withColumn("token", explode("items")).join(token_stats, "token")
    return members.groupBy("items").agg(F.min(frequency)["token"].alias("token"))


def mine_url_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine block rules from all rows of ``url`` and ``blocked``.

    Returns each rule's ``items``, its index ``token``, its ``support`` (a count) and its
    ``confidence``. Rules subsumed by a more general rule are pruned. Rows with a null are ignored.
    A duplicate URL counts once, as blocked if any of its rows is blocked. The result is empty if
    no URL is blocked.

    FP-growth enumerates every subset of a frequent itemset, so tokens that are rules on their own
    bypass it, and tokens that always co-occur are merged first. Neither optimisation loses a rule.
    """
    valid_urls = labelled_urls.select("url", "blocked").dropna()
    deduplicated = valid_urls.groupBy("url").agg(bool_or("blocked").alias("blocked"))
    urls = staged(_with_url_parts(deduplicated).select("url", "blocked", "tokens"))
    n_blocked = urls.filter("blocked").count()
    min_count = max(config.min_count, config.min_support * n_blocked)
    # URLs from one site mostly have the same tokens, so match each distinct token set only once.
    count_aggs = count("*").alias("urls"), count_if("blocked").alias("blocked")
    token_sets = staged(urls.groupBy("tokens").agg(*count_aggs))
    support = F.sum("blocked").alias("support")
    confidence = (F.sum("blocked") / F.sum("urls")).alias("confidence")
    is_frequent = col("support") >= min_count

    token = explode("tokens").alias("token")
    token_stats = staged(
        token_sets.select("*", token).groupBy("token").agg(support, confidence)
    )
    postings = urls.filter("blocked").select("url", token)
    is_confident = col("confidence") >= config.min_confidence
    single_token_rules = token_stats.filter(is_frequent & is_confident).select(
        array("token").alias("items"), "*"
    )
    token_groups = _merge_equivalent_tokens(
        token_sets, token_stats.filter(is_frequent & ~is_confident)
    )
    itemsets = _find_frequent_itemsets(postings, token_groups, min_count)
    matches = _matches(
        token_sets, staged(_index_by_rarest_token(itemsets, token_stats))
    )
    itemset_stats = matches.groupBy("items").agg(
        F.min("token").alias("token"), support, confidence
    )
    rules = staged(itemset_stats.filter(is_frequent & is_confident))

    subset_pairs = _matches(rules.select(col("items").alias("tokens")), rules)
    subsumed = subset_pairs.filter(size("items") < size("tokens")).selectExpr(
        "tokens AS items"
    )
    minimal_rules = staged(rules.join(subsumed, "items", "anti"))
    return staged(
        single_token_rules.unionByName(_expand_rules(minimal_rules, token_groups))
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Return the ``verdict``, ``host`` and ``path`` for every row of ``page_id`` and ``url``.

    The longest matching site rule takes precedence and is reported in ``rule``. Otherwise a URL is
    blocked if it matches any of ``mined_rules``; the highest-confidence match is reported in
    ``mined_rule`` and ``confidence``. A URL that is null or has no ``://`` has an empty host and
    path, and is allowed. URLs are never truncated. Each row is classified by its own URL, even if
    its id is null or duplicated. Extra columns are ignored, and empty input produces empty output.
    """
    parsed = _with_url_parts(
        pages.select(struct("page_id", "url").alias("page"), "url")
    )
    best_match = F.max(struct("confidence", "support", "items")).alias("surest")
    matched = (
        _matches(parsed.select("page", "tokens"), mined_rules)
        .groupBy("page")
        .agg(best_match)
    )
    mined_verdict = when(col("surest").isNull(), ALLOW).otherwise(BLOCK)
    return (
        parsed.select(
            "page", "host", "path", _longest_matching_rule(site_rules).alias("site")
        )
        .join(matched, "page", "left")
        .select(
            "page.page_id",
            "host",
            "path",
            "site.rule",
            coalesce("site.verdict", mined_verdict).alias("verdict"),
            array_join("surest.items", " ").alias("mined_rule"),
            "surest.confidence",
        )
    )

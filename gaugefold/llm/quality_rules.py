"""Quality rules with adaptive thresholds per language and source, using only built-in functions.

Typical word length and uppercase ratio vary by language and source. Each ratio is therefore
sketched per (language, source) group, and a document fails if it lies outside its group's
interquartile range (IQR) fences. Unlike a percentile cutoff, these fences drop nothing from a clean
source, and low-quality documents cannot skew them until they make up a quarter of the source.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from gaugefold.llm.documents import bind_once, text_or_empty
from gaugefold.llm.quantile_sketch import quantiles, sketch
from gaugefold.llm.staging import staged

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_UPPERCASE_PATTERN = r"\p{Lu}+"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class Ratio:
    """A ratio of two ``measure_documents`` counts, with an upper and optionally a lower bound.

    Many ratios are 0 in most documents, so ``min_spread`` sets a minimum for the IQR.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or null if the denominator is zero."""
        return try_divide(self.count, self.per)


RATIOS = (
    Ratio("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Ratio("symbols", "n_symbols", "n_words", 0.04),
    Ratio("capitals", "n_capitals", "word_chars", 0.05),
    Ratio("duplicate_lines", "n_dup_lines", "n_lines", 0.2),
    Ratio("repeated_words", "n_repeat_words", "n_words", 0.15),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for two global base rules and for outlier fences ``fence`` IQRs past the quartiles.

    A (language, source) group with fewer than ``min_documents`` falls back to the language-level
    fences. A language with too few documents falls back to the corpus-level fences.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    ratios: Sequence[Ratio] = RATIOS
    fence: float = 3.0
    min_documents: int = 100


def _adjacent_duplicates(
    sorted_array: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries of a sorted array that share a key with an adjacent entry."""

    def filter_to_duplicates(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key_fn(entry).isin(
                key_fn(get(entries, i - 1)), key_fn(get(entries, i + 1))
            )

        return F.filter(entries, is_duplicate)

    return bind_once(sorted_array, filter_to_duplicates)


def _ngram_at(words: Column, pos: Column) -> list[Column]:
    return [get(words, pos + n) for n in range(_WINDOW_WORDS)]


def _hash_ngrams(words: Column) -> Column:
    """Pack each n-gram into a long: its hash in the high 32 bits and its position in the low 32."""
    placeholders = array_repeat(lit(0), size(words) - _WINDOW_WORDS + 1)
    return transform(
        placeholders,
        lambda _, i: shiftleft(F.hash(*_ngram_at(words, i)).cast("long"), 32) + i,
    )


def _count_repeated_words(words: Column, sorted_hashes: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting numbers is cheap, so candidates are found by hash and only those are compared as text.
    """

    def format_ngram(entry: Column) -> Column:
        pos = entry.bitwiseAND(2**32 - 1).cast("int")
        return concat_ws(" ", *_ngram_at(words, pos), pos.cast("string"))

    def get_word_positions(entry: Column) -> Column:
        pos = substring_index(entry, " ", -1).cast("int")
        return array(*[pos + n for n in range(_WINDOW_WORDS)])

    candidates = _adjacent_duplicates(
        sorted_hashes, lambda entry: shiftright(entry, 32)
    )
    ngrams = sort_array(transform(candidates, format_ngram))
    repeated = _adjacent_duplicates(
        ngrams, lambda entry: substring_index(entry, " ", _WINDOW_WORDS)
    )
    return size(array_distinct(flatten(transform(repeated, get_word_positions))))


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and counts over each full text, without a shuffle."""
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_matching_chars(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(pattern), 0), ""))

    tokenized = docs.select(
        "doc_id", "lang", "source", text_or_empty().alias("text")
    ).withColumns(
        {
            "words": regexp_extract_all(text, lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    tokenized = tokenized.withColumn(
        "hashes", sort_array(bind_once(words, _hash_ngrams))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matching_chars(_SYMBOL_PATTERN),
        "n_capitals": count_matching_chars(_UPPERCASE_PATTERN),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": bind_once(
            words, lambda bound: _count_repeated_words(bound, col("hashes"))
        ),
    }
    count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    return tokenized.select("doc_id", "lang", "source", *count_cols)


def _with_sketch_keys(df: DataFrame) -> DataFrame:
    """Add the sketch grouping keys, wrapped in structs so that joins on them are null-safe."""
    return df.withColumns(
        {"language": struct("lang"), "kind": struct("lang", "source")}
    )


def sketch_ratios(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Sketch each ratio per language and source. Sketches from separate runs merge by union."""
    structs = [
        struct(lit(r.name).alias("ratio"), r.value.alias("value")) for r in rules.ratios
    ]
    values = metrics.select("lang", "source", inline(array(*structs)))
    return sketch(values, ["lang", "source", "ratio"], col("value"))


def fences(sketches: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute each ratio's ``low`` and ``high`` fences per ``kind`` (language and source)."""

    def compute_quartiles(
        output_col: str, keys: list[str], min_count: int
    ) -> DataFrame:
        stats = quantiles(_with_sketch_keys(sketches), keys, (0.25, 0.75))
        valid_quartiles = when(col("count") >= min_count, col("quantiles"))
        return stats.select(*keys, valid_quartiles.alias(output_col))

    # Corpus-level quartiles have only one row per ratio, so they are safe to broadcast.
    corpus_stats = broadcast(compute_quartiles("of_corpus", ["ratio"], 0))
    lang_stats = compute_quartiles(
        "of_language", ["language", "ratio"], rules.min_documents
    )
    group_stats = compute_quartiles(
        "of_kind", ["kind", "language", "ratio"], rules.min_documents
    )
    all_stats = group_stats.join(lang_stats, ["language", "ratio"]).join(
        corpus_stats, "ratio"
    )

    quartiles = coalesce("of_kind", "of_language", "of_corpus")
    min_spreads = create_map(
        *[lit(x) for r in rules.ratios for x in (r.name, r.min_spread)]
    )
    margin = rules.fence * greatest(
        quartiles[1] - quartiles[0], min_spreads[col("ratio")]
    )
    limits = struct(
        (quartiles[0] - margin).alias("low"), (quartiles[1] + margin).alias("high")
    )
    limits_by_ratio = map_from_entries(collect_list(struct("ratio", limits)))
    return all_stats.groupBy("kind").agg(limits_by_ratio.alias("fences"))


def _violates_limits(ratio: Ratio) -> Column:
    limits = col("fences")[ratio.name]
    too_high = ratio.value > limits.high
    return too_high | (ratio.value < limits.low) if ratio.two_sided else too_high


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's metrics with ``base_failed``, ``broken`` (violated fences) and ``kept``.

    Each text is read once, in full, and only its counts are shuffled. Null and empty texts have no
    words, so they fail the base rules and are excluded from the sketches. A null ``lang`` or
    ``source`` forms its own group. Fences are inclusive. Every row is counted and evaluated, even
    if its id is null or duplicated. Extra columns are ignored, and empty input gives empty output.
    """
    metrics = staged(measure_documents(docs))
    limits = staged(fences(staged(sketch_ratios(metrics, rules)), rules))
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    violations = array_compact(
        array(*[when(_violates_limits(r), r.name) for r in rules.ratios])
    )
    return (
        _with_sketch_keys(metrics)
        .join(limits, "kind", "left")
        .select(
            *metrics.columns,
            ((n_words < rules.min_words) | is_repetitive).alias("base_failed"),
            violations.alias("broken"),
        )
        .withColumn("kept", ~col("base_failed") & (size("broken") == 0))
    )

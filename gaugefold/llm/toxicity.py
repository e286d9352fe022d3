"""Toxicity scoring with a weighted finite-state grammar over clauses.

A lexicon maps words to symbols, the grammar scores each clause that contains a possible attack, and
a calibration converts a text's total weight and length into a probability. Additional insults are
learned from labelled examples, in any language, as whole words or as stems.
"""

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from gaugefold.llm.abuse_grammar import CUE_WORDS, HARM, INSULT, WORD, clause_grammar
from gaugefold.llm.documents import map_data, text_bytes
from gaugefold.llm.learning import MAX_EXAMPLES, Calibration, sample_labelled_examples
from gaugefold.llm.memo import BoundedCache
from gaugefold.llm.near_duplicates import find_near_duplicate_groups
from gaugefold.llm.staging import staged
from gaugefold.llm.transducers import Transducer

_CLAUSE_END = re.compile(r"[.!?;\n]+")
_TOKEN = re.compile(r"""[^\W_]+(?:'[^\W_]+)?|["“”„«»]""")
_STEM_LENGTHS = range(3, 9)

# A term is learned only if it matches a new insult in at least _MIN_SUPPORT toxic examples that
# still have fewer than _INSULTS_PER_EXAMPLE known insults.
_MIN_SUPPORT, _INSULTS_PER_EXAMPLE = 3, 2
# Its precision must also close this fraction of the gap between the toxic base rate and 1.
_MIN_LIFT = 1 / 3


def _tokenize_clauses(data: bytes) -> list[list[str]]:
    text = data.decode(errors="replace").casefold().replace("’", "'")
    return list(map(_TOKEN.findall, _CLAUSE_END.split(text)))


def _expand_terms(word: str) -> list[str]:
    """Return the lexicon terms a word can match: the word itself and its wildcard stems."""
    return [
        word,
        *(f"{word[:length]}*" for length in _STEM_LENGTHS if length < len(word)),
    ]


def _default_cues() -> dict[str, str]:
    return {
        word: symbol for symbol, words in CUE_WORDS.items() for word in words.split()
    }


@dataclass
class ToxicityModel:
    """Toxicity scorer. In the default English model, one plain insult is just enough to be toxic."""

    insults: Mapping[str, float] = field(default_factory=dict)
    calibration: Calibration = Calibration((6.0, 0.0), -4.0)
    cues: Mapping[str, str] = field(default_factory=_default_cues)
    grammar: Transducer = field(default_factory=clause_grammar)

    def read(self, data: bytes) -> tuple[np.ndarray, list[tuple[int, float]]]:
        """Return the calibration features and the index and weight of each matched clause."""
        clauses, matches = _tokenize_clauses(data), []
        for index, words in enumerate(clauses):
            if any(map(self._may_attack, words)):
                if weight := self.grammar.weigh(map(self._token, words)):
                    matches.append((index, weight))
        return (
            np.log1p([sum(weight for _, weight in matches), sum(map(len, clauses))]),
            matches,
        )

    def _look_up(self, word: str) -> tuple[str, float]:
        if word in self.cues:
            return self.cues[word], 1.0
        if word[: _STEM_LENGTHS[0]] not in self._beginnings:
            return WORD, 1.0
        strength = max(self.insults.get(term, 0.0) for term in _expand_terms(word))
        return (INSULT, strength) if strength else (WORD, 1.0)

    @cached_property
    def _beginnings(self) -> set[str]:
        return {term[: _STEM_LENGTHS[0]] for term in self.insults}

    @cached_property
    def _token(self) -> Callable[[str], tuple[str, float]]:
        return BoundedCache(self._look_up).__getitem__

    @cached_property
    def _may_attack(self) -> Callable[[str], bool]:
        return BoundedCache(
            lambda word: self._look_up(word)[0] in (INSULT, HARM)
        ).__getitem__


def _extract_words(data: bytes) -> set[str]:
    return set(chain.from_iterable(_tokenize_clauses(data)))


def _extract_terms(data: bytes) -> set[str]:
    words = _extract_words(data)
    stems = {
        word[:length]
        for length in _STEM_LENGTHS
        for word in words
        if length < len(word)
    }
    return words.union(f"{stem}*" for stem in stems)


def _group_near_duplicates(examples: DataFrame) -> DataFrame:
    """Return each example's near-duplicate ``group``, ``label`` and ``data``."""
    texts = examples.selectExpr("text_hash AS doc_id", "string(data) AS text")
    groups = find_near_duplicate_groups(texts).selectExpr(
        "doc_id AS text_hash", "component_id AS group"
    )
    return examples.join(staged(groups), "text_hash").select("group", "label", "data")


def _rank_candidate_terms(examples: DataFrame, min_precision: float) -> DataFrame:
    """Return each ``term`` that predicts toxicity, with its ``clean`` group count and ``rank``.

    The most reliable and most specific term sorts first.
    """
    terms = map_data(
        examples, lambda data: (_extract_terms(data),), "all array<string>"
    )
    counts = (
        terms.select("group", "label", explode("all").alias("term"))
        .distinct()
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), count("*").alias("seen"))
    )
    n_toxic, n_total = col("toxic"), col("seen")
    precision = n_toxic / (n_total + 1)
    term_length = F.length(F.replace("term", lit("*")))
    candidates = counts.filter((n_toxic >= _MIN_SUPPORT) & (precision >= min_precision))
    rank = struct(
        (-n_toxic * precision).alias("doubt"), (-term_length).alias("breadth"), "term"
    )
    return staged(
        candidates.select(
            "term", (n_total - n_toxic).alias("clean"), rank.alias("rank")
        )
    )


def _matches(toxic_df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each toxic ``group`` with its candidate ``matches`` and the ``words`` they match."""

    def extract_word_terms(data: bytes) -> tuple:
        return ([(word, _expand_terms(word)) for word in _extract_words(data)],)

    words = map_data(
        toxic_df,
        extract_word_terms,
        "all array<struct<word: string, terms: array<string>>>",
    )
    return staged(
        words.select("group", inline("all"))
        .select("group", "word", explode("terms").alias("term"))
        .join(candidates, "term")
        .groupBy("group", "rank", "clean")
        .agg(collect_set("word").alias("words"))
        .groupBy("group")
        .agg(collect_list(struct("rank", "clean", "words")).alias("matches"))
    )


def _select_next_insult(
    matches: DataFrame, selected: list[Row], min_precision: float
) -> Row | None:
    """Return ``rank`` and ``precision`` of the next-ranked candidate that adds coverage, if any."""
    terms = from_json(
        lit(json.dumps([row.rank.term for row in selected])), "array<string>"
    )
    learned = F.filter(
        "matches", lambda match: array_contains(terms, match["rank"]["term"])
    )
    known_words = sort_array(array_distinct(flatten(learned["words"])))
    candidates = matches.withColumn("known", known_words).select(
        "group", "known", inline("matches")
    )
    if selected:
        last_rank = [
            lit(value).alias(name) for name, value in selected[-1].rank.asDict().items()
        ]
        candidates = candidates.filter(col("rank") > struct(*last_rank))
    dedup_key = struct("known", when(size("known") == 0, col("group")))
    has_new_words = size(array_except("words", "known")) > 0
    support_key = when(
        has_new_words & (size("known") < _INSULTS_PER_EXAMPLE), dedup_key
    )
    n_toxic = size(collect_set(dedup_key))
    support = size(collect_set(support_key))
    return (
        candidates.groupBy("rank", "clean")
        .agg(
            (n_toxic / (n_toxic + col("clean") + 1)).alias("precision"),
            support.alias("support"),
        )
        .filter((col("precision") >= min_precision) & (col("support") >= _MIN_SUPPORT))
        .orderBy("rank")
        .first()
    )


def _learn_insults(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Greedily select terms that add coverage over higher-ranked ones; map each to its precision.

    A near-duplicate group counts once per label, which excludes the rare but harmless words of a
    heavily duplicated toxic text. Groups with identical known insults are probably looser
    duplicates, so they also count once. Each learned term takes one pass over the matches, and
    only the learned terms are collected to the driver.
    """
    examples = _group_near_duplicates(examples)
    toxic_rate = (
        examples.select("group", "label").distinct().agg(avg("label")).first()[0]
    )
    min_precision = toxic_rate + _MIN_LIFT * (1 - toxic_rate)
    candidates = _rank_candidate_terms(examples, min_precision)
    matches = _matches(examples.filter(col("label") == 1), candidates)
    selected = []
    while len(selected) < max_terms and (
        insult := _select_next_insult(matches, selected, min_precision)
    ):
        selected.append(insult)
    return {insult.rank.term: insult.precision for insult in selected}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Learn up to ``max_terms`` insults and the calibration from up to ``max_examples`` documents.

    ``labels`` marks documents as toxic (1) or not (0); see ``sample_labelled_examples`` for null,
    duplicate and conflicting labels. Returns the default model unless both classes have examples.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    toxic_rate = examples.agg(avg("label")).first()[0]
    if toxic_rate in (None, 0, 1):
        return ToxicityModel()
    model = ToxicityModel(_learn_insults(examples, max_terms))
    features_df = map_data(
        examples, lambda data: model.read(data)[:1], "measures array<double>"
    )
    _, targets, features = zip(
        *sorted(features_df.select("text_hash", "label", "measures").collect())
    )
    return replace(
        model, calibration=Calibration.fit(np.array(features), np.array(targets))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and the matched ``clauses`` for every row, without a shuffle.

    A score depends only on the full text, so duplicates score the same and ids may be null or
    repeated. Null texts, empty texts and texts with no matching clause score 0. Extra columns are
    ignored, and empty input produces empty output.
    """

    def score_text(data: bytes) -> tuple:
        features, matches = model.read(data)
        return model.calibration(features) if matches else 0.0, matches

    schema = "score double, clauses array<struct<number: int, weight: double>>"
    return map_data(docs.select("doc_id", text_bytes()), score_text, schema)

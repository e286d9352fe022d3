"""Tests for the quality and toxicity classifiers. All low-quality and abusive text is synthetic."""

from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugefold.llm import abuse_grammar, toxicity
from gaugefold.llm.learning import Calibration, sample_labelled_examples
from gaugefold.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_classifier,
    score_quality,
)
from gaugefold.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    replace_random_words,
    generate_text,
    assert_rows_equal,
)

DEFAULT_MODEL = ToxicityModel()


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def generate_low_quality_text(seed):
    return generate_text(seed, 150).upper().replace(" ", "!! ")


def test_example_sampling_respects_limit_and_excludes_invalid_rows(spark):
    texts = ["a", "b", None, "", "c", "d", "both", "both", "copy", "copy", "e"]
    docs = documents(spark, [*enumerate(texts), (None, "no id"), (0, "z")])
    label_rows = [
        *enumerate([1, 0, 1, 1, None, 1, 0, 1, 0, 0, 7]),
        (0, 1),
        (5, 0),
        (None, 1),
        (99, 1),
    ]
    examples = sample_labelled_examples(docs, labels(spark, label_rows), 100).select(
        "data", "label"
    )
    assert_rows_equal(examples, [(b"a", 1), (b"b", 0), (b"copy", 0)])
    assert (
        sample_labelled_examples(
            docs, labels(spark, [(0, 1), (1, 0), (99, 1)]), 1
        ).count()
        == 1
    )


def test_calibration_recovers_logistic_curve_and_handles_separable_classes():
    rng = np.random.default_rng(4)
    features = rng.normal(5, 1, (20_000, 2))
    targets = rng.random(len(features)) < Calibration((2.0, 0.0), -9.0)(features)
    fitted = Calibration.fit(features, targets)
    assert np.allclose(
        [*fitted.slopes, fitted.intercept], [2, 0, -9], rtol=0.05, atol=0.05
    )
    separable = np.array([[0.0], [0.1], [5.0], [5.1]])
    probabilities = Calibration.fit(separable, np.array([0, 0, 1, 1]))(separable)
    assert np.allclose(probabilities, [0.25, 0.25, 0.75, 0.75], atol=0.01)


def test_quality_classifier_scores_unseen_and_edge_case_rows(spark):
    training_rows = [
        (n, generate_text(n, 5 + n) if n % 4 else generate_low_quality_text(n))
        for n in range(240)
    ]
    doc_labels = labels(spark, [(n, int(n % 4 > 0)) for n in range(240)])
    classifier = fit_quality_classifier(
        documents(spark, [*training_rows, *EDGE_CASE_DOCS]), doc_labels
    )
    high_quality_rows = [
        (500, generate_text("unseen", 200)),
        *[row for row in EDGE_CASE_DOCS[5:] if row[1]],
    ]
    docs = documents(
        spark,
        [
            *high_quality_rows,
            (501, generate_low_quality_text("unseen")),
            (502, None),
            (503, ""),
        ],
    )
    assert_rows_equal(
        drop_low_quality(docs, classifier), docs.collect()[: len(high_quality_rows)]
    )
    scored = score_quality(documents(spark, EDGE_CASE_DOCS), classifier).collect()
    assert len(scored) == len(EDGE_CASE_DOCS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert [row.score for row in scored if not row.text] == [0, 0, 0]
    assert scored[-1].score == scored[-2].score


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1004, 1)], 2 / 3), ([(1006, 0)], 1 / 3)]
)
def test_classifiers_fall_back_when_a_class_is_missing(spark, known, score):
    docs = documents(spark, EDGE_CASE_DOCS)
    known = labels(spark, known)
    scored = score_quality(
        docs.filter("text <> ''"), fit_quality_classifier(docs, known)
    )
    assert np.allclose([row.score for row in scored.collect()], score, atol=0.01)
    assert fit_toxicity_model(docs, known) == DEFAULT_MODEL


def test_classifiers_handle_empty_tables(spark):
    docs = documents(spark, [])
    doc_labels = labels(spark, [(1, 1), (2, 0)])
    assert score_quality(docs, fit_quality_classifier(docs, doc_labels)).isEmpty()
    assert score_toxicity(docs, fit_toxicity_model(docs, doc_labels)).isEmpty()


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([abuse_grammar.WORD, *abuse_grammar.CUE_WORDS]), max_size=12
    )
)
def test_composed_grammar_matches_transducers_applied_in_sequence(symbols):
    def apply_transducer(inputs, transducer):
        for input_symbols, weight in inputs:
            paths = [((), weight, 0)]
            for symbol in input_symbols:
                paths = [
                    ((*emitted, out), path_weight * arc_weight, next_state)
                    for emitted, path_weight, state in paths
                    for out, arc_weight, next_state in transducer.arcs[state][symbol]
                ]
            yield from (
                (out, total * transducer.final_weights[state])
                for out, total, state in paths
            )

    weights = abuse_grammar.GrammarWeights()
    g = abuse_grammar
    transducers = [
        build(weights)
        for build in (g.threats, g.targets, g.negations, g.reported_speech)
    ]
    expected = sum(
        weight
        for _, weight in reduce(
            apply_transducer, [g.insults(), *transducers], [(symbols, 1.0)]
        )
    )
    assert DEFAULT_MODEL.grammar.weigh(
        (symbol, 1.0) for symbol in symbols
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What an idiot", 1),
        ("You are an IDIOT", 3),
        ("Stupid is what you are", 3),
        ("You stupid moron", 6),
        ("You aren’t an idiot", 0.3),
        ("It is not so. Idiot!", 1),
        ("She said that he is an idiot", 0.2),
        ('The post read "you idiot" and was removed', 0.6),
        ('A "fine" idiot', 1),
        ("I will kill you", 4),
        ("I will never hurt you", 0.4),
        ("This will kill the process", 0.1),
        ("Cats kill them", 0),
        ("An idiotic scumble", 0),
    ],
)
def test_clause_weight_depends_on_context(text, weight):
    features, matches = DEFAULT_MODEL.read(text.encode())
    assert sum(clause_weight for _, clause_weight in matches) == pytest.approx(weight)
    assert (DEFAULT_MODEL.calibration(features) >= 0.5) == (weight >= 1)


def test_learns_insult_stems_but_not_surrounding_words(spark):
    def generate_toxic_text(seed):
        return f"{generate_text(seed, 40)} zorq{generate_text(seed, 1)}. {generate_text(-seed, 40)} vexj{generate_text(-seed, 1)}"

    near_duplicates = [
        f"{replace_random_words(generate_text('rant', 50), 1, n)} harmless zorqa vexja"
        for n in range(8)
    ]
    texts = [
        *near_duplicates,
        *map(generate_toxic_text, range(30)),
        *[generate_text(n, 80) for n in range(100, 300)],
    ]
    doc_labels = labels(spark, [(n, int(n < 38)) for n in range(len(texts))])
    model = fit_toxicity_model(documents(spark, enumerate(texts)), doc_labels)
    unseen_texts = [
        generate_toxic_text(999),
        f"{generate_text('calm', 80)} harmless",
        f"{EDGE_CASE_DOCS[5][1]}. {generate_toxic_text(998) * 50}",
    ]
    scored = score_toxicity(
        documents(spark, [*enumerate(unseen_texts), *EDGE_CASE_DOCS]), model
    ).collect()
    assert [row.doc_id for row in scored if row.score >= 0.5] == [0, 2]
    assert len(scored) == 3 + len(EDGE_CASE_DOCS)
    assert [(row.score, row.clauses) for row in scored[3:6]] == [(0.0, [])] * 3


def test_near_duplicates_of_long_toxic_text_do_not_displace_insults(spark):
    insults = ["zorq", "vexj", "quux"]
    long_text = " ".join(f"w{n}x" for n in range(3000))
    toxic_texts = [replace_random_words(long_text, 2, n) for n in range(200)]
    toxic_texts += [f"{generate_text(n, 20)} {insults[n % 3]}" for n in range(30)]
    texts = [*toxic_texts, *[generate_text(n, 200) for n in range(100, 400)]]
    docs = documents(spark, enumerate(texts))
    doc_labels = labels(
        spark, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    assert fit_toxicity_model(docs, doc_labels).insults == dict.fromkeys(
        insults, 10 / 11
    )
    assert set(fit_toxicity_model(docs, doc_labels, max_terms=2).insults) == {
        "quux",
        "vexj",
    }


def test_learning_insults_does_not_collect_examples_to_driver(spark, monkeypatch):
    texts = [
        f"{generate_text(n, 5)} zorq" if n < 60 else generate_text(n, 200)
        for n in range(200)
    ]
    doc_labels = labels(spark, [(n, int(n < 60)) for n in range(200)])
    examples = sample_labelled_examples(
        documents(spark, enumerate(texts)), doc_labels, 200
    )
    original_collect = type(examples).collect
    row_counts = []

    def spy_collect(df):
        row_counts.append(len(rows := original_collect(df)))
        return rows

    monkeypatch.setattr(type(examples), "collect", spy_collect)
    assert set(toxicity._learn_insults(examples, 10)) == {"zorq"}
    assert max(row_counts) == 1

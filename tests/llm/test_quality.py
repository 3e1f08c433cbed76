"""Tests for text signals, the rule cascade, the label model and the scorer trained on it."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.quality_classifier import classify_quality, train_scorer
from rollbook.llm.quality_rules import RULES, apply_rules, plan_cascade
from rollbook.llm.queries import quality_classifier, quality_rules
from rollbook.llm.signals import TextSignals
from rollbook.llm.weak_labels import (
    LABELLERS,
    expectation_maximisation,
    fit_label_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus,
    make_documents_df,
    generate_text,
    words,
)
from tests.staged import values


def junk(seed: int) -> str:
    """Generate one of four kinds of synthetic, deliberately corrupted text."""
    tokens = words(60 + seed % 50, seed)
    return [
        " ".join(f"{word}###" for word in tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " | ".join(word for word in tokens if len(word) > 3),
        " ".join(word for word in tokens[:8] for _ in range(12)),
    ][seed % 4]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(["a", "é"]), max_size=30))
def test_repeated_word_count_matches_brute_force(tokens):
    ngrams = [tokens[start : start + 5] for start in range(len(tokens) - 4)]
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for k in range(5)
    }
    assert TextSignals(" ".join(tokens)).n_repeat_words == len(repeated_positions)


@settings(deadline=None, derandomize=True)
@given(st.text("aé#<| \t\n\r\x1c\u2028", max_size=60))
def test_word_symbol_and_duplicate_line_counts_match_brute_force(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = text.split("\n")
    dup_lines = [
        line
        for n, line in enumerate(lines)
        if line.strip(" \t\r") and line in lines[:n]
    ]
    signals = TextSignals(text)
    assert (signals.n_words, signals.word_chars) == (len(tokens), len("".join(tokens)))
    assert signals.n_symbols == sum(char in "#*$%&|<>" for char in text)
    assert signals.n_dup_lines == len(dup_lines)


def test_signals_and_rule_results_match_hand_computed_values(spark, tmp_path):
    repeated_ngram = "a b c d e a b c d e "
    texts = [
        None,
        " \n \n",
        "é # <b>\n\né # <b>\né # <b> \n\n",
        generate_text(9, 1),
        generate_text(10, 1),
        repeated_ngram + generate_text(40, 2),
        repeated_ngram + generate_text(39, 2),
        junk(1),
        generate_text(100_000, 3),
    ]
    rows = sorted(
        quality_rules(spark, write_corpus(tmp_path, enumerate(texts))).collect()
    )
    assert [row[1:6] for row in rows[:3]] == [
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
        (6, 18, 9, 1, 0),
    ]
    assert [row.n_repeat_words for row in rows[5:7]] == [10, 10]
    assert [row.doc_id for row in rows if not row.base_failed] == [4, 5, 7, 8]
    assert [row.doc_id for row in rows if row.kept] == [4, 5, 8]


def test_cascade_matches_evaluating_all_rules(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(junk, range(8)),
        *(generate_text(80, seed) for seed in range(8)),
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (0, texts[-1]), (0, texts[-1])]
    result = apply_rules(
        make_documents_df(spark, rows, kept="old", lot="mine"), sample_rows=10
    ).collect()
    assert len(result) == len(rows) and sum(row.kept for row in result) == 11
    for row in result:
        failed_rules = [
            name for name, fails in RULES.items() if fails(TextSignals(row.text or ""))
        ]
        assert row.failed_rule in (failed_rules or [None]) and row.lot == "mine"


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rules = {
        "never": lambda signals: False,
        "slow_half": lambda signals: sum(range(300_000)) > 0 and signals.n_chars < 20,
        "covered": lambda signals: sum(range(30_000)) > 0 and signals.n_chars < 5,
        "quick_quarter": lambda signals: signals.n_chars < 10,
    }
    steps = plan_cascade(
        make_documents_df(spark, [(size, "x" * size) for size in range(40)]), rules
    )
    assert [(step.rule, step.rejected_share) for step in steps] == [
        ("quick_quarter", 1 / 4),
        ("slow_half", 1 / 3),
        ("never", 0),
        ("covered", 0),
    ]


def test_em_recovers_labeller_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    good_acc = np.array([0.99, 0.95, 0.9, 0.8, 0.97])
    junk_acc = np.array([0.5, 0.9, 0.7, 0.8, 0.6])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(is_good, good_acc, junk_acc)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = expectation_maximisation(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(good_acc, abs=0.02)
    assert model.accuracy_on_junk == pytest.approx(junk_acc, abs=0.02)


def test_posterior_matches_bayes_rule():
    training_votes = np.random.default_rng(2).choice([-1, 0, 1, 1, 1], (500, 4))
    model = expectation_maximisation(
        *np.unique(training_votes, axis=0, return_counts=True)
    )
    for votes in product((-1, 0, 1), repeat=4):
        p_good = model.good_share
        p_junk = 1 - model.good_share
        for vote, good_acc, junk_acc in zip(
            votes, model.accuracy_on_good, model.accuracy_on_junk
        ):
            p_good *= {1: good_acc, 0: 1, -1: 1 - good_acc}[vote]
            p_junk *= {1: 1 - junk_acc, 0: 1, -1: junk_acc}[vote]
        assert model.posterior(np.array(votes)) == pytest.approx(
            p_good / (p_good + p_junk)
        )


def test_label_model_matches_fit_on_unaggregated_votes(spark):
    texts = [
        *(generate_text(30 + seed, seed) for seed in range(60)),
        *map(junk, range(24)),
    ]
    votes = np.array(
        [[labeller.vote(TextSignals(text)) for labeller in LABELLERS] for text in texts]
    )
    reference_model = expectation_maximisation(votes, np.ones(len(texts)))
    model = fit_label_model(make_documents_df(spark, enumerate(texts)), LABELLERS)
    assert model.posterior(votes) == pytest.approx(reference_model.posterior(votes))


def test_score_threshold_is_inclusive(spark):
    docs_df = make_documents_df(
        spark, enumerate([generate_text(50, 1), generate_text(60, 2), junk(0), junk(1)])
    )
    threshold = values(classify_quality(docs_df), "quality")[2]
    assert values(classify_quality(docs_df, threshold=threshold), "kept") == [
        False,
        False,
        True,
        True,
    ]


def test_scorer_classifies_held_out_texts_correctly(spark):
    train_texts = [
        *(generate_text(30 + seed, seed) for seed in range(200)),
        *map(junk, range(48)),
    ]
    scorer = train_scorer(
        make_documents_df(spark, enumerate(train_texts)), max_training_rows=200
    )
    test_texts = [
        *(generate_text(5 * 2**size, 900 + size) for size in range(15)),
        *map(junk, range(500, 520)),
    ]
    scored_df = scorer.score(make_documents_df(spark, enumerate(test_texts)))
    assert values(scored_df.filter("quality >= 0.5"), "doc_id") == list(range(15))


def test_classifier_agrees_with_held_out_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    result = (
        quality_classifier(spark, f"{data_dir}/sf0.01")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in result if row.good]) > 0.98
    assert np.mean([row.kept for row in result if not row.good]) < 0.1


def test_rejects_only_blank_texts_in_clean_corpus_with_edge_case_rows(spark):
    clean_rows = [(seed, generate_text(100, seed)) for seed in range(30)]
    rows = [
        *clean_rows,
        clean_rows[0],
        (None, clean_rows[1][1]),
        (50, None),
        (51, ""),
        (52, " \n"),
    ]
    result = classify_quality(
        make_documents_df(spark, rows, quality="old", votes="mine")
    ).collect()
    assert len(result) == len(rows) and {row.votes for row in result} == {"mine"}
    assert {row.doc_id: row.quality for row in result if not row.kept} == {
        50: 0,
        51: 0,
        52: 0,
    }


@pytest.mark.parametrize("judge", [apply_rules, classify_quality])
def test_empty_input_returns_no_rows(spark, judge):
    assert judge(make_documents_df(spark, [])).collect() == []

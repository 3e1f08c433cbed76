"""Tests comparing the class bigram model with raw counts, and its clustering with brute force."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from rollbook.llm import vocabulary
from rollbook.llm.language_model import score_corpus, train_class_model
from rollbook.llm.queries import lm_scoring
from rollbook.llm.word_classes import (
    Clustering,
    compute_batch_move_gains,
    compute_move_gains,
)
from rollbook.session import scratch_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus,
    make_documents_df,
    run_reference_sql,
    generate_text,
)

PARTS_OF_SPEECH = [
    ["the", "a", "no"],
    ["cat", "dog", "owl", "fox"],
    ["sees", "bites", "likes"],
]


def sentence(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(PARTS_OF_SPEECH[part]) for part in (0, 1, 2, 0, 1))


def get_word_classes(model) -> dict[str, int]:
    return dict(model.vocabulary.select("word", "word_class").collect())


TRAINING_ROWS = [
    *enumerate(map(sentence, range(200))),
    (200, "Rare words, rare"),
    (201, None),
]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(spark, TRAINING_ROWS, word="old", n="old")
    return train_class_model(docs_df, n_classes=3, seed_words=10)


def test_move_gains_equal_change_in_log_likelihood():
    rng = np.random.default_rng(3)
    tokens = rng.integers(0, 9, 400)
    classes = np.arange(9) % 4
    bigrams = np.zeros((9, 9))
    np.add.at(bigrams, (tokens, np.roll(tokens, -1)), 1)

    def make_clustering(classes):
        return Clustering(classes, np.eye(4)[classes].T @ bigrams @ np.eye(4)[classes])

    for word, one_hot in enumerate(np.eye(9)):
        context_counts = [
            bigrams[word] * (1 - one_hot),
            bigrams[:, word] * (1 - one_hot),
            bigrams[word] * one_hot,
        ]
        gains = compute_move_gains(
            make_clustering(classes).transitions,
            classes[word],
            context_counts @ np.eye(4)[classes],
        )
        log_likelihoods = [
            make_clustering(np.where(one_hot, target, classes)).log_likelihood()
            for target in range(4)
        ]
        assert gains == pytest.approx(
            log_likelihoods - make_clustering(classes).log_likelihood(), abs=1e-8
        )


def test_batch_move_gains_match_per_word_gains():
    rng = np.random.default_rng(4)
    _, tokens = np.unique(rng.zipf(1.5, 400), return_inverse=True)
    classes = rng.integers(0, 4, tokens.max() + 1)
    bigrams = np.zeros((len(classes), len(classes)))
    membership = np.eye(5)[classes]
    np.add.at(bigrams, (tokens, np.roll(tokens, -1)), 1)
    transitions = membership.T @ bigrams @ membership
    self_loops = np.diag(bigrams.diagonal())
    context_counts = (
        np.stack([bigrams - self_loops, bigrams.T - self_loops, self_loops], 1)
        @ membership
    )
    expected = np.array(
        [
            compute_move_gains(transitions, *args)
            for args in zip(classes, context_counts)
        ]
    )
    contexts = np.c_[context_counts[:, 0], context_counts[:, 1], bigrams.diagonal()]
    assert compute_batch_move_gains(transitions, classes, contexts) == pytest.approx(
        expected, abs=1e-8
    )


def test_exchange_clustering_recovers_parts_of_speech(model):
    classes = get_word_classes(model)
    assert sorted(
        sorted({classes[word] for word in part}) for part in PARTS_OF_SPEECH
    ) == [[0], [1], [2]]


def test_word_order_affects_scores_of_rare_words(spark):
    texts = [
        f"the {n}noun {n * step % 3001}verb so"
        for n in range(3001)
        for step in (1, 2, 3)
    ]
    model = train_class_model(make_documents_df(spark, enumerate(texts)), n_classes=4)
    rows = enumerate(["the 999noun 999verb so", "the 999verb 999noun so"])
    grammatical, swapped = sorted(model.score(make_documents_df(spark, rows)).collect())
    assert grammatical.score > swapped.score + 1

    classes = get_word_classes(model)
    counts = np.zeros((6, 6))
    assert {classes[word] for word in classes if word} == {0, 1, 2, 3}
    class_sequence = [
        5,
        *(classes[word] for text in texts for word in [*text.split(), ""]),
    ]
    np.add.at(counts, (class_sequence[:-1], class_sequence[1:]), 1)
    emissions = counts.sum(0) + np.bincount(list(classes.values()))
    for class_id in (0, 1, 2, 3, 5):
        transition_probs = counts[class_id] / counts[class_id].sum()
        assert emissions * 10 ** model.steps[class_id] == pytest.approx(
            transition_probs, abs=0.02
        )


def test_next_word_probabilities_sum_to_one_for_each_class(model):
    counts = dict(model.vocabulary.select("word", "n").collect())
    classes = get_word_classes(model)
    for log_weights in model.steps:
        total = sum(
            (counts.get(word, 0) + 1) * 10 ** log_weights[classes.get(word, -2)]
            for word in [*counts, "unseen"]
        )
        assert total == pytest.approx(1)


def test_scores_unseen_texts_with_null_or_duplicate_ids(spark, model):
    rows = [
        (1, "THE owl bites a fox"),
        (1, "owl the a fox bites"),
        *[(None, "rare unseen")] * 2,
    ]
    scored = model.score(
        make_documents_df(spark, rows, score="old", row="old")
    ).collect()
    shuffled, grammatical = sorted(
        (r for r in scored if r.doc_id), key=lambda row: row.score
    )
    assert shuffled.unigram_score == pytest.approx(grammatical.unigram_score)
    assert shuffled.score < grammatical.unigram_score < grammatical.score
    assert grammatical.perplexity < 5
    rare = get_word_classes(model)["rare"]
    unseen = -2
    end = -1
    log_counts = math.log10((2 + 1) * (0 + 1) * (len(TRAINING_ROWS) + 1))
    expected = log_counts + model.steps[[end, rare, unseen], [rare, unseen, end]].sum()
    assert [
        (row.n_tokens, row.n_known, row.score) for row in scored if not row.doc_id
    ] == [(3, 2, pytest.approx(expected))] * 2


def test_baseline_matches_reference_sql_and_model_outperforms_it(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(50_000, 1),
        *["x" * 100] * 3,
        *map(sentence, range(300)),
    ]
    corpus_dir = write_corpus(tmp_path, enumerate(texts, -5))
    rows = sorted(lm_scoring(spark, corpus_dir).collect())
    expected = sorted(run_reference_sql(corpus_dir, "unigram_scores"))
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row.base_score for row in rows] == pytest.approx(
        [row[5] for row in expected]
    )
    assert sum(row.score - row.base_score for row in rows[-300:] if row.held_out) > 0


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(spark):
    untrained = train_class_model(make_documents_df(spark, []))
    row = untrained.score(make_documents_df(spark, [(1, "a b")])).first()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (3, 0, 0)
    assert row.perplexity == pytest.approx(2)
    assert untrained.score(make_documents_df(spark, [])).collect() == []


def compute_reference_scores(
    texts: list[str], training_texts: list[str], classes: dict[str, int]
) -> list[float]:
    """Compute each text's log10 probability using only the training texts and word classes."""

    def tokenize(text):
        return [word.decode() for word in (text or "").encode().lower().split()] + [""]

    tokens = [token for text in training_texts for token in tokenize(text)]
    word_counts = Counter(tokens)
    class_bigrams = Counter(pairwise(classes[token] for token in ["", *tokens]))
    class_counts, weights = Counter(classes[token] for token in tokens), Counter(
        classes.values()
    )
    weights += class_counts
    oov_prob = 1 / (weights.total() + 1)

    def probability(prev_token, token):
        if token not in word_counts:
            return oov_prob
        prev_class = classes.get(prev_token)
        curr_class = classes[token]
        transition = (
            class_bigrams[prev_class, curr_class]
            + 50 * weights[curr_class] / weights.total()
        ) / (class_counts[prev_class] + 50)
        return (
            (1 - oov_prob) * transition * (word_counts[token] + 1) / weights[curr_class]
        )

    return [
        sum(math.log10(probability(*pair)) for pair in pairwise(["", *tokenize(text)]))
        for text in texts
    ]


def test_scores_match_reference_regardless_of_partitioning_and_sharding(
    spark, monkeypatch
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(60, seed % 90) for seed in range(120)),
        *map(sentence, range(60)),
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    options = {"n_classes": 5, "seed_words": 40}
    unsharded_model, _ = score_corpus(docs_df, "doc_id % 5 = 0", **options)
    monkeypatch.setattr(vocabulary, "_ENTRIES_PER_SHARD", 300)
    model, scores_df = score_corpus(docs_df.repartition(7), "doc_id % 5 = 0", **options)
    assert unsharded_model.words.n_shards == 1 < model.words.n_shards
    assert get_word_classes(model) == get_word_classes(unsharded_model)
    training_texts = [text for doc_id, text in enumerate(texts) if doc_id % 5]
    expected = compute_reference_scores(texts, training_texts, get_word_classes(model))
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(expected)


def test_training_leaves_only_the_vocabulary_on_disk(spark):
    session = spark.newSession()
    checkpoint_dir = scratch_folder(spark)
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", checkpoint_dir.path)
    train_class_model(
        make_documents_df(session, TRAINING_ROWS),
        n_classes=3,
        seed_words=4,
        exchange_steps=1,
    )
    assert len(checkpoint_dir.names()) == 1

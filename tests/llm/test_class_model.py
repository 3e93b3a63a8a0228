"""Tests for the class-based language model, using brute-force counts and a synthetic grammar for clustering."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from tallywharf.llm.class_model import score_texts, train_class_model
from tallywharf.llm.neighbours import count_neighbours
from tallywharf.llm.word_classes import (
    run_exchange_clustering,
    compute_insertion_gains,
    log_likelihood,
    compute_move_gains,
)
from tallywharf.scratch import materialize
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus_df, random_words

PARTS_OF_SPEECH = [
    [f"{part}{letter}" for letter in "abcdefgh"] for part in ("article", "noun", "verb")
]


def random_sentences(rng, count):
    return " ".join(rng.choice(part) for _ in range(count) for part in PARTS_OF_SPEECH)


def count_class_bigrams(classes, symbols, n_classes):
    counts = np.zeros((n_classes, n_classes))
    np.add.at(counts, (classes[np.roll(symbols, 1)], classes[symbols]), 1)
    return counts


def build_neighbour_counts(spark, symbols, copies=1):
    tasks_df = spark.range(copies, numPartitions=copies)
    counts = count_neighbours(
        tasks_df,
        lambda batches: [(np.roll(symbols, 1), symbols) for _ in batches],
        len(symbols),
    )
    return counts._replace(rows=materialize(counts.rows, "neighbours"))


def test_insertion_gains_match_recomputed_likelihood():
    symbols = np.random.default_rng(0).integers(6, size=300)
    bigrams = np.zeros((6, 6))
    np.add.at(bigrams, (symbols, np.roll(symbols, -1)), 1)
    membership = np.vstack([np.zeros(3), np.eye(3)[[0, 1, 1, 2, 2]]])
    gains = compute_insertion_gains(
        membership.T @ bigrams @ membership,
        bigrams[:, 0] @ membership,
        bigrams[0] @ membership,
        bigrams[0, 0],
    )
    candidates = (np.vstack([one_hot, membership[1:]]) for one_hot in np.eye(3))
    likelihoods = [
        log_likelihood(candidate.T @ bigrams @ candidate) for candidate in candidates
    ]
    assert np.diff(gains) == pytest.approx(np.diff(likelihoods))


def test_move_gains_match_recomputed_likelihood():
    symbols = np.random.default_rng(0).integers(8, size=200)
    classes = np.array([0, 0, 0, 1, 1, 2, 2, 3])
    bigrams = count_class_bigrams(np.arange(8), symbols, 8)
    class_bigrams = count_class_bigrams(classes, symbols, 5)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    membership = np.eye(5)[classes]
    gains = compute_move_gains(
        class_bigrams,
        off_diagonal.T @ membership,
        off_diagonal @ membership,
        bigrams.diagonal()[:, None],
        classes,
    )
    for (symbol, target), gain in np.ndenumerate(gains):
        updated_bigrams = count_class_bigrams(
            np.where(np.arange(8) == symbol, target, classes), symbols, 5
        )
        assert gain == pytest.approx(
            log_likelihood(updated_bigrams) - log_likelihood(class_bigrams), abs=1e-9
        )


def test_class_bigram_counts_are_exact_for_large_vocabulary(spark):
    rng = np.random.default_rng(0)
    symbols = rng.choice(rng.integers(200_000, size=60), size=2000)
    initial_classes = (np.arange(200_000) % 20).astype(np.uint8)
    classes, class_bigrams = run_exchange_clustering(
        build_neighbour_counts(spark, symbols, copies=3), initial_classes, 19, steps=2
    )
    assert (classes != initial_classes).any() and (
        (classes == 19) == (initial_classes == 19)
    ).all()
    assert (class_bigrams == 3 * count_class_bigrams(classes, symbols, 20)).all()


def test_all_frequent_words_are_clustered_by_context(spark):
    # Only the preceding word distinguishes the two groups. The last words of each are the least frequent of the 34,000.
    phrases = [
        f"{prefix} {prefix}{i}x" for i in range(17_000) for prefix in ("left", "right")
    ]
    train_texts = phrases * 2 + phrases[:-100]
    model = train_class_model(
        make_corpus_df(spark, enumerate(train_texts)),
        n_classes=6,
        least_count=2,
        head_words=1000,
    )
    swapped = [
        f"{a.split()[0]} {b.split()[1]}" for a, b in itertools.pairwise(phrases[-101:])
    ]
    rows = sorted(
        score_texts(
            make_corpus_df(spark, enumerate(phrases[-100:] + swapped)), model
        ).collect()
    )
    original_scores, swapped_scores = np.reshape([row.score for row in rows], (2, 100))
    assert np.median(original_scores - swapped_scores) > 1
    assert (
        len(model.classes)
        == model.vocabulary.select("symbol").distinct().count() + 5
        == 34_002 + 5
    )


def test_training_converges_to_local_optimum(spark):
    rng = random.Random(0)
    words = [f"w{i}x" for i in range(60)]
    # Each word has a unique frequency, which determines its symbol ID.
    tokens = [word for rank, word in enumerate(words) for _ in range(70 - rank)]
    rng.shuffle(tokens)
    classes = train_class_model(
        make_corpus_df(spark, [(0, " ".join(tokens))]), n_classes=8
    ).classes
    symbols = np.array([*(5 + words.index(word) for word in tokens), 4])
    candidates = (
        np.where(np.arange(65) == symbol, target, classes)
        for symbol in range(5, 65)
        for target in range(8)
    )
    best_likelihood = max(
        log_likelihood(count_class_bigrams(candidate, symbols, 13))
        for candidate in candidates
    )
    assert (
        best_likelihood - log_likelihood(count_class_bigrams(classes, symbols, 13))
    ) / len(symbols) <= 1e-3


def test_exchange_clustering_recovers_grammar_and_scores_match_classes(spark):
    rng = random.Random(0)
    train_texts = [random_sentences(rng, 10) for _ in range(100)]
    model = train_class_model(
        make_corpus_df(spark, enumerate(train_texts)), n_classes=3, exchange_steps=12
    )
    held_out = random_sentences(rng, 10)
    texts = [held_out, " ".join(rng.sample(held_out.split(), 30))]
    grammatical, shuffled = sorted(
        score_texts(make_corpus_df(spark, enumerate(texts)), model).collect()
    )
    assert grammatical.perplexity < 10 < 100 < shuffled.perplexity
    assert grammatical.unigram_score == pytest.approx(shuffled.unigram_score)

    # There are eight classes: three parts of speech, end-of-text, and four for unknown words.
    tokens = [token for text in train_texts for token in [*text.split(), ""]]
    token_counts = Counter(tokens)
    transitions = Counter(itertools.pairwise(token[:-1] for token in ["", *tokens]))
    class_counts = Counter(token[:-1] for token in tokens)
    for row, text in zip((grammatical, shuffled), texts, strict=True):
        probabilities = (
            (transitions[a[:-1], b[:-1]] + 1)
            / (class_counts[a[:-1]] + 8)
            * (token_counts[b] + 1)
            / (class_counts[b[:-1]] + (8 if b else 1))
            for a, b in itertools.pairwise(["", *text.split(), ""])
        )
        assert row.score == pytest.approx(sum(map(math.log10, probabilities)))


def test_counts_are_exact_for_head_and_tail_words(spark):
    rng = random.Random(1)
    train_texts = [
        " ".join(random_words(rng, 200)) for _ in range(20)
    ] + EDGE_CASE_TEXTS * 2
    rows = [
        *enumerate(
            [
                *train_texts,
                " ".join(random_words(rng, 50_000)).title(),
                "Unknown. 1 words,",
            ]
        ),
        (None, "x"),
        (0, "ka"),
    ]
    expected = brute_force.unigram_scores(train_texts, (text for _, text in rows))
    expected = sorted(
        (str(doc_id), *metrics)
        for (doc_id, _), metrics in zip(rows, expected, strict=True)
    )
    scores = []
    for head_words in (50, 5000):
        docs_df = make_corpus_df(spark, enumerate(train_texts))
        model = train_class_model(
            docs_df, exchange_steps=1, least_count=40, head_words=head_words
        )
        actual = sorted(
            (str(row[0]), *row[1:])
            for row in score_texts(make_corpus_df(spark, rows), model).collect()
        )
        assert [row[:3] for row in actual] == [row[:3] for row in expected]
        assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])
        scores.append([row[4] for row in actual])
    assert scores[0] == pytest.approx(scores[1])


def test_empty_tables(spark):
    model = train_class_model(make_corpus_df(spark, []), exchange_steps=1)
    (row,) = score_texts(make_corpus_df(spark, [(1, "two words")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0
    assert score_texts(make_corpus_df(spark, []), model).collect() == []

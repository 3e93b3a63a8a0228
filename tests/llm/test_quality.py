"""Tests for text statistics (against plain Python) and robust distances (against NumPy). Low-quality texts are synthetic."""

import random

import numpy as np
import pytest

from tallywharf.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    compute_text_statistics,
)
from tallywharf.llm.robust_outliers import chi_square_quantile, with_robust_distances
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus_df, random_words
from tests.support import to_multiset, make_df, physical_plan

SCHEMA = "doc_id bigint, text string, lang string, source string"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_statistics_and_base_rules(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(
                ["a ", "b ", "#\n", "\n", " \r\n", "é😀\t"], k=rng.randrange(90)
            )
        )
        for _ in range(30)
    ]
    boundary_texts = [
        " ".join([*"abcde", *map(str, range(n_filler)), *"abcde"])
        for n_filler in (40, 39)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        " ".join("123456789"),
        " ".join("1234567890"),
        " ".join(random_words(rng, 200_000)),
    ]
    rows = [*enumerate(texts), (None, "x"), (0, texts[0])]
    docs_df = make_corpus_df(spark, [(*row, None, None) for row in rows], SCHEMA)

    expected = []
    for doc_id, text in rows:
        n_words, *_, n_repeat_words = counts = brute_force.text_statistics(text)
        failed = n_words < 10 or 100 * n_repeat_words > 20 * n_words
        expected.append((doc_id, *counts, failed, not failed))
    assert to_multiset(
        evaluate_quality(docs_df).select(
            "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
        )
    ) == to_multiset(expected)
    assert not any(
        node in physical_plan(compute_text_statistics(docs_df))
        for node in ("Python", "Arrow", "Pandas")
    )


def test_detects_outliers_at_one_third_contamination(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0.2], [0, 0.2, 4]])
    inliers = rng.multivariate_normal([5, 0, -5], covariance, 2000)
    # These overlap with the inliers on each individual feature and are only detectable as multivariate outliers.
    outliers = rng.multivariate_normal([7.5, -2.5, -5], covariance, 1000)
    groups = {
        "clean": inliers,
        None: np.vstack([inliers, outliers]),
        "small": outliers[:5],
    }
    rows = [
        (name, i, *point)
        for name, points in groups.items()
        for i, point in enumerate(points.tolist())
    ]
    points_df = make_df(
        spark,
        [*rows, ("gap", 0, None, 0, 0)],
        "name string, number int, x double, y double, z double",
    )
    scored_rows = (
        with_robust_distances(points_df, ["name"], dict.fromkeys("xyz", 0.01))
        .orderBy("number")
        .collect()
    )
    distances = {
        name: np.array([row.distance for row in scored_rows if row.name == name])
        for name in [*groups, "gap"]
    }

    deviations = inliers - [5, 0, -5]
    ratios = distances["clean"] / (
        deviations @ np.linalg.inv(covariance) * deviations
    ).sum(axis=1)
    assert np.quantile(ratios, [0.1, 0.9]) == pytest.approx(1, abs=0.25)
    threshold = chi_square_quantile(0.999, 3)
    assert threshold == pytest.approx(16.266, abs=0.001)
    assert (distances[None][:2000] > threshold).mean() < 0.01
    assert (
        distances[None][2000:].min() > threshold
        and distances["small"].min() > threshold
    )
    assert distances["gap"].tolist() == [None]


def test_drops_low_quality_texts_unless_typical_for_source(spark):
    rng = random.Random(1)
    clean_rows = [
        (" ".join(random_words(rng, rng.randint(15, 300))), "xx", "blog")
        for _ in range(150)
    ]
    tabular_rows = [
        (" | ".join(random_words(rng, 100)), "xx", "tables") for _ in range(60)
    ]
    words = random_words(rng, 100)
    low_quality_texts = [
        " | ".join(words),
        " ".join(words).upper(),
        " ".join(f"{word} {word}" for word in words),
    ]
    rows = [
        *clean_rows,
        *tabular_rows,
        (clean_rows[0][0], None, None),
        *(
            (text, "xx", source)
            for text in low_quality_texts
            for source in ("blog", None)
        ),
    ]
    docs_df = make_corpus_df(
        spark, [(i % 100, *row) for i, row in enumerate(rows)], SCHEMA
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("text", "lang", "source")) == to_multiset(
        rows[:211]
    )


def test_rejects_repeated_boilerplate_but_allows_one_duplicate_line(spark):
    rng = random.Random(2)

    def random_lines(count):
        return [" ".join(random_words(rng, 20)) for _ in range(count)]

    base_lines = random_lines(10)
    clean_texts = [
        "\n".join(lines)
        for lines in [
            *(random_lines(rng.randint(2, 20)) for _ in range(100)),
            [*base_lines, base_lines[0]],
        ]
    ]
    boilerplate_texts = [
        "".join(f"{line}\nhome menu\n" for line in random_lines(count))
        for count in (8, 40)
    ]
    docs_df = make_corpus_df(
        spark,
        [
            (doc_id, text, "xx", "blog")
            for doc_id, text in enumerate(clean_texts + boilerplate_texts)
        ],
        SCHEMA,
    )
    results = sorted(
        evaluate_quality(docs_df).select("doc_id", "base_failed", "kept").collect()
    )
    assert [row[1:] for row in results] == [(False, True)] * len(clean_texts) + [
        (False, False)
    ] * len(boilerplate_texts)


def test_empty_table(spark):
    assert drop_low_quality(make_corpus_df(spark, [], SCHEMA)).collect() == []

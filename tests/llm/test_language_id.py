"""Tests for language identification on three synthetic languages, two of which share most of their syllables."""

import random

import numpy as np
import pytest

from tallywharf.llm.language_id import identify_languages, train_language_model
from tests.llm.samples import make_corpus_df, random_words
from tests.support import to_multiset

SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "north": "ka lo mi ne su ta",
    "south": "ka lo mi ne zü ör",
    "isle": "qa wex yb ché oo",
}


def random_labelled_docs(seed, count, lengths):
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), k=count)
    return [
        (
            doc_id,
            " ".join(random_words(rng, rng.choice(lengths), SYLLABLES[lang])),
            lang,
        )
        for doc_id, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "ghost"),
        (None, "123", "ghost"),
        (None, "unlabelled", None),
    ]
    return train_language_model(
        make_corpus_df(
            spark, random_labelled_docs(0, 400, [5, 300]) + invalid_rows, SCHEMA
        ),
        200,
        steps=4000,
    )


def predict(spark, model, rows):
    predictions = sorted(
        identify_languages(make_corpus_df(spark, rows, SCHEMA), model).collect()
    )
    correct = np.array(
        [
            row.lang_pred == lang
            for row, (_, _, lang) in zip(predictions, rows, strict=True)
        ]
    )
    return (
        correct,
        np.array([row.score for row in predictions]),
        np.array([row.rejected for row in predictions]),
    )


def test_held_out_texts_are_classified_correctly(spark, model):
    correct, _, rejected = predict(
        spark, model, random_labelled_docs(1, 300, [10, 50, 5000])
    )
    assert model.languages == ["isle", "north", "south"]
    assert correct.mean() >= 0.99 and rejected.mean() <= 0.03


def test_single_word_scores_are_calibrated_and_low_confidence_is_rejected(spark, model):
    correct, scores, rejected = predict(
        spark, model, random_labelled_docs(2, 1500, [1])
    )
    assert correct.mean() < 0.95 and scores.mean() == pytest.approx(
        correct.mean(), abs=0.05
    )
    assert correct[~rejected].mean() > correct.mean() + 0.02 > correct[rejected].mean()


def test_training_reads_past_prefix_of_lines_without_spaces(spark):
    # Each document is one long line that starts with the same 40 characters in every language.
    unspaced_rows = [
        (doc_id, "chapter-" * 5 + text.replace(" ", ""), lang)
        for doc_id, text, lang in random_labelled_docs(3, 240, [60, 2000])
    ]
    trained_model = train_language_model(
        make_corpus_df(spark, unspaced_rows[:150], SCHEMA), steps=2000
    )
    correct, _, _ = predict(spark, trained_model, unspaced_rows[150:])
    assert correct.all()


def test_edge_case_texts_and_ids(spark, model):
    mostly_isle = "kalo suta " * 100 + "qawex ybché " * 5000
    texts = [None, "", "12 + 3 😀", "漢字漢字 текст", mostly_isle]
    rows = identify_languages(
        make_corpus_df(spark, [*enumerate(texts), (None, ""), (1, "")]), model
    ).collect()
    by_id = {row.doc_id: row for row in rows}
    assert (
        len(rows) == 7
        and [by_id[doc_id][1:] for doc_id in (0, 1, 2, None)]
        == [("und", 0.0, True)] * 4
    )
    assert by_id[3].lang_pred in SYLLABLES and by_id[3].rejected
    assert by_id[4].lang_pred == "isle"


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [([], ("und", 0.0, True)), ([(1, "ka", "only")], ("only", 1.0, False))],
)
def test_empty_and_single_row_training_sets(spark, rows, verdict):
    model = train_language_model(make_corpus_df(spark, rows, SCHEMA), steps=10)
    assert to_multiset(
        identify_languages(make_corpus_df(spark, [(1, "text")]), model)
    ) == to_multiset([(1, *verdict)])
    assert identify_languages(make_corpus_df(spark, []), model).collect() == []

"""Language identification with a linear softmax classifier over averaged embeddings of hashed subwords.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (EACL 2017). It is trained with
stochastic gradient descent on a bounded sample, and its size is independent of the corpus size. Part of the sample is
held out to calibrate the probabilities and to choose the confidence threshold below which a prediction is rejected.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.functions.evaluation import evaluate_once
from tallywharf.llm.batches import (
    rebatch_by_size,
    sizes_to_offsets,
    concat_ranges,
    reduce_rows,
)
from tallywharf.llm.corpus import WORD_PATTERN
from tallywharf.llm.words import Words, split_words
from tallywharf.operators.skew import materialized_lookup_join

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_BUCKET_BITS = 17
_EMBEDDING_DIM = 16
_MAX_SUBWORD_LENGTH = 4

# The subword hash buckets of a span of words, and its language label index.
_Example = tuple[np.ndarray, int]


class LanguageModel(NamedTuple):
    """A trained language classifier.

    Averaging and the output layer are both linear, so ``votes`` stores per-subword logits: each embedding premultiplied
    by that layer. The mean logits of ``n`` subwords are scaled by ``sharpness * min(n, saturation) ** growth`` before
    the softmax, because longer texts provide more evidence. Predictions scoring below ``least_score`` are rejected.
    """

    languages: list[str]
    votes: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    saturation: int = 1
    least_score: float = 0.0

    def probabilities(
        self, mean_logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Return calibrated language probabilities from each text's mean logits and subword count."""
        return _softmax(
            mean_logits
            * (
                self.sharpness
                * np.minimum(subword_counts, self.saturation) ** self.growth
            )[:, None]
        )


def train_language_model(
    docs: DataFrame,
    sample_docs: int = 4000,
    sample_words: int = 96,
    steps: int = 12_000,
    precision: float = 0.98,
    max_word_chars: int = 32,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` of ``docs``, skipping rows with no language or no letters.

    The sample contains at most ``sample_docs`` distinct texts, balanced across languages, with at most ``sample_words``
    evenly spaced words from each. Words longer than ``max_word_chars`` characters, such as lines in a language written
    without spaces, are first split into chunks of that length, each of which counts as a word.

    Each of the ``steps`` trains on a random span of one text's words. A fifth of the sample is held out, and the
    rejection threshold is chosen so that accepted predictions on its spans reach the given ``precision``. If the sample
    is empty, the model labels every text as undetermined.
    """
    sample = _sample_training_texts(docs, sample_docs, sample_words, max_word_chars)
    if not len(sample):
        return LanguageModel(
            [UNDETERMINED], np.zeros((1 << _BUCKET_BITS, 1), np.float32)
        )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    words = split_words(sample["text"].combine_chunks())
    rng = np.random.default_rng(0)
    rows_by_language = [
        np.flatnonzero(labels == label) for label in range(len(languages))
    ]
    train_rows = [np.delete(rows, np.s_[4::5]) for rows in rows_by_language]
    holdout_rows = [rows[4::5] if len(rows) >= 5 else rows for rows in rows_by_language]
    subword_logits = _fit_sgd(
        _generate_examples(words, train_rows, rng), len(languages), steps, rng
    )
    holdout_examples = list(
        itertools.islice(
            _generate_examples(words, holdout_rows, rng), max(steps // 4, 1)
        )
    )
    return _calibrate(
        LanguageModel(languages.tolist(), subword_logits), holdout_examples, precision
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row's full ``text``, without a shuffle.

    Returns ``doc_id``, the most likely language ``lang_pred``, its probability ``score`` and a ``rejected`` flag. Null
    texts and texts without letters are labelled ``und``, scored 0 and rejected. Ties are broken by language name. The
    prediction depends only on the text, so null ids and duplicate rows pass through and other columns are ignored.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", 2 << 20):
            probs = model.probabilities(
                *_compute_mean_logits(split_words(batch["text"]), model.votes)
            )
            has_letter = (
                pc.match_substring_regex(batch["text"], _LETTER_PATTERN)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            predictions = np.where(
                has_letter,
                np.array(model.languages, object)[probs.argmax(axis=1)],
                UNDETERMINED,
            )
            is_determined = predictions != UNDETERMINED
            scores = np.where(is_determined, probs.max(axis=1), 0.0)
            rejected = ~is_determined | (scores < model.least_score)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": predictions,
                    "score": scores,
                    "rejected": rejected,
                }
            )

    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(
        predict_batches,
        f"doc_id {texts.dtypes[0][1]}, lang_pred string, score double, rejected boolean",
    )


def _sample_training_texts(
    docs: DataFrame, sample_docs: int, sample_words: int, max_word_chars: int
) -> pa.Table:
    labelled = docs.select("lang", "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
    )
    text_counts = labelled.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    # Estimate each text's rank in a random ordering within its language, so the lowest ranks form a balanced sample.
    approx_rank = (F.xxhash64("text") / 2.0**64 + 0.5) * F.col("texts")
    candidates = (
        materialized_lookup_join(labelled, text_counts, ["lang"])
        .withColumn("turn", approx_rank)
        .filter(F.col("turn") <= sample_docs)
    )
    indices_sql = (
        f"sequence(0, size(words) - 1, int(ceil(size(words) / {sample_words})))"
    )
    excerpt_sql = f"concat_ws(' ', transform({indices_sql}, i -> words[i])) AS text"
    word_chunks = F.regexp_extract_all(
        "text", F.lit(f"{WORD_PATTERN.removesuffix('+')}{{1,{max_word_chars}}}"), 0
    )
    excerpts = candidates.select(
        "turn", "lang", evaluate_once(words=word_chunks)
    ).selectExpr("turn", "lang", excerpt_sql)
    return excerpts.distinct().orderBy("turn", "lang").limit(sample_docs).toArrow()


def _hash_subwords(
    words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-gram hash buckets of the words at ``word_indices``, and each word's row offset.

    Each word is padded with a space on both sides. It gets one row per byte and one for the trailing space, containing
    the n-grams of every length that end at that position. N-grams are truncated at the leading space.
    """
    sizes = words.ends[word_indices] - words.starts[word_indices] + 1
    offsets = sizes_to_offsets(sizes)
    last_bytes = words.data[concat_ranges(words.starts[word_indices], sizes)].astype(
        np.uint32
    )
    last_bytes[offsets[1:] - 1] = ord(" ")
    ngrams = [last_bytes]
    for _ in range(_MAX_SUBWORD_LENGTH - 1):
        prefixes = np.roll(ngrams[-1], 1)
        prefixes[offsets[:-1]] = ord(" ")
        ngrams.append(prefixes << 8 | last_bytes)
    return (np.stack(ngrams, axis=1) * np.uint32(0x9E3779B1)) >> (
        32 - _BUCKET_BITS
    ), offsets


def _compute_mean_logits(
    words: Words, subword_logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean logits and subword count. Subwords are extracted only once per distinct word."""
    encoded = pa.array(words.hashes()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[word_ids] = np.arange(len(word_ids))
    buckets, offsets = _hash_subwords(words, unique_indices)
    buckets, offsets = buckets.ravel().astype(np.intp), offsets * _MAX_SUBWORD_LENGTH
    word_logits = (
        reduce_rows(column.astype(np.float64).take(buckets), offsets)
        for column in subword_logits.T
    )
    logit_sums = np.stack(
        [reduce_rows(column.take(word_ids), words.offsets) for column in word_logits],
        axis=1,
    )
    subword_counts = reduce_rows(np.diff(offsets).take(word_ids), words.offsets)
    return logit_sums / np.maximum(subword_counts, 1)[:, None], subword_counts


def _generate_examples(
    words: Words, rows_by_language: list[np.ndarray], rng: np.random.Generator
) -> Iterator[_Example]:
    """Yield examples from random word spans indefinitely, round-robin by language and favouring short spans."""
    for label, rows in itertools.cycle(enumerate(rows_by_language)):
        row_fraction, length_exponent, start_fraction = rng.random(3)
        row = rows[int(row_fraction * len(rows))]
        n_words = words.offsets[row + 1] - words.offsets[row]
        span_length = int((n_words + 1) ** length_exponent)
        start = words.offsets[row] + int(start_fraction * (n_words - span_length + 1))
        yield _hash_subwords(words, np.arange(start, start + span_length))[
            0
        ].ravel(), label


def _fit_sgd(
    examples: Iterator[_Example], n_languages: int, steps: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit the embeddings and output layer one example at a time, and return their product.

    Embeddings are initialized to zero, so subwords unseen in training contribute zero logits.
    """
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM))
    output_weights = rng.normal(size=(_EMBEDDING_DIM, n_languages))
    for learning_rate, (buckets, label) in zip(
        np.linspace(0.5, 0, steps, endpoint=False), examples, strict=False
    ):
        buckets, counts = np.unique(buckets, return_counts=True)
        frequencies = counts / counts.sum()
        bucket_embeddings = embeddings[buckets]
        mean_embedding = frequencies @ bucket_embeddings
        logit_grad = _softmax(mean_embedding @ output_weights)
        logit_grad[label] -= 1
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies, learning_rate * (output_weights @ logit_grad)
        )
        output_weights -= learning_rate * np.outer(mean_embedding, logit_grad)
    return (embeddings @ output_weights).astype(np.float32)


def _calibrate(
    model: LanguageModel, examples: list[_Example], precision: float
) -> LanguageModel:
    """Choose the scaling that minimizes log loss on ``examples``, then the lowest threshold meeting ``precision``."""
    mean_logits = np.array(
        [model.votes[buckets].mean(axis=0) for buckets, _ in examples]
    )
    subword_counts, labels = np.array(
        [(len(buckets), label) for buckets, label in examples]
    ).T

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(mean_logits, subword_counts)[
                np.arange(len(labels)), labels
            ]
            + 1e-12
        ).mean()

    param_grid = itertools.product(
        np.geomspace(1 / 8, 4, 16), (0, 0.125, 0.25, 0.375, 0.5)
    )
    median_count = np.median(subword_counts)
    max_count = int(subword_counts.max())
    candidates = (
        model._replace(
            sharpness=scale / median_count**exponent,
            growth=exponent,
            saturation=max_count,
        )
        for scale, exponent in param_grid
    )
    model = min(candidates, key=log_loss)

    probs = model.probabilities(mean_logits, subword_counts)
    score_order = np.argsort(-probs.max(axis=1), kind="stable")
    precision_at_k = np.cumsum(
        (probs.argmax(axis=1) == labels)[score_order]
    ) / np.arange(1, len(labels) + 1)
    threshold = probs.max(axis=1)[score_order][precision_at_k >= precision].min(
        initial=1.0
    )
    # Require a probability of at least 2/3, even if every calibration example was classified correctly.
    return model._replace(least_score=max(float(threshold), 2 / 3))


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)

"""Score texts with a class-based bigram model (Brown et al., "Class-based n-gram models of natural language", 1992).

A token's probability is P(class | previous class) * P(token | class), with add-one smoothing on both factors. Frequent
words are assigned to classes by exchange clustering. Unknown words, and words too rare to cluster by context, are
assigned a suffix class based on their last character. The end-of-text token has its own class and also serves as the
context of the first word.

Every word in the training texts is counted. The vocabulary, with each word's count and symbol, remains a DataFrame
keyed by 64-bit word hashes. Only its fixed-size head is shipped to the tasks; other words are looked up with a join.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.llm.batches import (
    rebatch_by_size,
    compress,
    decompress,
    list_array,
    sizes_to_offsets,
    reduce_rows,
)
from tallywharf.llm.neighbours import count_neighbours
from tallywharf.llm.word_classes import run_exchange_clustering
from tallywharf.llm.words import Words, split_words
from tallywharf.operators.ordering import number_rows
from tallywharf.scratch import Materializer, materialize, scratch_workspace
from tallywharf.session import override_settings

# Rare words are grouped into suffix classes by last character. Unlisted characters fall into the first class.
_SUFFIX_CLASSES = (b"", b".!?", b",;:", b"0123456789")
# Symbol order: suffix classes, then end-of-text, then clustered words by descending frequency.
_END_SYMBOL = len(_SUFFIX_CLASSES)
_FIRST_WORD_SYMBOL = _END_SYMBOL + 1

# Each row packs a block of texts or a shard of bigrams, so limit how many are buffered at once.
_LARGE_ROW_CONF = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


class TopWords(NamedTuple):
    """The most frequent words, in descending order of frequency, with their counts and symbols."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray


class ClassModel(NamedTuple):
    """A trained class-based bigram model.

    ``vocabulary`` contains every training ``word`` with its ``count`` and its ``symbol``, an index into ``classes``.
    ``steps[i, j]`` is log10 of the ratio of the transition probability from class i to class j to the smoothed size of
    class j. A token's log10 probability is its ``steps`` entry plus log10(count + 1).
    """

    vocabulary: DataFrame
    head: TopWords
    classes: np.ndarray
    steps: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int


def train_class_model(
    docs: DataFrame,
    n_classes: int = 48,
    exchange_steps: int | None = None,
    least_count: int = 10,
    head_words: int = 1 << 17,
    tolerance: float = 1e-3,
) -> ClassModel:
    """Train on every ``text`` in ``docs``, tokenized as ASCII-lowercased words plus an end-of-text token.

    All words with at least ``least_count`` occurrences are clustered into ``n_classes``. Every assignment is
    re-evaluated until a sweep improves the natural log-likelihood per token by at most ``tolerance`` (by default, 0.1%
    of the perplexity). ``exchange_steps``, if set, stops clustering early. ``head_words`` only trades task memory for a
    smaller join. Null text is treated as empty, and duplicate rows are all counted.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    with scratch_workspace(spark, "class-model") as store, override_settings(
        spark, _LARGE_ROW_CONF
    ):
        word_counts = texts.mapInArrow(_count_words, "word bigint, count bigint")
        word_counts = store(
            word_counts.groupBy("word").agg(F.sum("count").alias("count")), "counts"
        )
        vocabulary = materialize(
            _assign_symbols(word_counts, least_count), "vocabulary"
        )
        top_words = _collect_top_words(vocabulary, head_words)
        frequent_df = vocabulary.filter(F.col("symbol") >= _FIRST_WORD_SYMBOL)
        n_frequent, n_occurrences = frequent_df.agg(
            F.count("*"), F.zeroifnull(F.sum("count"))
        ).first()
        encoded_df = _encode_texts(texts, top_words, frequent_df, store)
        neighbours = count_neighbours(
            encoded_df, functools.partial(_iter_bigrams, top_words), n_occurrences
        )
        neighbours = neighbours._replace(rows=store(neighbours.rows, "neighbours"))
        initial_classes = np.concatenate(
            [
                n_classes + np.arange(_FIRST_WORD_SYMBOL),
                np.arange(n_frequent) % n_classes,
            ]
        )
        initial_classes = initial_classes.astype(
            np.min_scalar_type(n_classes + _END_SYMBOL)
        )
        classes, bigram_counts = run_exchange_clustering(
            neighbours, initial_classes, n_classes, tolerance, exchange_steps
        )

    vocab_sizes = np.bincount(classes[_END_SYMBOL:], minlength=len(bigram_counts))
    for suffix_id, n_words in (
        vocabulary.filter(F.col("symbol") < _END_SYMBOL)
        .groupBy("symbol")
        .count()
        .collect()
    ):
        vocab_sizes[classes[suffix_id]] = n_words
    token_counts = bigram_counts.sum(axis=0)
    n_texts = int(token_counts[classes[_END_SYMBOL]])
    n_distinct = int(vocab_sizes.sum()) if n_texts else 0

    # Reserve one unknown word per suffix class. Empty classes are excluded when normalizing the transitions.
    vocab_sizes[classes[:_END_SYMBOL]] += 1
    transitions = (bigram_counts + 1) / (bigram_counts + (vocab_sizes > 0)).sum(
        axis=1, keepdims=True
    )
    transition_scores = np.log10(
        transitions / np.maximum(token_counts + vocab_sizes, 1)
    )
    return ClassModel(
        vocabulary,
        top_words,
        classes,
        transition_scores,
        n_texts,
        int(token_counts.sum()),
        n_distinct,
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the whole ``text`` under the model. ``unigram_score`` is the equivalent under
    an add-one unigram model of the same training texts. ``n_known`` counts the tokens seen in training.

    Null or empty text is scored as a single end-of-text token. Rows are scored independently, so null ids and duplicate
    rows pass through. A model trained on empty input has no known tokens but still returns finite scores. Other columns
    are ignored.
    """
    top_words = model.head
    classes = model.classes
    transition_scores = model.steps
    n_texts = model.n_texts
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _read_token_blocks(top_words, batches):
            previous, current = tokens.bigrams()
            n_tokens = np.diff(tokens.offsets) + 1
            log_counts = reduce_rows(
                np.log10(tokens.counts + 1)[tokens.codes], tokens.offsets
            ) + math.log10(n_texts + 1)
            yield pa.record_batch(
                {
                    "doc_id": tokens.block["doc_id"].values,
                    "n_tokens": n_tokens,
                    "n_known": reduce_rows(
                        (tokens.counts > 0)[tokens.codes], tokens.offsets
                    )
                    + (n_texts > 0),
                    "unigram_score": log_counts - n_tokens * log_total,
                    "score": log_counts
                    + reduce_rows(
                        transition_scores[classes[previous], classes[current]],
                        sizes_to_offsets(n_tokens),
                    ),
                }
            )

    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    schema = f"doc_id {texts.dtypes[0][1]}, n_tokens bigint, n_known bigint, unigram_score double, score double"
    with scratch_workspace(spark, "class-scores") as store, override_settings(
        spark, _LARGE_ROW_CONF
    ):
        scores = materialize(
            _encode_texts(texts, top_words, model.vocabulary, store).mapInArrow(
                score_partition, schema
            ),
            "scores",
        )
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _encode_texts(
    texts: DataFrame, top_words: TopWords, vocabulary: DataFrame, store: Materializer
) -> DataFrame:
    """Dictionary-encode ``texts`` into one row per ``_TokenBlock``. Columns other than ``text`` pass through as lists.

    A word's code is its index in ``top_words`` concatenated with ``tail``, the block's remaining distinct words. Only
    the tail words are joined to ``vocabulary``, and the matches are joined back to their block as ``found``.
    """
    passthrough_cols = {name: dtype for name, dtype in texts.dtypes if name != "text"}

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, "text", 2 << 20):
            words = split_words(block["text"])
            n_top_words = len(top_words.words)
            encoded_words = pa.array(
                np.concatenate([top_words.words, _hash_words(words)])
            ).dictionary_encode()
            codes = encoded_words.indices[n_top_words:].to_numpy()
            tail = encoded_words.dictionary[n_top_words:].to_numpy()
            list_cols = {"offsets": words.offsets, "tail": tail} | {
                name: block[name] for name in passthrough_cols
            }
            yield pa.record_batch(
                {
                    "codes": [compress(codes)],
                    "endings": [
                        (tail % len(_SUFFIX_CLASSES)).astype(np.uint8).tobytes()
                    ],
                }
                | {
                    name: list_array(values, [0, len(values)])
                    for name, values in list_cols.items()
                }
            )

    list_fields = (
        f"{name} array<{dtype}>"
        for name, dtype in (
            {"offsets": "bigint", "tail": "bigint"} | passthrough_cols
        ).items()
    )
    encoded_df = texts.mapInArrow(
        encode_partition, f"codes binary, endings binary, {', '.join(list_fields)}"
    )
    encoded_df = store(
        encoded_df.withColumn("block", F.monotonically_increasing_id()), "blocks"
    )
    matches = encoded_df.selectExpr("block", "posexplode(tail) AS (place, word)").join(
        vocabulary, "word"
    )
    matches = (
        matches.repartition("block")
        .groupBy("block")
        .agg(F.expr("collect_list((place, symbol, count)) AS found"))
    )
    return encoded_df.drop("tail").join(store(matches, "found"), "block", "left")


class _TokenBlock:
    """A ``block`` after vocabulary lookup: its word ``codes``, plus ``symbols`` and ``counts`` indexed by code."""

    def __init__(self, block: dict[str, pa.Scalar], top_words: TopWords) -> None:
        self.block = block
        self.offsets = block["offsets"].values.to_numpy()
        self.codes = decompress(block["codes"].as_buffer(), self.offsets[-1])
        suffix_ids = np.frombuffer(block["endings"].as_py(), np.uint8)
        self.symbols = np.append(top_words.symbols, suffix_ids)
        self.counts = np.append(top_words.counts, np.zeros_like(suffix_ids))
        if block["found"].is_valid:
            positions, symbols, counts = (
                field.to_numpy() for field in block["found"].values.flatten()
            )
            (
                self.symbols[len(top_words.words) + positions],
                self.counts[len(top_words.words) + positions],
            ) = (symbols, counts)

    def bigrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and current symbol for each token, including end-of-text tokens."""
        symbols = np.insert(self.symbols[self.codes], self.offsets[1:], _END_SYMBOL)
        return np.roll(symbols, 1), symbols


def _read_token_blocks(
    top_words: TopWords, batches: Iterable[pa.RecordBatch]
) -> Iterator[_TokenBlock]:
    for batch in batches:
        for row in range(len(batch)):
            yield _TokenBlock(
                {name: batch[name][row] for name in batch.column_names}, top_words
            )


def _iter_bigrams(
    top_words: TopWords, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (tokens.bigrams() for tokens in _read_token_blocks(top_words, batches))


def _hash_words(words: Words) -> np.ndarray:
    """Hash each word, storing its suffix class in the two lowest bits."""
    suffix_by_byte = np.zeros(256, np.int64)
    for suffix_id, characters in enumerate(_SUFFIX_CLASSES):
        suffix_by_byte[list(characters)] = suffix_id
    return (
        words.hashes().view(np.int64) * len(_SUFFIX_CLASSES)
        + suffix_by_byte[words.data[words.ends - 1]]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = (
        _hash_words(split_words(block["text"]))
        for block in rebatch_by_size(batches, "text")
    )
    for key_arrays in itertools.batched(keys, 32):
        yield pa.record_batch(
            list(np.unique(np.concatenate(key_arrays), return_counts=True)),
            ["word", "count"],
        )


def _assign_symbols(word_counts: DataFrame, least_count: int) -> DataFrame:
    """Assign frequent words a unique ``symbol`` by count, breaking ties by hash. Rare words use their suffix class."""
    frequent_df = number_rows(
        word_counts.filter(F.col("count") >= least_count),
        [F.desc("count"), "word"],
        "rank",
    )
    frequent_df = frequent_df.selectExpr(
        "word", "count", f"int(rank + {_FIRST_WORD_SYMBOL - 1}) AS symbol"
    )
    rare_df = word_counts.filter(F.col("count") < least_count)
    return frequent_df.union(
        rare_df.selectExpr("word", "count", f"int(pmod(word, {len(_SUFFIX_CLASSES)}))")
    )


def _collect_top_words(vocabulary: DataFrame, size: int) -> TopWords:
    # Each task returns its own top words, so first use a log2 count histogram to filter out those that cannot qualify.
    histogram = sorted(
        vocabulary.groupBy(F.floor(F.log2("count"))).count().collect(), reverse=True
    )
    running_totals = itertools.accumulate(n_words for _, n_words in histogram)
    min_bucket = next(
        (
            bucket
            for (bucket, _), total in zip(histogram, running_totals, strict=True)
            if total >= size
        ),
        0,
    )
    top_words = (
        vocabulary.filter(F.floor(F.log2("count")) >= min_bucket)
        .orderBy(F.desc("count"), "word")
        .limit(size)
        .toArrow()
    )
    return TopWords(
        *(top_words[name].to_numpy() for name in ("word", "count", "symbol"))
    )

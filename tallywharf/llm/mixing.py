"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in a seeded order and repeated up to the source's target. This stream is split
into blocks of equal word count, which gives each source an exact block quota. The output shards are the leaves of a
binary tree. Each node assigns a multivariate hypergeometric sample of its quotas to its left child and the remainder to
its right child, so shards have the same source distribution as under a global shuffle of the blocks. Each leaf then
takes its slice of a permutation of each source's blocks and shuffles its documents locally.

Each node's random generator is seeded by its position in the tree, so tasks can compute their shards independently.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywharf.llm.batches import concat_ranges
from tallywharf.llm.corpus import document_key, extract_words
from tallywharf.operators.ordering import repeat_rows
from tallywharf.operators.skew import lookup_join, materialized_lookup_join
from tallywharf.scratch import materialize

# Every task holds the quotas of all sources in memory.
MAX_SOURCES = 1_000_000
# NumPy's sampler requires fewer than a billion items. The block size is increased if the count would exceed this.
_MAX_BLOCKS = 900_000_000
_RANGE_BUCKET_BITS = 12
# Identifies a sampling unit: one copy of a possibly duplicated row.
_SAMPLING_KEY_COLUMNS = ["key", "copy"]

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


class MixResult(NamedTuple):
    """The mixed corpus and its sampling report.

    ``documents`` has the input columns plus ``shard``, with one row for each time a document is sampled. Each shard's
    rows are contiguous and shuffled. ``report`` has one row per input row: ``doc_id``, its ``size`` in words, its
    source's ``source_size`` and ``target``, and ``taken``, the number of words sampled from it including repeats.
    """

    documents: DataFrame
    report: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    most_epochs: int = 2,
    block_words: int = 2048,
    shard_blocks: int = 128,
    seed: int = 0,
) -> MixResult:
    """Sample ``volume`` times the corpus word count, allocated across ``source`` values according to ``weights``.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a function that takes the sources, sorted
    by code point with null last, and returns their weights. Each document is sampled at most ``most_epochs`` times; any
    shortfall in a source is redistributed to the others. Documents are never split, so each source ends up within one
    document of its target. The result is deterministic for the same rows and ``seed``, regardless of partitioning.

    Null is treated as a regular source. Null and empty texts have no words and are never sampled. Ids may be null or
    duplicated, and each copy of a duplicate row is sampled separately. An existing ``shard`` column is overwritten.
    """
    spark = docs.sparkSession
    word_count = F.size(extract_words("text")).cast("bigint")
    doc_sizes = docs.select(
        _row_key().alias("key"), "source", word_count.alias("words")
    )
    row_counts = (
        doc_sizes.groupBy("key", "source", "words")
        .count()
        .withColumn("repeated", F.col("count") > 1)
    )
    sampling_units = materialize(
        repeat_rows(row_counts, "count", number="copy"), "document-sizes"
    )

    totals = sampling_units.groupBy("source").agg(F.sum("words").alias("source_size"))
    totals = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"cannot mix more than {MAX_SOURCES} sources; merge the small ones first"
        )
    names = totals["source"].to_pylist()
    sizes = totals["source_size"].to_pylist()
    weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = np.array(
        allocate_by_weight(
            volume * sum(sizes), weights, [most_epochs * size for size in sizes]
        ),
        np.float64,
    )
    sources = totals.append_column("target", [targets]).append_column(
        "source_number", [np.arange(len(names))]
    )
    sources = spark.createDataFrame(sources)

    block_words = max(block_words, math.ceil(targets.sum() / _MAX_BLOCKS))
    shard_assignments = _assign_blocks_to_shards(
        spark, np.ceil(targets / block_words).astype(np.int64), shard_blocks, seed
    )
    doc_blocks = _assign_stream_offsets(sampling_units, sources, seed).withColumn(
        "block", F.expr(f"begin div {block_words}")
    )
    samples = doc_blocks.join(shard_assignments, ["source_number", "block"]).select(
        *_SAMPLING_KEY_COLUMNS, "repeated", "epoch", "shard"
    )
    samples = materialize(samples, "draws")

    sample_counts = samples.groupBy(*_SAMPLING_KEY_COLUMNS).agg(
        F.count("*").alias("times")
    )
    report = lookup_join(
        sampling_units.join(sample_counts, _SAMPLING_KEY_COLUMNS, "left"),
        sources,
        ["source"],
    ).selectExpr(
        "key.doc_id",
        "words AS size",
        "source_size",
        "target",
        "words * zeroifnull(times) AS taken",
    )
    return MixResult(_join_sampled_documents(docs, samples, seed), report)


def allocate_by_weight(
    total: float, weights: Sequence[float], limits: Sequence[float]
) -> list[float]:
    """Allocate ``total`` by ``weights``, capping each share at its limit and redistributing the excess by weight."""
    if len(weights) != len(limits) or min(weights, default=0) < 0:
        raise ValueError("every source needs one weight, which must not be negative")
    weights = [Fraction(weight) for weight in weights]
    shares = [0.0] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(weights)
    nonzero_indices = (index for index, weight in enumerate(weights) if weight)
    for index in sorted(
        nonzero_indices, key=lambda index: limits[index] / weights[index]
    ):
        share = min(
            Fraction(limits[index]), remaining * weights[index] / remaining_weight
        )
        shares[index], remaining, remaining_weight = (
            float(share),
            remaining - share,
            remaining_weight - weights[index],
        )
    return shares


def split_quotas(
    quotas: np.ndarray, shard_blocks: int, seed: int, wanted: range
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the index, per-source block counts and per-source offsets of each shard in ``wanted``.

    A source's offset is the number of its blocks assigned to earlier shards.
    """

    def split_node(
        start: int, end: int, counts: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        if start >= min(end, wanted.stop) or end <= wanted.start:
            return
        if end - start == 1:
            yield start, counts, offsets
            return
        middle = (start + end) // 2
        rng = np.random.default_rng([seed, start, end])
        left_counts = rng.multivariate_hypergeometric(
            counts, (middle - start) * shard_blocks
        )
        yield from split_node(start, middle, left_counts, offsets)
        yield from split_node(middle, end, counts - left_counts, offsets + left_counts)

    return split_node(
        0, math.ceil(quotas.sum() / shard_blocks), quotas, np.zeros_like(quotas)
    )


def _row_key() -> Column:
    """Build a key from all columns, so that only identical rows share it."""
    metadata = F.struct("*").dropFields("text")
    # Some types can't be hashed directly. JSON distinguishes null from "null"; the string cast keeps microseconds.
    return document_key().withField(
        "rest", F.xxhash64(F.to_json(metadata), metadata.cast("string"))
    )


def _join_sampled_documents(
    docs: DataFrame, samples: DataFrame, seed: int
) -> DataFrame:
    """Return the input row and ``shard`` of each sample. Identical rows are deduplicated first to avoid fan-out."""
    keyed_docs = docs.select(_row_key().alias("key"), F.struct("*").alias("row"))
    duplicate_samples = samples.filter("repeated")
    deduplicated = materialized_lookup_join(
        keyed_docs, duplicate_samples.select("key").distinct(), ["key"]
    ).dropDuplicates(["key"])
    sampled_docs = keyed_docs.join(samples.filter("NOT repeated"), "key").unionByName(
        lookup_join(duplicate_samples, deduplicated, ["key"])
    )
    shuffled = sampled_docs.repartition("shard").sortWithinPartitions(
        "shard", F.xxhash64("epoch", *_SAMPLING_KEY_COLUMNS, F.lit(seed))
    )
    return shuffled.select(
        F.col("row").withField("shard", F.col("shard")).alias("row")
    ).select("row.*")


def _assign_stream_offsets(
    sampling_units: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with its ``begin`` offset in the source's stream.

    Documents are selected in order while they fit within the target. The first that doesn't fit may be long, so the
    remaining gap is filled with later documents of at most 1.25 times the gap's size.
    """
    hashed_units = sampling_units.filter("words > 0").withColumn(
        "draw", F.xxhash64(F.lit(seed), *_SAMPLING_KEY_COLUMNS)
    )
    candidates = (
        lookup_join(_with_start_offsets(hashed_units), sources, ["source"])
        .selectExpr("*", "explode(sequence(0, floor(target / source_size))) AS epoch")
        .withColumn("begin", F.expr("epoch * source_size + start"))
        .drop("start")
    )
    candidates = materialize(candidates, "streams")
    within_target = candidates.filter("begin + words <= target")
    overflow = candidates.filter("begin + words > target")
    gap_starts = overflow.groupBy("source").agg(F.min("begin").alias("filled"))
    gap_candidates = lookup_join(overflow, gap_starts, ["source"]).filter(
        "words <= 1.25 * (target - filled)"
    )
    gap_fillers = (
        _with_start_offsets(gap_candidates)
        .withColumn("begin", F.expr("filled + start"))
        .filter("begin + words / 2 < target")
    )
    return within_target.union(gap_fillers.select(*within_target.columns))


def _with_start_offsets(df: DataFrame) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``words`` per source, ordered by ``draw``.

    Sums are computed within range buckets and then across them, so a large source is never processed by a single task.
    """
    bucketed = df.withColumn("stretch", F.shiftright("draw", 64 - _RANGE_BUCKET_BITS))
    buckets = bucketed.groupBy("source", "stretch").agg(F.sum("words").alias("words"))
    bucket_offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("stretch")
    ) - F.col("words")
    local_offset = F.sum("words").over(
        Window.partitionBy("source", "stretch").orderBy("draw", *_SAMPLING_KEY_COLUMNS)
    ) - F.col("words")
    buckets = buckets.select("source", "stretch", bucket_offset.alias("before"))
    with_offsets = lookup_join(
        bucketed.withColumn("within", local_offset), buckets, ["source", "stretch"]
    )
    return with_offsets.select(*df.columns, F.expr("before + within AS start"))


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the ``shard`` assigned to each (``source_number``, ``block``) pair."""
    # A stride coprime to a source's block count visits each block exactly once.
    rng = np.random.default_rng(seed)
    periods = np.maximum(quotas, 1)
    shifts, strides = rng.integers(periods), rng.integers(periods)
    while (not_coprime := np.gcd(strides, periods) > 1).any():
        strides += not_coprime

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = batch["id"].to_numpy()
            assignments = []
            for shard, counts, offsets in split_quotas(
                quotas, shard_blocks, seed, range(shard_ids[0], shard_ids[-1] + 1)
            ):
                sources = np.repeat(np.arange(len(quotas)), counts)
                blocks = (
                    shifts[sources] + strides[sources] * concat_ranges(offsets, counts)
                ) % quotas[sources]
                assignments.append([np.full(len(blocks), shard), sources, blocks])
            yield pa.record_batch(
                list(np.hstack(assignments)), ["shard", "source_number", "block"]
            )

    shards = spark.range(math.ceil(quotas.sum() / shard_blocks))
    # Force a sort-merge join: Spark estimates the size from the shard count, not the block count, and would broadcast.
    return shards.mapInArrow(
        assign_blocks, "shard bigint, source_number bigint, block bigint"
    ).hint("merge")

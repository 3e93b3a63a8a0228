"""Exact corpus-wide counts of 32-bit keys that occur about once per word, where one row each would be too costly."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywharf.llm.batches import (
    binary_array,
    rebatch_by_size,
    sizes_to_offsets,
    run_starts,
)
from tallywharf.session import get_shuffle_parallelism

NUM_SHARDS = 256
_SCHEMA = "shard bigint, keys binary, counts binary"
_MAX_BUFFERED_KEYS = 1 << 22
# Small enough that the arrays built from one block of text fit in the CPU cache.
_BLOCK_BYTES = 1 << 18

Counts = tuple[np.ndarray, np.ndarray]


def count_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Count the keys that ``extract_keys`` returns for blocks of ``text``. Read the result with ``unpack_counts``.

    The result has one row per shard (key modulo ``NUM_SHARDS``). Tasks pre-aggregate before the shuffle, and each
    shard's partial counts are summed incrementally, so memory is bounded by the key range rather than the corpus size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_keys = []
        for block in rebatch_by_size(batches, "text", _BLOCK_BYTES):
            buffered_keys.append(extract_keys(block["text"]).astype(np.uint32))
            if sum(map(len, buffered_keys)) >= _MAX_BUFFERED_KEYS:
                yield _pack_counts(
                    *np.unique(np.concatenate(buffered_keys), return_counts=True)
                )
                buffered_keys = []
        if buffered_keys:
            yield _pack_counts(
                *np.unique(np.concatenate(buffered_keys), return_counts=True)
            )

    def sum_by_shard(df: DataFrame, *salt: Column) -> DataFrame:
        return (
            df.repartition("shard", *salt)
            .sortWithinPartitions("shard")
            .mapInArrow(_sum_shards, _SCHEMA)
        )

    partial_counts = texts.select("text").mapInArrow(count_partition, _SCHEMA)
    # If there are several tasks per shard, run a salted aggregation first to spread each shard across them.
    n_salts = get_shuffle_parallelism(texts.sparkSession) // NUM_SHARDS
    return sum_by_shard(
        sum_by_shard(partial_counts, F.pmod(F.xxhash64("keys"), F.lit(n_salts)))
        if n_salts > 1
        else partial_counts
    )


def count_keys_dense(
    texts: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Return key counts as a dense array of length ``size``. All keys must be less than ``size``."""
    dense_counts = np.zeros(size, np.int64)
    for keys, counts in unpack_counts(
        count_keys(texts, extract_keys).toArrow().to_batches()
    ):
        dense_counts[keys] = counts
    return dense_counts


def unpack_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[Counts]:
    """Yield each row's keys, in ascending order, and their counts."""
    for batch in batches:
        for keys, counts in zip(batch["keys"], batch["counts"], strict=True):
            yield np.frombuffer(keys.as_buffer(), np.uint32), np.frombuffer(
                counts.as_buffer(), np.int64
            )


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    shards = (keys % NUM_SHARDS).astype(np.uint16)
    order = np.argsort(shards, kind="stable")
    sizes = np.bincount(shards)
    offsets = sizes_to_offsets(sizes[sizes > 0])
    packed = {
        "keys": binary_array(keys[order], 4 * offsets),
        "counts": binary_array(counts[order], 8 * offsets),
    }
    return pa.record_batch({"shard": np.flatnonzero(sizes), **packed})


def _sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, partials in itertools.groupby(
        unpack_counts(batches), key=lambda partial: partial[0][0] % NUM_SHARDS
    ):
        totals: list[Counts] = []
        for chunk in itertools.batched(partials, 128):
            keys, counts = map(np.concatenate, zip(*totals, *chunk, strict=True))
            order = np.argsort(keys, kind="stable")
            starts = np.flatnonzero(run_starts(keys[order]))
            totals = [(keys[order[starts]], np.add.reduceat(counts[order], starts))]
        yield _pack_counts(*totals[0])

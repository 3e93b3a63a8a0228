"""Exact counts of each symbol's left and right neighbours, sharded by symbol with one packed row per shard.

Each 64-bit key encodes a symbol, a direction and a neighbour. The shard count scales with the corpus, so row size does
not. Tasks pre-aggregate before the shuffle, and each shard's partial counts are merged incrementally.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywharf.llm.batches import compress, decompress, sizes_to_offsets, run_starts
from tallywharf.llm.words import mix_bits

_SCHEMA = "shard bigint, size bigint, gaps binary, counts binary"
_MIN_SHARDS = 16
_TOKENS_PER_SHARD = 1 << 19
_MAX_BUFFERED_KEYS = 1 << 21

_Counts = tuple[np.ndarray, np.ndarray]
# Extracts bigrams from record batches as parallel arrays of (previous symbol, current symbol).
BigramExtractor = Callable[
    [Iterable[pa.RecordBatch]], Iterable[tuple[np.ndarray, np.ndarray]]
]


class NeighbourCounts(NamedTuple):
    """Sharded counts. All neighbours of a symbol are in the row with ``shard == hash_partition(symbol, shards)``."""

    rows: DataFrame
    shards: int

    def of_part(self, partition: int, n_partitions: int) -> DataFrame:
        """Return the rows containing the symbols of the given hash ``partition`` out of ``n_partitions``."""
        return self.rows.filter(
            f"shard % {min(n_partitions, self.shards)} = {partition % self.shards}"
        )


class Shard(NamedTuple):
    """An unpacked shard, as parallel arrays sorted by ``symbols``.

    ``counts`` is how often each symbol occurs next to its neighbour in ``others``. ``follows`` is 1 where the neighbour
    comes after the symbol.
    """

    symbols: np.ndarray
    others: np.ndarray
    follows: np.ndarray
    counts: np.ndarray


def hash_partition(symbols: np.ndarray, n_partitions: int) -> np.ndarray:
    """Hash-partition symbols. ``n_partitions`` must be a power of two; doubling it splits each partition in two."""
    return mix_bits(symbols.astype(np.uint64)).view(np.int64) & (n_partitions - 1)


def count_neighbours(
    df: DataFrame, extract_bigrams: BigramExtractor, n_tokens: int
) -> NeighbourCounts:
    """Count the bigrams in ``df``, estimated at ``n_tokens`` in total. Symbols must be non-negative 32-bit integers."""
    n_shards = max(_MIN_SHARDS, 1 << (n_tokens // _TOKENS_PER_SHARD).bit_length())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_buffer = []
        for bigrams in extract_bigrams(batches):
            left, right = (symbols.astype(np.int64) for symbols in bigrams)
            key_buffer += [right << 32 | left, left << 32 | 1 << 31 | right]
            if sum(map(len, key_buffer)) >= _MAX_BUFFERED_KEYS:
                yield _count_and_partition(key_buffer, n_shards)
                key_buffer = []
        if key_buffer:
            yield _count_and_partition(key_buffer, n_shards)

    partial_counts = (
        df.mapInArrow(count_partition, _SCHEMA)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return NeighbourCounts(partial_counts.mapInArrow(_sum_shards, _SCHEMA), n_shards)


def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    """Unpack rows of ``NeighbourCounts``, one at a time."""
    for _, (keys, counts) in _unpack(batches):
        yield Shard(keys >> 32, keys & ((1 << 31) - 1), keys >> 31 & 1, counts)


def _count_and_partition(key_buffer: list[np.ndarray], n_shards: int) -> pa.RecordBatch:
    keys, counts = np.unique(np.concatenate(key_buffer), return_counts=True)
    shard_ids = hash_partition(keys >> 32, n_shards).astype(
        np.min_scalar_type(n_shards - 1)
    )
    order = np.argsort(shard_ids, kind="stable")
    bounds = itertools.pairwise(sizes_to_offsets(np.bincount(shard_ids)))
    indices_by_shard = (
        (shard, order[start:end])
        for shard, (start, end) in enumerate(bounds)
        if start < end
    )
    return pa.RecordBatch.from_pylist(
        [
            _pack(shard, keys[indices], counts[indices])
            for shard, indices in indices_by_shard
        ]
    )


def _sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, rows in itertools.groupby(_unpack(batches), key=lambda row: row[0]):
        buffer: list[_Counts] = []
        n_pending_keys = 0
        for _, partial_counts in rows:
            buffer.append(partial_counts)
            n_pending_keys += len(partial_counts[0])
            if n_pending_keys >= max(_TOKENS_PER_SHARD, len(buffer[0][0])):
                buffer, n_pending_keys = [_merge(buffer)], 0
        yield pa.RecordBatch.from_pylist([_pack(shard, *_merge(buffer))])


def _merge(partial_counts: list[_Counts]) -> _Counts:
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(run_starts(keys[order]))
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _pack(shard: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    return {
        "shard": shard,
        "size": len(keys),
        "gaps": compress(np.diff(keys, prepend=0)),
        "counts": compress(counts),
    }


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, _Counts]]:
    for batch in batches:
        for shard, size, *compressed in zip(*batch.columns, strict=True):
            deltas, counts = (
                decompress(values.as_buffer(), size.as_py()) for values in compressed
            )
            yield shard.as_py(), (np.cumsum(deltas, out=deltas), counts)

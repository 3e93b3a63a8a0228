"""Cluster words into classes with the exchange algorithm, using a bigram table that stays on the executors.

Each word is reassigned to the class that most increases the likelihood of the class bigram model (Martin, Liermann and
Ney, "Algorithms for bigram and trigram word clustering", 1998). All neighbours of a word are co-located in one shard,
so each task evaluates moves for its own words. A subset of the words is moved in parallel (Uszkoreit and Brants,
"Distributed word clustering for large scale class-based language modeling", ACL 2008), and the step is accepted only if
the recomputed likelihood improves. Only the class assignments (one byte per symbol for up to 256 classes) and the class
bigram counts are collected to the driver.
"""

import functools
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywharf.llm.batches import run_starts
from tallywharf.llm.neighbours import (
    NeighbourCounts,
    Shard,
    hash_partition,
    read_shards,
)

# Small enough for a batch's gain matrix to fit in the CPU cache.
_SYMBOL_BATCH_SIZE = 1024
# A smaller gain per token may be rounding error, e.g. when two classes are tied.
_MIN_GAIN = 1e-13


def run_exchange_clustering(
    neighbours: NeighbourCounts,
    classes: np.ndarray,
    n_active_classes: int,
    tolerance: float = 1e-3,
    steps: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Optimize the assignments in ``classes`` and return them with the class bigram counts.

    Only symbols in the first ``n_active_classes`` classes move, and only between those classes. Each sweep evaluates
    all of them in disjoint hash partitions, one per step. If a partition's combined moves don't improve the likelihood,
    it is split in two and retried. The search converges when a sweep improves the natural log likelihood by at most
    ``tolerance`` per token. ``steps``, if given, caps the number of steps regardless of convergence.
    """
    bigrams = count_class_bigrams(neighbours.rows, classes)
    n_steps = 0
    while True:
        prev_likelihood = log_likelihood(bigrams)
        pending_partitions = [(1, 2), (0, 2)]
        while pending_partitions and n_steps != steps:
            partition, n_partitions = pending_partitions.pop()
            movable = (classes < n_active_classes) & (
                hash_partition(np.arange(len(classes)), n_partitions) == partition
            )
            if not movable.any():
                continue
            new_classes, new_bigrams = _run_exchange_step(
                neighbours.of_part(partition, n_partitions),
                classes,
                bigrams,
                movable,
                n_active_classes,
            )
            n_steps += 1
            if log_likelihood(new_bigrams) > log_likelihood(bigrams):
                classes, bigrams = new_classes, new_bigrams
            elif np.count_nonzero(new_classes != classes) > 1:
                pending_partitions += [
                    (partition + n_partitions, 2 * n_partitions),
                    (partition, 2 * n_partitions),
                ]
        if (
            n_steps == steps
            or log_likelihood(bigrams) - prev_likelihood <= tolerance * bigrams.sum()
        ):
            return classes, bigrams


def count_class_bigrams(shards_df: DataFrame, classes: np.ndarray) -> np.ndarray:
    """Return a matrix whose entry ``[i, j]`` counts how often class ``j`` follows class ``i``."""
    n_classes = int(classes.max()) + 1
    return _sum_bigram_counts(
        shards_df,
        lambda shard: _count_shard_bigrams(shard, classes, shard.follows, n_classes),
        n_classes,
    )


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log likelihood."""
    return float(_x_log_x(bigrams).sum() - 2 * _x_log_x(bigrams.sum(axis=1)).sum())


def compute_insertion_gains(
    bigrams: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    self_counts: float | np.ndarray,
) -> np.ndarray:
    """Compute the ``log_likelihood`` gain from adding an unassigned symbol to each class.

    ``left`` and ``right`` count its preceding and following neighbours by class, and ``self_counts`` is how often it
    follows itself. If these three inputs have one row per symbol, so does the result.
    """
    gains = np.zeros(left.shape)
    for cells, counts in itertools.chain(
        zip(bigrams.T, right.T, strict=True), zip(bigrams, left.T, strict=True)
    ):
        # Most symbols share the same few small counts, so evaluate each distinct count only once.
        distinct_counts, inverse = np.unique(counts, return_inverse=True)
        gains += _x_log_x_delta(cells, distinct_counts[:, None])[inverse]
    # The diagonal entry receives all three counts at once.
    diagonal = bigrams.diagonal()
    gains += _x_log_x_delta(diagonal + left, right + self_counts) - _x_log_x_delta(
        diagonal, right
    )
    return gains - 2 * _x_log_x_delta(
        bigrams.sum(axis=1) + left, right.sum(axis=-1, keepdims=True) + self_counts
    )


def compute_move_gains(
    bigrams: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    self_counts: np.ndarray,
    classes: np.ndarray,
) -> np.ndarray:
    """Compute the ``log_likelihood`` gain from moving each symbol (row) to each class, holding the others fixed."""
    totals = bigrams.sum(axis=1)
    occurrences = right.sum(axis=1, keepdims=True) + self_counts
    current_index = (np.arange(len(classes)), classes)
    row = bigrams[classes]
    column = bigrams.T[classes]
    current_left = left[current_index][:, None]
    current_right = right[current_index][:, None]
    # Removal changes only the current class's row and column, so correct each target for its total and two cells.
    gains = compute_insertion_gains(bigrams, left, right, self_counts)
    gains += 2 * (
        _x_log_x_delta(totals + left, occurrences) - _x_log_x_delta(totals, occurrences)
    )
    gains += _x_log_x_delta(column - left, current_right) - _x_log_x_delta(
        column, current_right
    )
    gains += _x_log_x_delta(row - right, current_left) - _x_log_x_delta(
        row, current_left
    )
    removal_gains = _x_log_x_delta(row, -right) + _x_log_x_delta(column, -left)
    removal_gains[current_index] = _x_log_x_delta(
        row[current_index], -(current_left + current_right + self_counts)[:, 0]
    )
    gains += removal_gains.sum(axis=1, keepdims=True) - 2 * _x_log_x_delta(
        totals[classes, None], -occurrences
    )
    gains[current_index] = 0
    return gains


def _run_exchange_step(
    shards_df: DataFrame,
    classes: np.ndarray,
    bigrams: np.ndarray,
    movable: np.ndarray,
    n_active_classes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Reassign the ``movable`` symbols, which must all be in ``shards_df``; return the new classes and bigram counts."""
    propose_moves = functools.partial(
        _find_best_moves, classes, bigrams, movable, n_active_classes
    )
    moves = shards_df.mapInArrow(propose_moves, "symbol int, class int").toArrow()
    if not len(moves):
        return classes, bigrams
    new_classes = classes.copy()
    n_classes = len(bigrams)
    new_classes[moves["symbol"].to_numpy()] = moves["class"].to_numpy()

    def compute_count_delta(shard: Shard) -> np.ndarray:
        affected_rows = np.flatnonzero(
            new_classes[shard.symbols] != classes[shard.symbols]
        )
        shard = Shard(*(field[affected_rows] for field in shard))
        # A bigram of two moved symbols appears twice, so count it only for its first symbol.
        mask = shard.follows | (new_classes[shard.others] == classes[shard.others])
        return _count_shard_bigrams(
            shard, new_classes, mask, n_classes
        ) - _count_shard_bigrams(shard, classes, mask, n_classes)

    return new_classes, bigrams + _sum_bigram_counts(
        shards_df, compute_count_delta, n_classes
    )


def _find_best_moves(
    classes: np.ndarray,
    bigrams: np.ndarray,
    movable: np.ndarray,
    n_active_classes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    n_classes = len(bigrams)
    min_gain = _MIN_GAIN * bigrams.sum()
    for shard in read_shards(batches):
        is_first = run_starts(shard.symbols)
        for start, end in itertools.pairwise(
            [*np.flatnonzero(is_first)[::_SYMBOL_BATCH_SIZE], len(is_first)]
        ):
            symbols, neighbours, follows, counts, batch_is_first = (
                field[start:end] for field in (*shard, is_first)
            )
            # For each symbol and direction, use one bin per neighbour class plus one for the symbol itself.
            bins = np.where(
                symbols == neighbours, np.int64(n_classes), classes[neighbours]
            )
            bins += ((np.cumsum(batch_is_first) - 1) * 2 + follows) * (n_classes + 1)
            symbols = symbols[batch_is_first]
            contexts = np.bincount(
                bins, counts, len(symbols) * 2 * (n_classes + 1)
            ).reshape(-1, 2, n_classes + 1)
            symbols, contexts = symbols[movable[symbols]], contexts[movable[symbols]]
            left = contexts[:, 0, :n_classes]
            right = contexts[:, 1, :n_classes]
            self_counts = contexts[:, 1, n_classes:]
            gains = compute_move_gains(
                bigrams, left, right, self_counts, classes[symbols]
            )[:, :n_active_classes]
            moves = np.array([symbols, gains.argmax(axis=1)], np.int32)[
                :, gains.max(axis=1) > min_gain
            ]
            yield pa.record_batch(list(moves), ["symbol", "class"])


def _count_shard_bigrams(
    shard: Shard, classes: np.ndarray, mask: np.ndarray, n_classes: int
) -> np.ndarray:
    """Count class bigrams for the neighbours selected by ``mask``, flattened in row-major order."""
    symbol_class = classes[shard.symbols].astype(np.int64)
    neighbour_class = classes[shard.others].astype(np.int64)
    cells = np.where(
        shard.follows,
        symbol_class * n_classes + neighbour_class,
        neighbour_class * n_classes + symbol_class,
    )
    return np.bincount(cells, shard.counts * mask, n_classes * n_classes)


def _sum_bigram_counts(
    shards_df: DataFrame, count_shard: Callable[[Shard], np.ndarray], n_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            map(count_shard, read_shards(batches)), np.zeros(n_classes * n_classes)
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "count": totals[totals != 0]}
        )

    cells = (
        shards_df.mapInArrow(count_partition, "cell bigint, count double")
        .groupBy("cell")
        .sum("count")
        .coalesce(1)
        .toArrow()
    )
    bigrams = np.zeros(n_classes * n_classes)
    bigrams[cells[0].to_numpy()] = cells[1].to_numpy()
    return bigrams.reshape(n_classes, n_classes)


def _x_log_x_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + delta) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))

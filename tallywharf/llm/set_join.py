"""Exact set-similarity self-join that finds short texts that are near duplicates of an earlier text.

Words are ordered globally, rarest first. Two similar sets must then share a word among the first few of each, so only
these prefixes are indexed (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection",
WWW 2008). Pairs that share a prefix word go through four filters, none of which can reject a true match:

* length: the smaller set has at least ``threshold`` times the words of the larger;
* position: enough words remain after the shared one to reach the required overlap;
* signature: each word flips one of 128 bits, so the Hamming distance is at most the size of the symmetric difference;
* count: large sets extend their prefix by k words, and must then share at least k + 1 prefix words.

One match is enough to mark a text as a duplicate. The first pass therefore stops after a few candidates and verifies
the best one, which handles large clusters of near duplicates in linear time. The second pass searches exhaustively for
the remaining texts. Those are near the threshold, where 128 bits are not selective enough, so it also compares
1,024-bit signatures.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.llm.batches import (
    binary_array,
    rebatch_by_size,
    columns,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    raw_bytes,
    offsets_to_row_indices,
    reduce_rows,
    run_positions,
    run_starts,
    window_pairs,
)
from tallywharf.llm.counting import count_keys_dense
from tallywharf.llm.jaccard import as_ratio, verify_pairs
from tallywharf.llm.tiles import split_into_tiles, map_tiles
from tallywharf.llm.words import mix_bits, split_words
from tallywharf.scratch import Materializer
from tallywharf.session import get_shuffle_parallelism

# Number of hash buckets for word counts. Collisions overestimate a word's frequency, which only affects performance.
_FREQUENCY_BUCKETS = 1 << 21
_OVERLAP_PER_PREFIX_EXTENSION = 48
_FIRST_PASS_CANDIDATES = 4
_LONG_SIGNATURE_WORDS = 16
_POSTINGS_PER_BIN = 1 << 17

# A posting holds a word's tile and bucket, and a text's ID, set size, suffix length from this word, and signature.
_POSTING_DTYPE = np.dtype(
    {
        "names": ["tile", "bucket", "id", "size", "rest", "low_bits", "high_bits"],
        "formats": ["<i8", "<i8", "<i8", "<i4", "<i4", "<i8", "<i8"],
    }
)
_POSTING_DDL = (
    "bucket bigint, id bigint, size int, rest int, low_bits bigint, high_bits bigint"
)
_CANDIDATE_DDL = "other bigint, distance bigint, spares bigint"


def find_near_duplicate_ids(
    texts: DataFrame, threshold: float, store: Materializer, tile_size: int = 1 << 14
) -> DataFrame:
    """Return the ``id`` of each ``text`` that is a near duplicate of a text with a smaller ID.

    Texts match if the Jaccard similarity of their word sets is at least ``threshold``. ASCII letters are lowercased. A
    text without words matches nothing. ``texts`` is read three times, so it should be materialized. Each task holds at
    most about ``tile_size`` postings per word. An ID may appear twice in the result.
    """
    ratio = as_ratio(threshold)
    counts = count_keys_dense(
        texts,
        lambda batch: split_words(batch).hashes() % _FREQUENCY_BUCKETS,
        _FREQUENCY_BUCKETS,
    )
    log_freqs = np.ceil(4 * np.log2(counts + 1)).astype(np.uint8)
    n_bins = max(
        get_shuffle_parallelism(texts.sparkSession),
        math.ceil(counts.sum() * (1.05 - threshold) / _POSTINGS_PER_BIN),
    )

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = (
            _build_prefix_postings(batch, log_freqs, ratio, tile_size)
            for batch in rebatch_by_size(batches, "text")
        )
        return (
            _pack_postings(np.concatenate(chunk), n_bins)
            for chunk in itertools.batched(postings, 16)
        )

    first_pass = map_tiles(
        texts.select("id", "text").mapInArrow(
            build_index, "tile bigint, postings binary"
        ),
        lambda batch: (
            _find_first_pass_candidates(postings, ratio)
            for postings in _unpack_postings(batch)
        ),
        f"{_POSTING_DDL}, candidates array<struct<{_CANDIDATE_DDL}>>, unfinished boolean, crowded boolean",
    )
    first_pass = store(first_pass, "glances")
    pairs = first_pass.selectExpr("id", "unfinished", "inline(candidates)")
    candidate_ids = first_pass.select("id").union(pairs.select("other")).distinct()
    texts = store(texts.join(candidate_ids, "id", "left_semi"), "involved")

    best_pairs = (
        _aggregate_candidate_pairs(pairs)
        .groupBy("id")
        .agg(F.expr("min_by(other, (NOT enough, distance, -shared)) AS other"))
    )
    matched = store(verify_pairs(best_pairs, texts, 1, ratio).select("id"), "settled")

    pending = first_pass.filter("crowded").join(
        matched.distinct().withColumn("settled", F.lit(True)), "id", "left"
    )
    pending = pending.withColumn("probes", F.expr("unfinished AND settled IS NULL"))
    tiles = store(
        split_into_tiles(
            pending.drop("candidates", "unfinished", "crowded", "settled"), tile_size
        ),
        "tiles",
    )
    tiled_texts = texts.join(tiles.select("id").distinct(), "id", "left_semi")
    tiles = tiles.join(
        tiled_texts.mapInArrow(
            _compute_long_signatures, "id bigint, long_signature binary"
        ),
        "id",
    )
    second_pass = map_tiles(
        tiles,
        functools.partial(_find_all_candidates, ratio=ratio),
        f"id bigint, {_CANDIDATE_DDL}",
    )
    remaining = (
        pairs.filter("NOT unfinished")
        .drop("unfinished")
        .join(matched, "id", "left_anti")
        .unionByName(second_pass)
    )
    return matched.union(
        verify_pairs(
            _aggregate_candidate_pairs(remaining).filter("enough"), texts, 1, ratio
        ).select("id")
    )


def _aggregate_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Return one row per pair, with its shared prefix word count and whether it passes the count filter."""
    return pairs.groupBy("id", "other").agg(
        F.count("*").alias("shared"),
        F.min("distance").alias("distance"),
        F.expr("count(*) > min(spares) AS enough"),
    )


def _min_overlap(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    return -(-sizes * ratio.numerator // ratio.denominator)


def _build_token_sets(
    batch: pa.RecordBatch, hash_to_token: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct tokens, concatenated into one array, and the token count per text."""
    words = split_words(batch["text"])
    encoded = pa.array(words.hashes()).dictionary_encode()
    vocabulary, ranks = np.unique(
        hash_to_token(encoded.dictionary.to_numpy()), return_inverse=True
    )
    entries = np.sort(
        offsets_to_row_indices(words.offsets) << 32 | ranks[encoded.indices.to_numpy()]
    )
    entries = entries[run_starts(entries)]
    return vocabulary[entries & 0xFFFFFFFF], np.bincount(
        entries >> 32, minlength=len(batch)
    )


def _compute_long_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        tokens, sizes = _build_token_sets(batch, mix_bits)
        signatures = np.zeros((len(batch), _LONG_SIGNATURE_WORDS), np.uint64)
        indices = (
            offsets_to_row_indices(sizes_to_offsets(sizes)),
            (tokens >> 6) % _LONG_SIGNATURE_WORDS,
        )
        np.bitwise_xor.at(signatures, indices, 1 << (tokens & 63))
        packed = binary_array(
            signatures, np.arange(len(batch) + 1) * signatures[0].nbytes
        )
        yield pa.record_batch({"id": batch["id"], "long_signature": packed})


def _build_prefix_postings(
    batch: pa.RecordBatch, log_freqs: np.ndarray, ratio: Fraction, tile_size: int
) -> np.ndarray:
    """Build one posting per prefix word. A frequent word is salted across several tiles, none equal to its bucket."""
    # The global word order is by quantized log frequency, then by hash.
    tokens, sizes = _build_token_sets(
        batch,
        lambda hashes: log_freqs[hashes % _FREQUENCY_BUCKETS].astype(np.uint64) << 56
        | hashes >> 8,
    )
    offsets = sizes_to_offsets(sizes)
    is_high = tokens >> 6 & 1
    low, high = (
        reduce_rows(half << (tokens & 63), offsets, np.bitwise_xor)
        for half in (is_high ^ 1, is_high)
    )
    overlap = _min_overlap(sizes, ratio)
    prefix_sizes = np.minimum(
        sizes, sizes - overlap + 1 + overlap // _OVERLAP_PER_PREFIX_EXTENSION
    )
    rows = np.repeat(np.arange(len(batch)), prefix_sizes)
    prefix_indices = concat_ranges(offsets[:-1], prefix_sizes)
    buckets = tokens[prefix_indices]
    ids = batch["id"].to_numpy()[rows]
    n_salts = np.ceil(2 ** ((buckets >> 56) / 4) / tile_size).astype(np.uint64)
    tiles = buckets + np.where(
        n_salts > 1, 1 + mix_bits(ids.view(np.uint64)) % n_salts, 0
    )
    fields = [
        tiles,
        buckets,
        ids,
        sizes[rows],
        offsets[rows + 1] - prefix_indices,
        low[rows],
        high[rows],
    ]
    return np.rec.fromarrays(fields, _POSTING_DTYPE)


def _pack_postings(postings: np.ndarray, n_bins: int) -> pa.RecordBatch:
    """Pack postings by tile into one binary value per bin. Shuffling a row each would cost more than the search."""
    bin_ids = postings["tile"] % n_bins
    order = np.argsort(bin_ids)
    bin_starts = np.flatnonzero(run_starts(bin_ids[order]))
    packed = binary_array(
        postings.take(order).view(np.uint8),
        np.append(bin_starts, len(order)) * postings.itemsize,
    )
    return pa.record_batch({"tile": bin_ids[order[bin_starts]], "postings": packed})


def _unpack_postings(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the postings of each bin, sorted by tile."""
    data, offsets = raw_bytes(batch["postings"])
    for packed in np.split(
        data, offsets[:-1][run_starts(batch["tile"].to_numpy())][1:]
    ):
        postings = packed.view(_POSTING_DTYPE)
        order = np.argsort(postings["tile"])
        yield pa.record_batch(
            {name: postings[name][order] for name in postings.dtype.names}
        )


class _Postings:
    """Complete tiles of postings sorted by set size, each with the range of its tile that passes the length filter."""

    def __init__(self, batch: pa.RecordBatch, ratio: Fraction) -> None:
        self.tiles = np.cumsum(run_starts(batch["tile"].to_numpy())) - 1
        self.batch = batch.take(np.argsort(self.tiles << 32 | batch["size"].to_numpy()))
        self.ids = self.batch["id"].to_numpy()
        self.signatures = [
            bits.view(np.uint64)
            for bits in columns(self.batch, "low_bits", "high_bits")
        ]
        self.sizes, self.rests = (
            values.astype(np.int64) for values in columns(self.batch, "size", "rest")
        )
        self.ratio = ratio
        min_sizes = _min_overlap(self.sizes, ratio)
        max_sizes = np.minimum(
            self.sizes * ratio.denominator // ratio.numerator, 0xFFFFFFFF
        )
        self.spares = min_sizes // _OVERLAP_PER_PREFIX_EXTENSION
        sort_keys = self.tiles << 32 | self.sizes
        self.starts = np.searchsorted(sort_keys, self.tiles << 32 | min_sizes)
        self.peers = np.searchsorted(sort_keys, sort_keys)
        self.stops = np.searchsorted(
            sort_keys, self.tiles << 32 | max_sizes, side="right"
        )

    def candidates(
        self, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate pairs in the given ranges as (row, earlier row, signature distance, prefix extension)."""
        for probe, target in window_pairs(rows, starts, stops):
            earlier = np.flatnonzero(self.ids[target] < self.ids[probe])
            probe, target = probe[earlier], target[earlier]
            distance = sum(
                np.bitwise_count(bits[probe] ^ bits[target]) for bits in self.signatures
            )
            total_size = self.sizes[probe] + self.sizes[target]
            overlap = _min_overlap(total_size, self.ratio / (1 + self.ratio))
            within_distance = np.flatnonzero(distance <= total_size - 2 * overlap)
            probe, target = probe[within_distance], target[within_distance]
            extension = np.minimum(self.spares[probe], self.spares[target])
            position_mask = (
                np.minimum(self.rests[probe], self.rests[target]) + extension
                >= overlap[within_distance]
            )
            yield np.stack([probe, target, distance[within_distance], extension])[
                :, position_mask
            ]


def _find_first_pass_candidates(
    batch: pa.RecordBatch, ratio: Fraction
) -> pa.RecordBatch:
    """Return postings that have candidates, with the nearest few, and all postings of tiles needing a second pass."""
    postings = _Postings(batch, ratio)
    pair_chunks = [np.empty((4, 0), np.int64)]
    counts = np.zeros(len(batch), np.int64)
    for starts, stops in (
        (postings.peers, postings.stops),
        (postings.starts, postings.peers),
    ):
        offset, stride = 0, 16
        while len(
            rows := np.flatnonzero(
                (starts + offset < stops) & (counts <= _FIRST_PASS_CANDIDATES)
            )
        ):
            scan_starts = starts[rows] + offset
            for pairs in postings.candidates(
                rows, scan_starts, np.minimum(scan_starts + stride, stops[rows])
            ):
                counts += np.bincount(pairs[0], minlength=len(batch))
                pair_chunks.append(_nearest(pairs))
            offset, stride = offset + stride, 4 * stride

    probe, target, distance, extension = _nearest(np.hstack(pair_chunks))
    candidates = pa.StructArray.from_arrays(
        [postings.ids[target], distance, extension], ["other", "distance", "spares"]
    )
    incomplete = (counts > _FIRST_PASS_CANDIDATES) | np.not_equal(
        *columns(postings.batch, "tile", "bucket")
    )
    needs_second_pass = np.bincount(postings.tiles, incomplete)[postings.tiles] > 0
    return (
        postings.batch.drop_columns("tile")
        .append_column(
            "candidates",
            list_array(
                candidates, sizes_to_offsets(np.bincount(probe, minlength=len(batch)))
            ),
        )
        .append_column("unfinished", pa.array(incomplete))
        .append_column("crowded", pa.array(needs_second_pass))
        .filter(needs_second_pass | (counts > 0))
    )


def _nearest(pairs: np.ndarray) -> np.ndarray:
    pairs = pairs[:, np.argsort(pairs[0] << 8 | pairs[2])]
    return pairs[:, run_positions(run_starts(pairs[0])) < _FIRST_PASS_CANDIDATES]


def _find_all_candidates(
    batch: pa.RecordBatch, ratio: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield all candidate pairs for every probe."""
    postings = _Postings(batch, ratio)
    is_probe, is_target = columns(postings.batch, "is_probe", "is_target")
    signatures = (
        raw_bytes(postings.batch["long_signature"])[0]
        .view(np.uint64)
        .reshape(len(batch), -1)
    )
    rows = np.flatnonzero(is_probe)
    max_diff = (1 - ratio) / (1 + ratio)
    for pairs in postings.candidates(rows, postings.starts[rows], postings.stops[rows]):
        hamming = np.bitwise_count(signatures[pairs[0]] ^ signatures[pairs[1]]).sum(
            axis=1
        )
        within_distance = (
            hamming * max_diff.denominator
            <= postings.sizes[pairs[:2]].sum(axis=0) * max_diff.numerator
        )
        probe, target, distance, extension = pairs[
            :, within_distance & is_target[pairs[1]]
        ]
        yield pa.record_batch(
            {
                "id": postings.ids[probe],
                "other": postings.ids[target],
                "distance": distance,
                "spares": extension,
            }
        )

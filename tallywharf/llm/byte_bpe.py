"""Byte-level BPE tokenization that applies merges to many documents at once.

Encoding word by word requires a new search for the best pair after every merge. Instead, each task collects the
distinct words in its partition, builds an inverted index from merge rank to adjacent token pairs, and applies each
merge once, in rank order, at all its positions. Only the pairs adjacent to a merged position are looked up again.
"""

import base64
import heapq
import itertools
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from tallywharf.llm.batches import (
    binary_array,
    rebatch_by_size,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    raw_bytes,
    reduce_rows,
    run_positions,
    run_starts,
)
from tallywharf.llm.words import concat_lists, split_chunks

# Standard pre-tokenization pattern for byte-level vocabularies. Merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONE = -1
_BATCH_ROWS = 256


class Vocabulary(NamedTuple):
    """A BPE vocabulary: token bytes by id, the id of each single byte, and the merged token for each known pair."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id (also its rank) for each pair, or -1 if the pair has no merge."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs[:-1], pair_keys)
        return np.where(self.pairs[indices] == pair_keys, self.merged[indices], _NONE)


def read_ranks(path: str | Path) -> Vocabulary:
    """Read a rank file with one base64-encoded token and its rank per line. Every single byte must be a token."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    merges = {
        ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    }
    # Append a sentinel that matches no pair, so searches past the last real entry stay in bounds.
    pairs, merged = np.array([*sorted(merges.items()), (1 << 62, _NONE)]).T.copy()
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary())
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    return Vocabulary(tokens, byte_ids, pairs, merged.astype(np.int32))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    round_trip: bool = False,
    block_bytes: int = 12 << 20,
) -> DataFrame:
    """Tokenize each ``text`` in full, without special tokens, and return the ``keep`` columns and ``token_ids``.

    The ids are an array, or a binary of little-endian 32-bit integers if ``packed`` is set. ``round_trip`` also decodes
    them, as ``decode`` does, in the same Python worker. Merges are applied once per ``block_bytes`` of text, which
    bounds task memory and does not affect the ids. No shuffle is required.

    Null or empty text produces no ids. Rows are encoded independently, so null ids and duplicate rows pass through.
    When merges of equal rank overlap, the leftmost is applied. Other columns are ignored, regardless of their names.
    """

    def encode_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        chunks = split_chunks(block["text"])
        chunk_ids = _encode_chunks(chunks.distinct, vocabulary)
        for start in range(0, len(block), _BATCH_ROWS):
            offsets = chunks.offsets[start : start + _BATCH_ROWS + 1]
            ids = concat_lists(
                chunk_ids, chunks.order[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            if packed:
                ids = binary_array(
                    ids.values.to_numpy().astype("<u4"),
                    4 * ids.offsets.to_numpy().astype(np.int64),
                )
            rows = (
                block.select(list(keep))
                .slice(start, len(ids))
                .append_column("token_ids", ids)
            )
            yield (
                rows.append_column("decoded", _decode_tokens(ids, vocabulary))
                if round_trip
                else rows
            )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, "text", block_bytes):
            yield from encode_block(block)
            # The Python worker is reused after this task, so release unused memory for later jobs.
            pa.default_memory_pool().release_unused()

    schema = StructType([docs.schema[name] for name in keep])
    schema.add("token_ids", BinaryType() if packed else ArrayType(IntegerType()))
    if round_trip:
        schema.add("decoded", BinaryType())
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(
        encode_partition, schema
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` (packed or an array) to bytes, adding or replacing the ``decoded`` column.

    Null and empty lists decode to empty bytes. An out-of-vocabulary id fails the job.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                rows = batch.slice(start, _BATCH_ROWS)
                yield rows.append_column(
                    "decoded", _decode_tokens(rows["token_ids"], vocabulary)
                )

    encoded_df = encoded_df.drop("decoded")
    return encoded_df.mapInArrow(
        decode_partition,
        StructType(list(encoded_df.schema)).add("decoded", BinaryType()),
    )


class _BpeMerger:
    """Applies BPE merges to many words, using linked lists of tokens and an index of pending positions by rank."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        data, self.offsets = raw_bytes(words)
        self.vocabulary = vocabulary
        # An extra sentinel position with no token acts as the neighbour at both ends of every word.
        sentinel = len(data)
        self.tokens = np.append(vocabulary.byte_ids[data], np.int32(_NONE))
        self.after = np.arange(1, sentinel + 2, dtype=np.int32)
        self.before = self.after - 2
        self.after[self.offsets[1:] - 1] = self.before[self.offsets[:-1]] = self.after[
            sentinel
        ] = sentinel
        self.awaited = np.full(sentinel + 1, _NONE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []

        # A word that is in the vocabulary becomes a single token, even if no sequence of merges produces it.
        word_token_ids = (
            pc.index_in(words, vocabulary.tokens).fill_null(_NONE).to_numpy()
        )
        known_words = np.flatnonzero(word_token_ids != _NONE)
        self.tokens[
            concat_ranges(self.offsets[known_words], np.diff(self.offsets)[known_words])
        ] = _NONE
        self.tokens[self.offsets[known_words]] = word_token_ids[known_words]
        for start in range(0, sentinel, 1 << 18):
            self._file(
                np.arange(start, min(start + (1 << 18), sentinel), dtype=np.int32)
            )

    def run(self) -> pa.ListArray:
        """Apply all merges, lowest rank first, and return the token ids of each word."""
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            candidates = np.concatenate(self.index.pop(rank))
            if len(positions := candidates[self.awaited[candidates] == rank]):
                self._merge(np.sort(positions), rank)
        has_token = self.tokens[:-1] != _NONE
        return list_array(
            self.tokens[:-1][has_token],
            sizes_to_offsets(reduce_rows(has_token, self.offsets)),
        )

    def _merge(self, left_positions: np.ndarray, rank: int) -> None:
        overlaps = self.after[left_positions[:-1]] == left_positions[1:]
        if overlaps.any():
            left_positions = left_positions[
                run_positions(np.append(True, ~overlaps)) % 2 == 0
            ]
        right_positions = self.after[left_positions]
        self.tokens[left_positions] = rank
        self.tokens[right_positions] = self.awaited[right_positions] = _NONE
        # A neighbour consumed by this merge no longer holds a token, so no pair is indexed twice.
        affected_positions = np.concatenate(
            [self.before[left_positions], left_positions]
        )
        self.after[left_positions] = next_positions = self.after[right_positions]
        self.before[next_positions] = left_positions
        self._file(affected_positions)

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs that start at ``positions``. Their old entries become stale and are skipped when popped."""
        ranks = self.vocabulary.merge_of(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        self.awaited[positions] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(run_starts(ranks)).tolist()
        for rank, (start, end) in zip(
            ranks[starts].tolist(),
            itertools.pairwise([*starts, len(ranks)]),
            strict=True,
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.ranks, rank)
            self.index[rank].append(positions[start:end])


def _encode_chunks(chunks: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    find_words = regex.compile(SPLIT_PATTERN).findall
    words, counts = [pa.array([], pa.binary())], []
    for start in range(0, len(chunks), 1 << 14):
        matches = [
            find_words(chunk.decode(errors="replace"))
            for chunk in chunks.slice(start, 1 << 14).to_numpy(False)
        ]
        words.append(pa.array(itertools.chain.from_iterable(matches), pa.binary()))
        counts.extend(map(len, matches))
    encoded_words = pa.concat_arrays(words).dictionary_encode()
    word_ids = _BpeMerger(encoded_words.dictionary, vocabulary).run()
    return concat_lists(
        word_ids, encoded_words.indices, sizes_to_offsets(np.array(counts, np.int64))
    )


def _decode_tokens(token_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    if pa.types.is_list(token_ids.type):
        ids = token_ids.flatten()
        offsets = sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    else:
        data, byte_offsets = raw_bytes(token_ids)
        ids, offsets = data.view("<u4"), byte_offsets // 4
    tokens = vocabulary.tokens.take(ids)
    if tokens.null_count:
        raise ValueError("a token id is not in the vocabulary")
    data, token_offsets = raw_bytes(tokens)
    return binary_array(data, token_offsets[offsets])

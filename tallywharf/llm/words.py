"""Inside a task: finding and hashing the words of a block of texts without making a Python object of each."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywharf.llm.batches import (
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    raw_bytes,
    reduce_rows,
)

# First bytes, in UTF-8, of the white-space characters beyond ASCII.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, read eight bytes at a time."""
        lanes = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))

        def lane_at(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
            # The shift drops the bytes past the word's end; the count of bytes left tells a word's lanes apart.
            left = left.view(np.uint64)
            return mix_bits(
                (lanes[starts] << (64 - 8 * np.minimum(left, 8)))
                + left * np.uint64(0x9E3779B97F4A7C15)
            )

        sizes = self.ends - self.starts
        hashes = lane_at(self.starts, sizes)
        long = np.flatnonzero(sizes > 8)
        more = (sizes[long] - 1) // 8
        starts = np.repeat(self.starts[long], more) + 8 * concat_ranges(
            np.ones_like(more), more
        )
        hashes[long] += reduce_rows(
            lane_at(starts, np.repeat(self.ends[long], more) - starts),
            sizes_to_offsets(more),
        )
        return hashes


class Chunks(NamedTuple):
    """Text ``t`` is the ``distinct`` chunks numbered ``order[offsets[t]:offsets[t + 1]]``, end to end."""

    distinct: pa.Array
    order: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Lower-case A to Z and split at ASCII white space. Null counts as empty."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), " " * 8, ""
    )
    data, text_offsets = raw_bytes(pc.ascii_lower(padded))
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    starts, ends = (
        np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
    )
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def split_chunks(texts: pa.Array) -> Chunks:
    """Cut texts where a piece of byte-level BPE must begin, so that a tokenizer need see each chunk only once.

    That is before a space that ``opens_word``, and between a letter from a to z and a comma or full stop.
    """
    data, text_offsets = raw_bytes(texts)
    is_cut = np.append(is_word_prefix_space(data), True)
    is_cut[1:-1] |= ((data[1:] == ord(",")) | (data[1:] == ord("."))) & (
        data[:-1] - np.uint8(ord("a")) < 26
    )
    is_cut[text_offsets] = True
    cuts = np.flatnonzero(is_cut)
    chunks = binary_array(data, cuts).dictionary_encode()
    return Chunks(
        chunks.dictionary, chunks.indices, np.searchsorted(cuts, text_offsets)
    )


def is_word_prefix_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte is a space that is certainly not followed by more white space.

    The split pattern of byte-level BPE always starts a new piece at such a space, and what it makes of the text on
    one side doesn't depend on the other.
    """
    is_solid = np.arange(256) > 0x20
    is_solid[list(_UNICODE_SPACE_LEAD_BYTES)] = False
    opens = np.zeros(len(data), bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    opens[spaces] = is_solid[data[1:][spaces]]
    return opens


def concat_lists(
    lists: pa.ListArray, order: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """For each row, the ``lists`` numbered ``order[offsets[row]:offsets[row + 1]]`` joined into one."""
    taken = lists.take(order)
    return pa.ListArray.from_arrays(taken.offsets.take(offsets), taken.values)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit integers over all bits, with the constants of SplitMix64."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values

"""Executor-side reader that returns, verbatim, the records starting in one byte range of a text file.

Spark's built-in line readers can't take their file list from a DataFrame. They also infer the codec from the file name,
strip byte-order marks and define blank lines differently. None of that suits a load that reports on every record.
"""

import io
import math
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs

# Maps file extensions to compression codecs.
CODECS = {
    "gz": "gzip",
    "gzip": "gzip",
    "bz2": "bz2",
    "lz4": "lz4",
    "zst": "zstd",
    "zstd": "zstd",
}


def open_file(fs: arrow_fs.FileSystem, path: str, codec: str | None) -> BinaryIO:
    """Open a file as a binary stream. With a ``codec`` it is decompressed and can't seek; otherwise it is seekable."""
    return io.BufferedReader(
        fs.open_input_stream(path, codec) if codec else fs.open_input_file(path),
        1 << 16,
    )


def read_split(
    file: BinaryIO,
    start: int,
    length: int,
    header: bool,
    multi_line: bool,
    in_quotes: bool,
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(byte offset, records)`` blocks for the records that begin in the ``length`` bytes from ``start``.

    A non-seekable file is read to the end, ``length`` bytes at a time. With ``multi_line``, a line break after an
    odd number of double quotes doesn't end a record; ``in_quotes`` indicates whether that number is odd at ``start``.
    """
    offset = 0
    end = start + length if file.seekable() else math.inf
    while (
        header
        and offset < end
        and (line := _read_record_remainder(file, multi_line, False))
    ):
        offset += len(line)
        header = line.lstrip(b" ") in (b"", b"\n", b"\r\n")
    if offset < start:
        file.seek(start - 1)
        at_record_start = file.read(1) == b"\n" and not in_quotes
        offset = (
            start
            if at_record_start
            else start + len(_read_record_remainder(file, multi_line, in_quotes))
        )
    while offset < end and (block := file.read(min(length, end - offset))):
        in_quotes = multi_line and block.count(b'"') % 2 == 1
        if in_quotes or not block.endswith(b"\n"):
            block += _read_record_remainder(file, multi_line, in_quotes)
        yield offset, _split_records(block, multi_line)
        offset += len(block)


def _read_record_remainder(file: BinaryIO, multi_line: bool, in_quotes: bool) -> bytes:
    lines = []
    for line in file:
        lines.append(line)
        in_quotes ^= multi_line and line.count(b'"') % 2 == 1
        if not in_quotes:
            break
    return b"".join(lines)


def _split_records(block: bytes, multi_line: bool) -> pa.Array:
    """Split a block into records, stripping LF or CRLF endings and dropping empty and space-only records."""
    data = np.frombuffer(block, np.uint8)
    newlines = np.flatnonzero(data == ord("\n"))
    if multi_line:
        newlines = newlines[
            np.searchsorted(np.flatnonzero(data == ord('"')), newlines) % 2 == 0
        ]
    # View the block as a string array of alternating records and line endings.
    offsets = np.empty(2 * len(newlines) + 2, np.int32)
    offsets[0], offsets[-1] = 0, len(data)
    offsets[1:-1:2], offsets[2::2] = (
        newlines - ((data[newlines - 1] == ord("\r")) & (newlines > 0)),
        newlines + 1,
    )
    segments = pa.Array.from_buffers(
        pa.string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(block)],
    )
    lines = segments.take(np.arange(0, len(segments), 2))
    return lines.filter(pc.binary_length(pc.ascii_ltrim(lines, " ")).to_numpy() > 0)

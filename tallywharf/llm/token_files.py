"""Store a tokenized corpus as Arrow files of fixed-length sequences that a training loop can memory-map.

Each file uses the Arrow IPC random-access format: a stream of record batches and a footer that indexes them. A row is
one sequence. ``input_ids`` and ``attention_mask`` are fixed-size lists. ``doc_ids`` lists the documents that end in the
sequence, and ``doc_ends`` holds their exclusive end offsets within it. Documents can span sequences but not files, so
only a file's last sequence is padded. The Parquet table ``manifest`` lists the files.
"""

import bisect
import itertools
import json
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallywharf.llm.batches import (
    binary_array,
    rebatch_by_size,
    list_array,
    sizes_to_offsets,
    raw_bytes,
    offsets_to_row_indices,
)
from tallywharf.llm.corpus import document_key
from tallywharf.llm.words import concat_lists, is_word_prefix_space, split_chunks
from tallywharf.session import get_shuffle_parallelism
from tallywharf.sources import filesystem

_BATCH_ROWS = 256


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str | Path,
    folder: str,
    end_id: int,
    sequence_length: int = 2048,
    batch_sequences: int = 256,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the ids to ``folder`` in ascending ``doc_id`` order.

    ``tokenizer_file`` is a JSON file for the tokenizers library. No special tokens are added, and any that appear in a
    text are encoded as ordinary text. Token ids are stored as uint16 if the vocabulary fits, otherwise as uint32.

    Each range partition is written to one file, with a unique name per task attempt. The manifest is written last and
    lists only successful attempts, so a lost executor at worst leaves an orphaned file. Raises ``FileExistsError`` if
    the folder already has a manifest.

    A null or empty text produces only ``end_id``. Null document ids sort last. Rows with duplicate ids are all written,
    in an order determined by their texts. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    if filesystem.glob(spark, folder, "manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    root_uri = filesystem.to_uri(spark, folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    token_sizes = _token_sizes(json.loads(tokenizer_json))
    id_type = (
        np.uint16
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else np.uint32
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode(batches, tokenizer_json, token_sizes)
        sequences = _pack_sequences(
            encoded, id_type(end_id), sequence_length, batch_sequences
        )
        if (first_batch := next(sequences, None)) is None:
            return
        name = f"tokens-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.arrow"
        n_sequences = 0
        n_tokens = 0
        fs, path = filesystem.open_filesystem(root_uri)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{name}") as sink, pa.ipc.new_file(
            sink, first_batch.schema
        ) as writer:
            for batch in itertools.chain([first_batch], sequences):
                writer.write_batch(batch)
                n_sequences += len(batch)
                n_tokens += batch["attention_mask"].values.true_count
        yield pa.record_batch(
            {"name": [name], "n_sequences": [n_sequences], "n_tokens": [n_tokens]}
        )

    # Use the source partition id as a tiebreaker so that duplicate rows can be spread across several files.
    keyed_df = docs.select(
        document_key().alias("key"), F.spark_partition_id().alias("origin"), "text"
    )
    keyed_df = keyed_df.repartitionByRange("key", "origin").sortWithinPartitions("key")
    file_stats_df = keyed_df.selectExpr(
        "bigint(key.doc_id) AS doc_id", "text"
    ).mapInArrow(write_partition, "name string, n_sequences bigint, n_tokens bigint")
    # Safe to collect: one row per task, regardless of the number of documents.
    file_stats = file_stats_df.toArrow().sort_by("name")
    manifest = file_stats.append_column(
        "first_token", [sizes_to_offsets(file_stats["n_tokens"].to_numpy())[:-1]]
    )
    spark.createDataFrame(manifest).coalesce(1).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's ``doc_id``, ``token_ids``, ``n_tokens`` and global token offset ``start``.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers, for comparing copies of a corpus.
    """
    root_uri = filesystem.to_uri(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with _open(root_uri, entry["name"]) as source:
                    yield from _read_documents(
                        pa.ipc.open_file(source), entry["first_token"]
                    )

    manifest_df = spark.read.parquet(f"{filesystem.escape_glob(folder)}/manifest")
    return manifest_df.repartition(
        get_shuffle_parallelism(spark), F.col("name")
    ).mapInArrow(
        read_files,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, token_ids array<int>",
    )


class TokenSequences:
    """Random access to the stored sequences without Spark. Local files are memory-mapped."""

    def __init__(self, folder: str) -> None:
        self._root = folder if ":/" in folder else Path(folder).resolve().as_uri()
        fs, path = filesystem.open_filesystem(self._root)
        manifest = pq.read_table(f"{path}/manifest", filesystem=fs).sort_by("name")
        self._names = manifest["name"].to_pylist()
        self._firsts = sizes_to_offsets(manifest["n_sequences"].to_numpy()).tolist()
        self._opened: dict[int, tuple[pa.ipc.RecordBatchFileReader, int]] = {}

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence as zero-copy views."""
        if not 0 <= number < len(self):
            raise IndexError(f"there is no sequence {number} among {len(self)}")
        file_index = bisect.bisect_right(self._firsts, number) - 1
        if file_index not in self._opened:
            reader = pa.ipc.open_file(_open(self._root, self._names[file_index]))
            self._opened[file_index] = reader, len(reader.get_batch(0))
        reader, batch_sequences = self._opened[file_index]
        batch_index, row = divmod(number - self._firsts[file_index], batch_sequences)
        batch = reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )


def _token_sizes(tokenizer_config: dict) -> np.ndarray | None:
    """Return each token's byte length for plain byte-level BPE, which supports chunked encoding, otherwise None."""
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    model = tokenizer_config["model"]
    splits_at_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = tokenizer_config["normalizer"] or pre_tokenizer.get(
        "add_prefix_space"
    )
    alters_tokens = any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    )
    has_custom_tokens = not all(
        token["special"] for token in tokenizer_config["added_tokens"]
    )
    if (
        not splits_at_words
        or "merges" not in model
        or alters_text
        or alters_tokens
        or has_custom_tokens
    ):
        return None
    sizes = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    sizes[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return sizes if np.count_nonzero(sizes == 1) == 256 else None


def _encode(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: str,
    token_sizes: np.ndarray | None,
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Tokenize documents and yield their document ids and token ids in small batches."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for batch in rebatch_by_size(batches, "text", 20 << 20):
        if token_sizes is None:
            ids = _tokenize(tokenizer, binary_array(*raw_bytes(batch["text"])))
            indices = pa.array(np.arange(len(batch)))
            text_offsets = np.arange(len(batch) + 1)
        else:
            distinct_chunks, indices, text_offsets = split_chunks(batch["text"])
            ids = _tokenize_chunks(tokenizer, distinct_chunks, token_sizes)
        for start in range(0, len(batch), _BATCH_ROWS):
            offsets = text_offsets[start : start + _BATCH_ROWS + 1]
            doc_tokens = concat_lists(
                ids, indices[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            yield batch["doc_id"].slice(start, len(doc_tokens)), doc_tokens


def _tokenize_chunks(
    tokenizer: Tokenizer, chunks: pa.Array, token_sizes: np.ndarray
) -> pa.ListArray:
    """Tokenize each chunk, joining up to 64 per input at word boundaries and splitting the result by byte length."""
    data, offsets = raw_bytes(chunks)
    is_text_start = (
        ~is_word_prefix_space(data)[offsets[:-1]]
        | (np.diff(offsets) < 2)
        | (np.arange(len(chunks)) % 64 == 0)
    )
    ids = _tokenize(
        tokenizer, binary_array(data, offsets[np.append(is_text_start, True)])
    ).values
    return list_array(
        ids, np.searchsorted(sizes_to_offsets(token_sizes[ids.to_numpy()]), offsets)
    )


def _tokenize(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    arrays = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(texts), _BATCH_ROWS):
        strings = [
            text.decode(errors="replace")
            for text in texts.slice(start, _BATCH_ROWS).to_pylist()
        ]
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        arrays.append(
            pa.array([encoding.ids for encoding in encodings], arrays[0].type)
        )
    return pa.concat_arrays(arrays)


def _pack_sequences(
    encoded: Iterable[tuple[pa.Array, pa.ListArray]],
    end_id: np.unsignedinteger,
    seq_len: int,
    batch_sequences: int,
) -> Iterator[pa.RecordBatch]:
    """Concatenate documents and pack them into batches of ``batch_sequences``; only the last batch may be smaller."""
    ids = np.empty(0, end_id.dtype)
    doc_ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    tokens_per_batch = seq_len * batch_sequences
    for new_doc_ids, new_tokens in encoded:
        new_ends = new_tokens.offsets.to_numpy()[1:]
        doc_ends = np.append(
            doc_ends, len(ids) + np.arange(1, len(new_ends) + 1) + new_ends
        )
        ids = np.append(
            ids,
            np.insert(new_tokens.values.to_numpy().astype(ids.dtype), new_ends, end_id),
        )
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        while len(ids) >= tokens_per_batch:
            n_docs = np.searchsorted(doc_ends, tokens_per_batch, side="right")
            yield _build_sequence_batch(
                ids[:tokens_per_batch], doc_ids[:n_docs], doc_ends[:n_docs], seq_len
            )
            ids = ids[tokens_per_batch:]
            doc_ids = doc_ids[n_docs:]
            doc_ends = doc_ends[n_docs:] - tokens_per_batch
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, doc_ends, seq_len)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, seq_len: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % seq_len))
    list_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, seq_len), side="right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(ids), seq_len
            ),
            "doc_ids": list_array(doc_ids, list_offsets),
            "doc_ends": list_array(
                ((doc_ends - 1) % seq_len + 1).astype(np.int32), list_offsets
            ),
        }
    )


def _read_documents(
    reader: pa.ipc.RecordBatchFileReader, token_offset: int
) -> Iterator[pa.RecordBatch]:
    pending_ids: list[np.ndarray] = []
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        row_indices = offsets_to_row_indices(batch["doc_ends"].offsets.to_numpy())
        doc_ends = (
            row_indices * batch["input_ids"].type.list_size
            + batch["doc_ends"].flatten().to_numpy()
        )
        offsets = np.append(0, sum(map(len, pending_ids)) + doc_ends)
        pending_ids.append(
            batch["input_ids"].values.to_numpy()[
                : batch["attention_mask"].values.true_count
            ]
        )
        if len(doc_ends):
            ids = np.concatenate(pending_ids).astype("<i4")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [
                        zlib.crc32(ids[start:end])
                        for start, end in itertools.pairwise(offsets)
                    ],
                    "token_ids": list_array(ids, offsets),
                }
            )
            token_offset = token_offset + offsets[-1]
            pending_ids = [ids[offsets[-1] :]]


def _open(root_uri: str, name: str) -> pa.NativeFile:
    fs, path = filesystem.open_filesystem(f"{root_uri}/{name}")
    return (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    )

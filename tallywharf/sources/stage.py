"""A file stage: a landing directory whose files are listed and read in place."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywharf.functions.parsing import is_full_match
from tallywharf.scratch import materialize
from tallywharf.sources import filesystem, text_splits

# Target input size per task, and the overhead added to each split for opening its file.
_TASK_BYTES = 128 << 20
_FILE_OPEN_COST_BYTES = 256 << 10

# Columns that locate a record: its file, its split, its 0-based position in the split, and the split's record count.
POSITION_COLUMNS = ("filename", "split", "position", "split_records")


@dataclass(frozen=True)
class Stage:
    """The files under ``root``, identified by relative path.

    ``folder`` restricts the stage to one subdirectory, at any depth. ``pattern`` restricts it to files whose relative
    path fully matches a regular expression. With ``decompress``, files with extensions such as ``.gz`` or ``.zst`` are
    decompressed; otherwise extensions are ignored.

    The file listing is a DataFrame that is never collected to the driver, and only the listed files are opened. Files
    of all sizes use the same reader: they are divided into splits of ``split_bytes``, and the split metadata, not the
    content, is repartitioned into a number of tasks based on the data volume.
    """

    spark: SparkSession
    root: str
    folder: str = ""
    pattern: str | None = None
    decompress: bool = False
    split_bytes: int = 16 << 20

    def files(self) -> DataFrame:
        """List the ``filename`` and ``size`` in bytes of every file, including empty files."""
        filename = F.concat_ws(
            "/", F.lit(self.folder.strip("/") or None), "name"
        ).alias("filename")
        return self._matching(
            filesystem.list_files(self.spark, [self._path]).select(filename, "size")
        )

    def arrivals(self) -> DataFrame:
        """Return a stream that lists each non-empty file once, with the same columns as ``files``."""
        reader = self.spark.readStream.format("binaryFile").options(
            **filesystem.STREAM_OPTIONS
        )
        reader = reader.schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        files = reader.load(
            filesystem.escape_glob(self._path), recursiveFileLookup=True
        )
        filename = filesystem.relative_name(self.spark, self.root).alias("filename")
        return self._matching(files.select(filename, F.col("length").alias("size")))

    def records(
        self,
        header: bool = False,
        files: DataFrame | None = None,
        multi_line: bool = False,
    ) -> DataFrame:
        """Read one ``record`` per line, without its LF or CRLF, along with its ``POSITION_COLUMNS``.

        Empty and space-only lines are skipped. With ``header``, each file's first record is dropped. With
        ``multi_line``, line breaks inside double quotes are part of the record. ``files`` is a materialized subset of
        the stage's ``files`` and defaults to all of them.
        """
        splits = self._splits(files)
        num_tasks = self._tasks_for(splits)
        splits = (
            self._with_quote_state(splits, num_tasks)
            if multi_line
            else splits.withColumn("in_quotes", F.lit(False))
        )
        read_fn = functools.partial(
            _read_records, self._uri, self.split_bytes, header, multi_line
        )
        schema = "filename string, split bigint, position bigint, split_records bigint, record string"
        return splits.repartition(num_tasks).mapInArrow(read_fn, schema)

    def contents(self, files: DataFrame | None = None) -> DataFrame:
        """Return the ``filename`` and full ``content`` of ``files``, which may also be the ``arrivals`` stream."""
        files = self._with_codec(files)
        if not files.isStreaming:
            files = files.repartition(self._tasks_for(files))
        return files.mapInArrow(
            functools.partial(_read_contents, self._uri),
            "filename string, content string",
        )

    @property
    def _path(self) -> str:
        return f"{self.root.rstrip('/')}/{self.folder.strip('/')}".rstrip("/")

    @property
    def _uri(self) -> str:
        return filesystem.to_uri(self.spark, self.root)

    def _with_codec(self, files: DataFrame | None) -> DataFrame:
        files = materialize(self.files(), "files") if files is None else files
        codecs = ", ".join(
            f"'{extension}', '{codec}'"
            for extension, codec in text_splits.CODECS.items()
        )
        codec = f"IF({self.decompress}, map({codecs})[regexp_extract(filename, '[.]([^.]*)$')], NULL) AS codec"
        return files.selectExpr("filename", "size", codec)

    def _splits(self, files: DataFrame | None) -> DataFrame:
        """Compute the ``start`` offset and ``size`` of each split. A compressed file is a single split."""
        length = f"IF(codec IS NULL, {self.split_bytes}L, size)"
        files = self._with_codec(files).filter("size > 0")
        offsets = files.selectExpr(
            "*", f"explode(sequence(0L, size - 1, {length})) AS start"
        )
        return offsets.selectExpr(
            "filename",
            "codec",
            "start",
            f"least({length}, size - start) AS size",
            f"start + {length} >= size AS last",
        )

    def _tasks_for(self, splits: DataFrame) -> int:
        num_splits, total_bytes = splits.agg(
            F.count("*"), F.zeroifnull(F.sum("size"))
        ).first()
        tasks_by_size = math.ceil(
            (total_bytes + num_splits * _FILE_OPEN_COST_BYTES) / _TASK_BYTES
        )
        return max(
            1,
            tasks_by_size,
            min(num_splits, self.spark.sparkContext.defaultParallelism),
        )

    def _with_quote_state(self, splits: DataFrame, num_tasks: int) -> DataFrame:
        """Flag the splits that start ``in_quotes``, which makes files with quoted line breaks splittable."""
        count_fn = functools.partial(_count_quotes, self._uri)
        quote_counts = splits.repartition(num_tasks).mapInArrow(
            count_fn, f"{splits.schema.toDDL()}, quotes bigint"
        )
        preceding_quotes = F.sum("quotes").over(
            Window.partitionBy("filename").orderBy("start")
        ) - F.col("quotes")
        return quote_counts.withColumn("in_quotes", preceding_quotes % 2 == 1)

    def _matching(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.pattern is None
            else df.filter(is_full_match(df["filename"], self.pattern))
        )


def number_records(records: DataFrame, keep: Column | None = None) -> DataFrame:
    """Filter ``records`` by ``keep`` and add ``file_row_number``, the 1-based position in the unfiltered file.

    Each position is offset by the record counts of the preceding splits, taken from the first record of each split.
    ``records`` is scanned twice, so it should be materialized. Records that fail ``keep`` may be omitted from the
    input, except for the first record of each split.
    """
    running_count = F.sum("split_records").over(
        Window.partitionBy("filename").orderBy("split")
    )
    first_records = records.filter("position = 0")
    offsets = first_records.select(
        "filename", "split", (running_count - F.col("split_records")).alias("_shift")
    )
    # Only the later splits of large files need an offset. Materializing lets the planner see how few there are.
    offsets = materialize(offsets.filter("_shift > 0"), "shifts")
    filtered = (records if keep is None else records.filter(keep)).join(
        offsets, ["filename", "split"], "left"
    )
    return filtered.withColumn(
        "file_row_number", F.expr("zeroifnull(_shift) + position + 1")
    ).drop("_shift")


def _opened(root: str, batch: pa.RecordBatch) -> Iterator[tuple[dict, BinaryIO]]:
    fs, base_path = filesystem.open_filesystem(root)
    for row in batch.to_pylist():
        path = f"{base_path}/{row['filename']}".rstrip("/")
        with text_splits.open_file(fs, path, row["codec"]) as file:
            yield row, file


def _read_records(
    root: str,
    length: int,
    header: bool,
    multi_line: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split, file in _opened(root, batch):
            blocks = text_splits.read_split(
                file, split["start"], length, header, multi_line, split["in_quotes"]
            )
            try:
                for offset, records in blocks:
                    count = len(records)
                    filenames, positions = pa.repeat(
                        pa.scalar(split["filename"], pa.string()), count
                    ), np.arange(count)
                    position_arrays = [
                        filenames,
                        np.full(count, offset),
                        positions,
                        np.full(count, count),
                    ]
                    yield pa.record_batch(
                        [*position_arrays, records], [*POSITION_COLUMNS, "record"]
                    )
            except OSError as error:
                raise OSError(f"cannot read {split['filename']}: {error}") from error


def _read_contents(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, file in _opened(root, batch):
            content = pa.array([file.read()], pa.binary()).view(pa.string())
            yield pa.record_batch(
                {
                    "filename": pa.array([row["filename"]], pa.string()),
                    "content": content,
                }
            )


def _count_quotes(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each split's double-quote count as ``quotes``. A file's last split is skipped, as no split depends on it."""
    for batch in batches:
        quote_counts = np.zeros(len(batch), np.int64)
        has_next = ~batch["last"].to_numpy(zero_copy_only=False)
        non_final_splits = _opened(root, batch.filter(has_next))
        for index, (split, file) in zip(
            np.flatnonzero(has_next), non_final_splits, strict=True
        ):
            file.seek(split["start"])
            quote_counts[index] = file.read(split["size"]).count(b'"')
        yield batch.append_column("quotes", pa.array(quote_counts))

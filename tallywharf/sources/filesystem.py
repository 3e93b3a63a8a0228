"""Path and file listing utilities for any file system that Spark can access."""

import functools
import itertools
import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs as arrow_fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Streams pick up new files regardless of modification time and process a backlog in 256 GiB micro-batches.
STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": str(256 << 30)}

# A null size marks an entry that has not been expanded yet.
_ENTRY_SCHEMA = pa.schema(
    [("root", pa.string()), ("name", pa.string()), ("size", pa.int64())]
)
_FAN_OUT_LEVELS = 2


def resolve(sc: SparkContext, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an absolute, percent-encoded URI in the format that file scans report."""
    fs, hadoop_path = resolve(spark.sparkContext, path)
    _, qualified_path = resolve(
        spark.sparkContext, fs.makeQualified(hadoop_path).toString()
    )
    return qualified_path.toUri().toString().rstrip("/")


def relative_name(spark: SparkSession, root: str) -> Column:
    """Return each row's source file path relative to ``root``, for use in a scan of files under ``root``."""
    # Scans report percent-encoded URIs. Escape plus signs first, since url_decode would turn them into spaces.
    encoded = f"substring(_metadata.file_path, {len(to_uri(spark, root)) + 2})"
    return F.expr(
        f"IF(contains({encoded}, '%'), url_decode(replace({encoded}, '+', '%2B')), {encoded})"
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under ``directory`` matching ``pattern``. For small listings; use ``list_files`` for data files."""
    fs, hadoop_path = resolve(spark.sparkContext, f"{escape_glob(directory)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def open_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from ``to_uri``. For use on executors."""
    return arrow_fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe="%:/@")
    )


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the ``root``, ``name`` and ``size`` of each file under ``paths`` without opening any file.

    ``name`` is relative to the ``root`` URI, and empty if the root is itself a file. Unlike a scan, the listing
    includes empty files. Like a scan, it skips names that start with ``_`` or ``.``. The top directory levels are
    expanded one at a time and their children are distributed across the executors, which traverse the rest.
    """
    roots = F.lit([to_uri(spark, path) for path in paths])
    entries = spark.range(1, numPartitions=1).select(
        F.explode(roots).alias("root"),
        F.lit("").alias("name"),
        F.lit(None).cast("bigint").alias("size"),
    )
    schema = "root string, name string, size bigint"
    for _ in range(_FAN_OUT_LEVELS):
        entries = entries.mapInArrow(
            functools.partial(_expand_directories, recursive=False), schema
        )
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism, "root", "name"
        )
    return entries.mapInArrow(
        functools.partial(_expand_directories, recursive=True), schema
    )


def _expand_directories(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(batch["size"].is_valid()).cast(_ENTRY_SCHEMA)
        for entry in batch.filter(batch["size"].is_null()).to_pylist():
            for children in itertools.batched(
                _list_children(entry["root"], entry["name"], recursive), 10_000
            ):
                yield pa.RecordBatch.from_pylist(list(children), _ENTRY_SCHEMA)


def _list_children(root: str, directory: str, recursive: bool) -> Iterator[dict]:
    fs, base_path = open_filesystem(root)
    if not directory and (info := fs.get_file_info(base_path)).is_file:
        yield {"root": root, "name": "", "size": info.size}
        return
    for info in fs.get_file_info(
        arrow_fs.FileSelector(
            f"{base_path}/{directory}".rstrip("/"), recursive=recursive
        )
    ):
        name = info.path[len(base_path) + 1 :]
        if (info.is_file or not recursive) and not re.search(
            r"(^|/)[_.]|\._COPYING_$", name
        ):
            yield {
                "root": root,
                "name": name,
                "size": info.size if info.is_file else None,
            }

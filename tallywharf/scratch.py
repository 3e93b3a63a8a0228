"""Materialize intermediate results to shared storage so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tallywharf.session import override_settings
from tallywharf.sources import filesystem

# Writes a DataFrame under the given name and returns a DataFrame backed by the written files.
Materializer = Callable[[DataFrame, str], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory. Its contents are deleted when the application exits."""
    return f"{_create_application_dir(spark.sparkContext, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage, freezes non-deterministic values and gives the optimizer accurate size statistics.
    """
    return _write_and_read(df, scratch_path(df.sparkSession, prefix))


@contextmanager
def scratch_workspace(spark: SparkSession, prefix: str) -> Iterator[Materializer]:
    """Yield a ``Materializer`` for a multi-step job and delete its tables when the context exits.

    Inside the context, Spark also cleans up shuffle files after each step, so shuffle disk usage is bounded by the
    largest step rather than the sum of all steps. Use ``materialize`` for results that must outlive the context.
    """
    workspace_dir = scratch_path(spark, prefix)
    try:
        with override_settings(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            yield lambda df, name: _write_and_read(
                df, f"{workspace_dir}/{name}-{uuid.uuid4().hex}"
            )
    finally:
        fs, path = filesystem.resolve(spark.sparkContext, workspace_dir)
        fs.delete(path, True)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.escape_glob(path))


@functools.cache
def _create_application_dir(sc: SparkContext, parent_dir: str) -> str:
    """Create a per-application directory that is deleted when the application exits."""
    app_dir = f"{parent_dir}/tallywharf-{uuid.uuid4().hex}"
    fs, path = filesystem.resolve(sc, app_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return app_dir

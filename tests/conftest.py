"""The Spark session and other shared test fixtures."""

import itertools
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from tallywharf.session import build_session
from tallywharf.sources.table import Table
from tests.support import assert_scalable_plan, rows_shuffled


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving to catch jobs that let it shift wall-clock timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory for new tables with no commits."""
    counter = itertools.count()
    return lambda: Table(spark, str(tmp_path / f"table {next(counter)}"))


@pytest.fixture
def scalable_writes(monkeypatch):
    """Assert that every Parquet write has a scalable plan, since a job's result may be just a scan of its output."""
    original_write = DataFrameWriter.parquet

    def check_then_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_then_write)


@pytest.fixture
def shuffled_per_write(monkeypatch):
    """Record the number of rows shuffled for each Parquet write."""
    original_write = DataFrameWriter.parquet
    counts = []

    def count_then_write(writer, *args, **kwargs):
        writer._df.collect()
        counts.append(rows_shuffled(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_then_write)
    return counts


@pytest.fixture
def stopped_after(monkeypatch):
    """Return a context manager that simulates a job failure right after the nth table write."""

    @contextmanager
    def fail_after(num_writes: int):
        original_write = Table._write
        counter = itertools.count(1)

        def write_then_fail(*args):
            original_write(*args)
            if next(counter) == num_writes:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Table, "_write", write_then_fail)
            yield

    return fail_after

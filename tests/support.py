"""Shared helpers for building small inputs and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywharf.sources.warehouse import SCHEMAS, table_path


def sample_dir(name: str) -> str:
    """Return the path to the named sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a Spark DDL schema."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_parquet(path: Path, rows: Iterable[tuple], schema: str) -> None:
    """Write tuples to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_files(root: Path, files: Mapping[str, str]) -> str:
    """Write text files at paths relative to ``root``, without newline translation, and return the root path."""
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return str(root)


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of nested tuples."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, approximate: bool = False
) -> None:
    """Assert that columns and rows match the DuckDB result, ignoring row order. ``approximate`` allows float rounding."""
    columns, expected_rows = run_sql(sql, data_dir)
    assert df.columns == columns
    if approximate:
        for row, expected in zip(
            sorted(map(tuple, df.collect())), sorted(expected_rows), strict=True
        ):
            assert row == tuple(
                pytest.approx(value, rel=1e-8) if isinstance(value, float) else value
                for value in expected
            )
    else:
        actual, expected = to_multiset(df), to_multiset(expected_rows)
        assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def rows_scanned(df: DataFrame) -> int:
    """Return the number of rows output by file scans when ``df`` was collected."""

    def count_rows(node: JavaObject) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_rows(node.plan())
        if node.nodeName().startswith("Scan"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    return count_rows(df._jdf.queryExecution().executedPlan())


def rows_shuffled(df: DataFrame) -> int:
    """Return the total number of shuffle records written when ``df`` was collected."""

    def count_rows(node: JavaObject) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_rows(node.plan())
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return rows_written + sum(
            count_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    return count_rows(df._jdf.queryExecution().executedPlan())


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    plan = physical_plan(df)
    assert [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ] == []


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value

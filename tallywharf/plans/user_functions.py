"""A multiply-by-three scalar function implemented as a SQL UDF, a Python UDF and a vectorized UDF."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallywharf.functions.user_defined import (
    register_batch_function,
    register_python_function,
    register_sql_function,
)
from tallywharf.sources.warehouse import read_table

# The largest absolute value that can be tripled without overflowing a 64-bit integer.
_MAX_INPUT = (2**63 - 1) // 3


def triple_value(value: int | None) -> int | None:
    """Return ``value`` times three, or null on null input or 64-bit overflow."""
    return None if value is None or abs(value) > _MAX_INPUT else value * 3


def triple_batch(values: pa.Array) -> pa.Array:
    """Triple each value in an Arrow array, handling nulls and overflow like ``triple_value``."""
    in_range = pc.and_(
        pc.greater_equal(values, -_MAX_INPUT), pc.less_equal(values, _MAX_INPUT)
    )
    return pc.multiply(pc.if_else(in_range, values, None), 3)


def register_times_three(spark: SparkSession) -> None:
    """Register ``times_three_sql``, ``times_three_python`` and ``times_three_batch`` for use in SQL."""
    register_sql_function(
        spark, "times_three_sql", "value BIGINT", "BIGINT", "try_multiply(value, 3)"
    )
    register_python_function(spark, "times_three_python", triple_value, "bigint")
    register_batch_function(spark, "times_three_batch", triple_batch, "bigint")


def times_three_function_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triple each payment amount with both the SQL and Python UDFs for comparison."""
    return _select_tripled_amounts(
        spark,
        data_dir,
        "times_three_sql(start_int) AS sql_result",
        "times_three_python(start_int) AS python_result",
    )


def times_three_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triple each payment amount with the vectorized UDF."""
    return _select_tripled_amounts(
        spark, data_dir, "times_three_batch(start_int) AS result"
    )


def _select_tripled_amounts(
    spark: SparkSession, data_dir: str, *udf_exprs: str
) -> DataFrame:
    register_times_three(spark)
    return (
        read_table(spark, data_dir, "payments")
        .selectExpr("id", "amount_spent AS start_int")
        .selectExpr("*", *udf_exprs)
    )

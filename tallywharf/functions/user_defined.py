"""Register scalar UDFs for use in SQL. Registering an existing name replaces the function.

Prefer SQL UDFs, which Spark inlines, then vectorized UDFs. Row-at-a-time Python UDFs are the slowest.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallywharf.functions.sql_text import quote_identifier


def register_sql_function(
    spark: SparkSession, name: str, parameters: str, return_type: str, body: str
) -> None:
    """Register a SQL UDF defined by one expression over ``parameters`` such as ``"x BIGINT"``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {quote_identifier(name)}({parameters}) RETURNS {return_type} RETURN {body}"
    )


def register_python_function(
    spark: SparkSession, name: str, handler: Callable, return_type: str
) -> None:
    """Register a row-at-a-time Python UDF. Nulls are passed to the handler as ``None``."""
    spark.udf.register(name, F.udf(handler, return_type, useArrow=True))


def register_batch_function(
    spark: SparkSession, name: str, handler: Callable[..., pa.Array], return_type: str
) -> None:
    """Register a vectorized UDF whose handler takes and returns Arrow arrays.

    Unlike a pandas Series, an Arrow array preserves 64-bit integer precision when the batch contains nulls.
    """

    # Spark infers the UDF type from type hints, which the handler may lack.
    def wrapper(*columns: pa.Array) -> pa.Array:
        return handler(*columns)

    spark.udf.register(name, F.arrow_udf(wrapper, return_type))

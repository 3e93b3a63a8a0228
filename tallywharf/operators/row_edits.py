"""Set-based updates and inserts."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywharf.functions.sql_text import quote_identifier, string_literal


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``UPDATE ... SET ... WHERE``, preserving column types. All expressions are evaluated on the original row."""
    if unknown_columns := assignments.keys() - set(df.columns):
        raise ValueError(f"no such columns to set: {sorted(unknown_columns)}")
    return df.withColumns(
        {
            name: F.when(condition, value.cast(df.schema[name].dataType)).otherwise(
                df[quote_identifier(name)]
            )
            for name, value in assignments.items()
        }
    )


def insert_with_length_check(df: DataFrame, table_name: str) -> DataFrame:
    """Insert ``df`` into a catalog table by column name, rejecting rows that exceed a ``VARCHAR`` length limit.

    Without this check, Spark would either fail the whole insert on one such row or trim its trailing spaces. Returns
    the rejected rows, with the offending column names in ``too_long``.
    """
    spark = df.sparkSession
    source_columns = {name.lower() for name in df.columns}
    length_checks = [
        f"IF(length({quote_identifier(column.col_name)}) > {varchar_match[1]}, {string_literal(column.col_name)}, NULL)"
        for column in spark.sql(f"DESCRIBE TABLE {table_name}").collect()
        if column.col_name.lower() in source_columns
        and (varchar_match := re.fullmatch(r"varchar\((\d+)\)", column.data_type))
    ]
    too_long = f"array_distinct(array_compact(CAST(array({', '.join(length_checks)}) AS array<string>)))"
    checked_df = df.withColumn("too_long", F.expr(too_long))
    columns = ", ".join(map(quote_identifier, df.columns))
    valid_df = checked_df.filter("size(too_long) = 0")
    spark.sql(
        f"INSERT INTO {table_name} ({columns}) SELECT {columns} FROM {{accepted}}",
        accepted=valid_df,
    )
    return checked_df.filter("size(too_long) > 0")

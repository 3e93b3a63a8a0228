"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column | str) -> Column:
    """Select the named columns, given as ``Column`` or as SQL, so that each is computed once per row.

    Predicate pushdown through a projection inlines the column's expression at every reference in the filter, which
    can repeat an expensive parse several times. Wrapping the columns in a generator blocks that pushdown.
    """
    fields = (
        F.expr(column) if isinstance(column, str) else column
        for column in columns.values()
    )
    return F.inline(
        F.array(
            F.struct(
                *(
                    field.alias(name)
                    for name, field in zip(columns, fields, strict=True)
                )
            )
        )
    )

"""Calendar truncation for wall-clock timestamps. Unlike ``date_trunc``, these don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(F.to_date(timestamp), "week")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), F.to_date(timestamp).cast("timestamp_ntz")
    )

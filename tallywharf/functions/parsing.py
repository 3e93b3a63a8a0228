"""Strict string parsing. A plain cast accepts ``' 7'``, ``'1e3'`` or ``'2024'`` where a load must reject them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"

# The only accepted format for each type family.
_TYPE_PATTERNS = {
    IntegralType: r"-?\d+",
    FractionalType: r"-?\d+(\.\d+)?",
    BooleanType: r"(?i)true|false",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN + r" \d{2}:\d{2}:\d{2}",
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the regular expression matches all of ``text``."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def parse_strictly(
    text: Column, data_type: DataType, fractional_seconds: bool = False
) -> Column:
    """Parse ``text`` as ``data_type``. Return null if it is malformed, out of range or an invalid date."""
    if isinstance(data_type, StringType):
        return text
    for type_class, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            fraction = (
                r"(\.\d{1,6})?"
                if fractional_seconds and type_class is TimestampNTZType
                else ""
            )
            return F.when(
                is_full_match(text, pattern + fraction), text.try_cast(data_type)
            )
    raise TypeError(f"no text form is defined for {data_type.simpleString()}")


def parse_month_day_year(text: Column) -> Column:
    """Parse a date such as ``1/5/2021`` or ``01/05/2021``. Return null for other formats and invalid dates."""
    year_first = F.regexp_replace(text, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    return F.when(
        is_full_match(text, r"\d\d?/\d\d?/(?!0000)\d{4}"), year_first.try_cast("date")
    )

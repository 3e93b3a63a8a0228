"""Safely quoted Spark SQL identifiers and literals, for expressions that read better as SQL than ``Column`` calls."""

import re
from datetime import datetime


def quote_identifier(name: str) -> str:
    """Quote a column or function name, escaping embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Build a string literal, using Unicode escapes for characters that could be parsed as SQL syntax."""
    return (
        "'" + re.sub(r"[^\w ./+-]", lambda match: f"\\U{ord(match[0]):08X}", text) + "'"
    )


def timestamp_literal(timestamp: datetime) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal from a naive datetime, independent of the session time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {timestamp}")
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"

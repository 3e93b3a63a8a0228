"""Extract values from JSON documents stored as variants. Type mismatches return null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallywharf.functions.parsing import parse_strictly

# Maps Spark variant types to JSON types. All other Spark types are JSON numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}


def get_value(
    document: Column | str, *steps: str | int, as_type: str = "variant"
) -> Column:
    """Extract the value at a path of case-sensitive keys and array indices.

    With ``as_type="string"``, strings are unchanged, JSON null becomes SQL null and other values become compact JSON.
    """
    path = "$" + "".join(
        f"[{step}]" if isinstance(step, int) else f'["{step}"]' for step in steps
    )
    return F.try_variant_get(document, path, as_type)


def get_array(document: Column | str, *steps: str | int) -> Column:
    """Extract a JSON array as ``array<variant>``."""
    return get_value(document, *steps, as_type="array<variant>")


def get_string(document: Column | str, *steps: str | int) -> Column:
    """Extract a JSON string. Numbers and other types return null instead of being cast."""
    is_string = F.schema_of_variant(get_value(document, *steps)) == "STRING"
    return F.when(is_string, get_value(document, *steps, as_type="string"))


def get_date(document: Column | str, *steps: str | int) -> Column:
    """Extract a valid yyyy-MM-dd date, using the proleptic Gregorian calendar."""
    return parse_strictly(get_value(document, *steps, as_type="string"), DateType())


def array_to_columns(
    document: Column | str, key: str, count: int, prefix: str
) -> list[Column]:
    """Extract the first ``count`` array elements as string columns named ``<prefix>_1``, ``<prefix>_2`` and so on."""
    return [
        get_value(document, key, index, as_type="string").alias(f"{prefix}_{index + 1}")
        for index in range(count)
    ]


def get_json_type(value: Column | str) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``; SQL null for a missing value."""
    type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    return F.when(
        F.isnotnull(value),
        F.coalesce(F.try_element_at(type_map, type_name), F.lit("number")),
    )

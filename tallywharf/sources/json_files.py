"""Read JSON files as schemaless documents: one per top-level array element, or one for any other top-level value.

Spark's parser handles most files, but it treats valid JSON that exceeds its limits as a syntax error and does not
preserve some edge-case values. Those files fall back to Python's parser, which has neither problem.
"""

import itertools
import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywharf.functions.evaluation import evaluate_once
from tallywharf.operators.flatten import flatten

# Spark's parser ignores trailing content after the first value. Parsing "[content,checksum]" detects this: the array
# has two elements and ends with the checksum only if the content is exactly one value.
_PARSE_WITH_CHECKSUM = (
    "try_parse_json(concat('[', content, ',', xxhash64(content), ']'))"
)
_CHECKSUM_MATCHES = "try_variant_get(sealed, '$[1]', 'bigint') = checksum AND variant_get(sealed, '$[2]', 'variant') IS NULL"
_UNWRAP_DOCUMENTS = "coalesce(try_variant_get(sealed, '$[0]', 'array<variant>'), array(variant_get(sealed, '$[0]', 'variant')))"

# Values that a variant may not represent exactly: 39 or more digits, three-digit exponents and unpaired surrogates.
_HIGH = r"\\u[dD][89abAB].."
_LOW = r"\\u[dD][c-fC-F].."
_FALLBACK_PARSE_PATTERN = (
    rf"(?=[\d\\])(?:\d{{39}}|\d[eE]\+?\d{{3}}|{_HIGH}(?!{_LOW})|(?<!{_HIGH}){_LOW})"
)

# A variant is limited to 128 MiB. Documents with more characters than this may not fit and are split into parts.
PART_CHARACTERS = 16 << 20
_UNLIMITED_PARSER_OPTIONS = {"mode": "FAILFAST"} | dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

_PART_METADATA_TYPE = pa.struct(
    {"doc_index": pa.int64(), "json_text": pa.string(), "skipped": pa.list_(pa.int64())}
)
_PARTS_TYPE = pa.list_(pa.struct({"text": pa.string(), "note": _PART_METADATA_TYPE}))
_PARTS_DDL = "array<struct<text string, note struct<doc_index bigint, json_text string, skipped array<bigint>>>>"
_SEPARATOR_PATTERN = re.compile(r"[ \t\r\n,:]*")


def parse_files(
    files: DataFrame,
    lists: Sequence[str] = (),
    max_part_chars: int = PART_CHARACTERS,
    keep_text: bool = True,
) -> DataFrame:
    """Replace each file's ``content`` with a ``documents`` array, which is null unless the whole file is valid JSON.

    ``lists`` gives the keys of nested arrays, outermost first. A document too large for a variant is split into parts
    along these arrays, with metadata for ``explode_documents`` in the added ``notes`` column. A valid document that
    still does not fit fails the job. If ``keep_text`` is false, the metadata omits ``json_text``, which avoids holding
    several copies of a large document in a task's memory.

    If an object has duplicate keys, the last value is used. Spark supports this only through a session-level setting,
    so this function enables it as a side effect.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    @F.arrow_udf(_PARTS_DDL)
    def parse_with_python(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                _split_file(raw.as_py(), lists, max_part_chars, keep_text)
                for raw in contents
            ],
            _PARTS_TYPE,
        )

    spark_parsed = files.select(
        "*", evaluate_once(sealed=_PARSE_WITH_CHECKSUM, checksum="xxhash64(content)")
    )
    needs_fallback = F.isnull("sealed") | F.col("content").rlike(
        _FALLBACK_PARSE_PATTERN
    )
    with_parts = spark_parsed.withColumn(
        "parts",
        parse_with_python(F.when(needs_fallback, F.col("content").cast("binary"))),
    )
    fallback_documents = F.transform(
        "parts", lambda part: _parse_unlimited(part["text"])
    )
    documents = F.coalesce(
        fallback_documents, F.when(F.expr(_CHECKSUM_MATCHES), F.expr(_UNWRAP_DOCUMENTS))
    )
    parsed = with_parts.withColumns(
        {"documents": documents, "notes": F.expr("coalesce(parts.note, array())")}
    )
    return parsed.drop("content", "sealed", "checksum", "parts")


def read_documents(
    files: DataFrame,
    value_col: str = "document",
    index_col: str = "doc_index",
    lists: Sequence[str] = (),
) -> DataFrame:
    """Return one row per document with its position in the file. Files with invalid JSON produce no rows."""
    return explode_documents(parse_files(files, lists), value_col, index_col)


def explode_documents(
    parsed: DataFrame,
    value_col: str = "document",
    index_col: str = "doc_index",
    keep_childless: bool = False,
) -> DataFrame:
    """Explode the output of ``parse_files`` into one row per document with its position in the file.

    Also adds ``json_text`` and ``skipped``, which are null for most documents. ``json_text`` is the raw document text
    when the variant may not match it exactly. A split document has one row per part, each with the document's
    structure but only a contiguous slice of its arrays. ``skipped`` holds that slice's offset at each nesting level.
    """
    # An inner flatten would add a filter on the array, and Spark would parse each file again to evaluate it.
    exploded = flatten(
        parsed,
        F.arrays_zip("documents", "notes"),
        "_part",
        index_col,
        keep_childless=True,
    )
    exploded = exploded if keep_childless else exploded.filter(F.isnotnull(index_col))
    metadata_cols = {
        name: F.col(f"_part.notes.{name}") for name in ("json_text", "skipped")
    }
    output_cols = {
        index_col: F.coalesce("_part.notes.doc_index", index_col),
        value_col: F.col("_part.documents"),
        **metadata_cols,
    }
    return exploded.withColumns(output_cols).drop("documents", "notes", "_part")


def extract_raw_member(json_col: str, key: str) -> Column:
    """Extract the raw JSON text of the value for ``key`` from a column of valid JSON objects."""

    @F.arrow_udf("string")
    def extract(texts: pa.Array) -> pa.Array:
        spans = (
            (text, text and _find_member_span(text, key)) for text in texts.to_pylist()
        )
        return pa.array([span and text[span] for text, span in spans], pa.string())

    return extract(json_col)


def _parse_unlimited(text: Column) -> Column:
    wrapped = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit("}")),
        "value variant",
        _UNLIMITED_PARSER_OPTIONS,
    )
    return F.coalesce(wrapped["value"], F.from_json(F.lit("null"), "variant"))


def _split_file(
    raw: bytes | None, lists: Sequence[str], max_chars: int, keep_text: bool
) -> list[tuple] | None:
    """Return a ``(text, metadata)`` pair per document or document part, or ``None`` if the file is not valid JSON."""
    if raw is None:
        return None
    try:
        content = raw.decode().strip(" \t\r\n")
        _build_validating_decoder().decode(content)
    except ValueError:
        return None
    except RecursionError:
        # Nested too deeply to parse. Unbalanced brackets prove the file invalid; otherwise it may be valid, so re-raise.
        without_strings = re.sub(r'"(?:[^"\\]++|\\.)*+"', "", content)
        if without_strings.count("[") + without_strings.count(
            "{"
        ) == without_strings.count("]") + without_strings.count("}"):
            raise
        return None
    documents = (
        [content[span] for span in _iter_value_spans(content, 0)]
        if content[0] == "["
        else [content]
    )
    return [
        (
            part,
            (index, text if keep_text and not any(offsets) else None, offsets or None),
        )
        for index, text in enumerate(documents)
        for part, offsets in _split_object(text, lists, max_chars)
    ]


def _split_object(
    text: str, lists: Sequence[str], max_chars: int
) -> Iterator[tuple[str, list[int]]]:
    """Yield ``(part, offsets)`` pairs, where each part is a copy of the object with a slice of its ``lists[0]`` array."""
    array_span = (
        _find_member_span(text, lists[0]) if lists and len(text) > max_chars else None
    )
    elements = (
        list(_iter_value_spans(text, array_span.start))
        if array_span and text[array_span.start] == "["
        else []
    )
    if not elements:
        yield text, []
        return
    prefix = text[: elements[0].start]
    suffix = text[elements[-1].stop :]
    start = 0
    for end in range(1, len(elements) + 1):
        if (
            end == len(elements)
            or elements[end].stop - elements[start].start > max_chars
        ):
            # Only a single-element slice can exceed the limit, in which case it is split recursively.
            for part, offsets in _split_object(
                text[elements[start].start : elements[end - 1].stop],
                lists[1:],
                max_chars,
            ):
                yield prefix + part + suffix, [start, *offsets]
            start = end


def _find_member_span(text: str, key: str) -> slice | None:
    pairs = itertools.batched(_iter_value_spans(text, 0), 2) if text[0] == "{" else ()
    return {
        json.loads(text[key_span]): value_span for key_span, value_span in pairs
    }.get(key)


def _iter_value_spans(text: str, open_bracket_index: int) -> Iterator[slice]:
    """Yield the span of each element of a valid array, or of each key and value of a valid object."""
    decoder = _build_validating_decoder()
    end = open_bracket_index + 1
    while text[(start := _SEPARATOR_PATTERN.match(text, end).end())] not in "]}":
        _, end = decoder.raw_decode(text, start)
        yield slice(start, end)


def _build_validating_decoder() -> json.JSONDecoder:
    """Build a decoder that validates syntax and discards most parsed values.

    ``parse_constant=int`` rejects NaN and Infinity, which are not valid JSON.
    """
    return json.JSONDecoder(
        object_pairs_hook=len, parse_int=len, parse_float=len, parse_constant=int
    )

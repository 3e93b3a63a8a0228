"""Line-level deduplication: remove exact and near duplicates of earlier lines in a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.llm.corpus import (
    document_key,
    has_word,
    join_distinct,
    pack_with_key,
    split_lines,
)
from tallywharf.llm.set_join import find_near_duplicate_ids
from tallywharf.operators.ordering import number_rows
from tallywharf.scratch import materialize, scratch_workspace


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, tile_side: int = 1 << 14
) -> DataFrame:
    """Remove lines whose Jaccard similarity to any earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by ``doc_id``, then by position in ``text``. An earlier line counts as a
    match even if it is itself removed. Lines are compared as word sets, with A to Z lowercased. The result is exact;
    ``tile_side`` only bounds task memory. Adds ``n_lines``, the number of input lines containing a word, and
    ``n_removed``, the number of lines removed.

    Lines without words are always kept, null texts stay null, and a text with all lines removed becomes empty. Null
    ids sort last. Rows with the same id are ordered by text hash; if the hashes also match, they are treated as one
    document and get the same result. Other columns pass through, but existing ``n_lines`` and ``n_removed`` columns
    are overwritten.
    """
    texts = docs.select(document_key().alias("key"), "text")
    with scratch_workspace(docs.sparkSession, "line-dedup") as store:
        first_occurrences = number_rows(
            store(_find_first_occurrences(texts), "originals"), ["key"], "document"
        )
        # Line ids combine the document and line numbers, so they increase in corpus order without sorting the lines.
        stride = first_occurrences.selectExpr(
            "1 + zeroifnull(max(array_max(originals)))"
        ).first()[0]
        line_sql = f"struct(document * {stride} + line AS id, lines[line] AS text)"
        split_texts = join_distinct(texts, first_occurrences).withColumn(
            "lines", split_lines("text")
        )
        lines = store(
            split_texts.selectExpr(f"inline(transform(originals, line -> {line_sql}))"),
            "lines",
        )

        duplicates = find_near_duplicate_ids(
            lines, threshold, store, tile_side
        ).groupBy(F.expr(f"id div {stride} AS document"))
        duplicates = duplicates.agg(
            F.expr(f"collect_set(int(id % {stride})) AS matches")
        )
        retained_lines = first_occurrences.join(
            duplicates, "document", "left"
        ).selectExpr(
            "key", "coalesce(array_except(originals, matches), originals) AS survivors"
        )
        retained_lines = materialize(retained_lines, "surviving-lines")
    return _rebuild_texts(pack_with_key(docs).join(retained_lines, "key", "left"))


def _find_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return ``originals`` for each ``key``: the indices of lines that contain a word and have not occurred earlier.

    This aggregation removes exact duplicates, so even a very frequent line enters the similarity join only once.
    """
    lines = texts.select(
        "key.*", F.posexplode(split_lines("text")).alias("line", "text")
    ).filter(has_word(F.col("text")))
    *key_cols, _ = position_cols = lines.columns[:-1]
    first_occurrences = (
        lines.groupBy(F.unhex(F.md5("text")))
        .agg(F.min(F.struct(*position_cols)).alias("first"))
        .select("first.*")
    )
    # Each document's lines are now spread across partitions, so partial aggregation before the shuffle would not help.
    by_document = (
        first_occurrences.repartition(*key_cols)
        .groupBy(*reversed(key_cols))
        .agg(F.collect_list("line").alias("originals"))
    )
    return by_document.select(F.struct(*key_cols).alias("key"), "originals")


def _rebuild_texts(df: DataFrame) -> DataFrame:
    """Rebuild the text of each ``row`` from its lines without words and those listed in ``survivors``."""
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, index: F.when(~has_word(line), index))
    )
    df = df.withColumns(
        {
            "lines": split_lines("row.text"),
            "survivors": F.expr("coalesce(survivors, array())"),
        }
    )
    df = df.withColumn("blanks", blank_indices)
    text = F.array_join(
        F.expr(
            "transform(sort_array(concat(survivors, blanks)), number -> lines[number])"
        ),
        "\n",
    )
    n_lines = F.expr("bigint(size(lines) - size(blanks))")
    n_removed = n_lines - F.size("survivors")
    fields = {
        "text": F.when(F.isnotnull("row.text"), text),
        "n_lines": n_lines,
        "n_removed": n_removed,
    }
    row = F.col("row")
    for name, value in fields.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")

"""Corpus table access and column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywharf.sources import filesystem
from tallywharf.sources.warehouse import table_path

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, source, n_chars) or ``embeddings`` (vec_id, embedding, label)."""
    return spark.read.parquet(filesystem.escape_glob(table_path(data_dir, name)))


def extract_words(text: Column | str) -> Column:
    """Return the words in ``text``, or an empty array if it is null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    """Check whether ``text`` contains a word. Testing the first character usually avoids decoding it for the regex."""
    return (F.ascii(text) > 0x20) | text.rlike(WORD_PATTERN)


def split_lines(text: Column | str) -> Column:
    """Split ``text`` on line feeds, treating null as empty."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def document_key(*extra_cols: str) -> Column:
    """Build a key for joining results back to their rows: ``doc_id`` plus a hash of ``text`` and ``extra_cols``.

    Keys sort by id with nulls last, and are never null themselves. Rows that share an id get different keys unless
    they are duplicates.
    """
    content_hash = F.xxhash64(
        *(
            part
            for name in ("text", *extra_cols)
            for part in (F.col(name), F.isnull(name))
        )
    )
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        content_hash.alias("content"),
    )


def pack_with_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each row's ``key``, with all its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(
        document_key(*extra_cols).alias("key"), F.struct("*").alias("row")
    )


def join_distinct(df: DataFrame, materialized_df: DataFrame) -> DataFrame:
    """Deduplicate ``df`` by ``key`` and join it to ``materialized_df``, using one shuffle with map-side deduplication."""
    # The fields of a materialized key are nullable. Cast up front, as a cast in the join would add a second shuffle.
    aligned_df = df.withColumn(
        "key", df["key"].cast(materialized_df.schema["key"].dataType)
    )
    return aligned_df.dropDuplicates(["key"]).join(materialized_df, "key")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)

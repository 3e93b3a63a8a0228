"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage but the last
preserves its input columns. See each underlying operator for how it handles nulls, empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywharf.functions.sql_text import quote_identifier
from tallywharf.llm.corpus import read_corpus_table
from tallywharf.llm.line_dedup import remove_repeated_lines
from tallywharf.llm.minhash_dedup import drop_near_duplicates
from tallywharf.llm.quality import drop_low_quality
from tallywharf.llm.queries import encode_and_decode, standard_mix
from tallywharf.scratch import materialize, scratch_workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop outliers and documents that fail the base quality rules, including null and empty documents."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute ``n_chars``. Drop documents that lose all their words as a result."""
    cleaned = remove_repeated_lines(_pack_extra_columns(docs, "doc_id", "text")).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    restored = cleaned.select("doc_id", "text", "rest.*").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    return restored.select(*map(quote_identifier, docs.columns))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80% five-word shingle overlap). Texts without words are all kept."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times according to the source mix, in shuffled order."""
    mixed = standard_mix(
        _pack_extra_columns(docs, "doc_id", "text", "source")
    ).documents
    return mixed.select("doc_id", "text", "source", "rest.*").select(
        *map(quote_identifier, docs.columns)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and compute digests of the token ids and decoded bytes. Null text produces no tokens."""
    return encode_and_decode(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_dedup", dedup_documents),
    ("source_mix", mix_documents),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, writing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with scratch_workspace(spark, "corpus-pipeline") as store:
        for name, stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _pack_extra_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` and pack the others into a ``rest`` struct to avoid collisions with operator output."""
    extra_cols = (
        quote_identifier(name) for name in docs.columns if name not in required_cols
    )
    return docs.select(*required_cols, F.struct(*extra_cols).alias("rest"))

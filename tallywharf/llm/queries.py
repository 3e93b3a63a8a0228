"""Queries that run each corpus operator with its production settings on a full table in ``data_dir``."""

import itertools
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywharf.llm import byte_bpe, secret_scan
from tallywharf.llm.class_model import score_texts, train_class_model
from tallywharf.llm.corpus import in_fold, read_corpus_table
from tallywharf.llm.embedding_dedup import cluster_embeddings
from tallywharf.llm.language_id import identify_languages, train_language_model
from tallywharf.llm.line_dedup import remove_repeated_lines
from tallywharf.llm.minhash_dedup import cluster_near_duplicates
from tallywharf.llm.mixing import MixResult, mix_sources
from tallywharf.llm.quality import evaluate_quality
from tallywharf.llm.token_files import read_token_files, write_token_files
from tallywharf.scratch import scratch_path


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a digest of those spans, and all spans as ``kind:start:end``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    credentials = (
        secret_scan.generate_synthetic_credentials()
        | secret_scan.sample_corpus_credentials(docs)
    )
    scanned = secret_scan.scan_secrets(
        docs, secret_scan.train_secret_model(docs, credentials)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        F.sha2(format_spans(filter_spans(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that share at least 80% of their words with an earlier corpus line."""
    cleaned = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at a cosine similarity threshold of 0.9, its cluster, and whether it is kept."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), cosine=0.9
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's location, length and checksum."""
    output_dir = scratch_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, _tokenizer_file("byte_bpe_50k.json", tokenizer_dir), output_dir, end_id=2
    )
    return read_token_files(spark, output_dir).drop("token_ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it fails the base rules, and whether it is kept."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    return encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 0.85 Jaccard similarity over three-word shingles and flag the ones to keep."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.85
    ).drop("key")


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability, with a seventh of the documents ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words ``standard_mix`` samples from each document, with its source's size and target."""
    return standard_mix(read_corpus_table(spark, data_dir, "documents")).report


def standard_mix(docs: DataFrame) -> MixResult:
    """Resample the corpus to 150%, cycling source weights through 3, 1 and 2 and using each document at most twice."""

    def cycle_weights(sources: list[str | None]) -> list[int]:
        return list(itertools.islice(itertools.cycle((3, 1, 2)), len(sources)))

    return mix_sources(docs, cycle_weights, volume=1.5, most_epochs=2)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's packed ``token_ids``, token count, and digests of the IDs and decoded bytes."""
    vocabulary = byte_bpe.read_ranks(
        _tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return byte_bpe.encode(docs, vocabulary, packed=True, round_trip=True).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)

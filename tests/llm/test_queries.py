"""Tests for the queries and pipeline on the sample corpus, using SQL and brute-force references."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallywharf.llm import queries, queries_sql
from tallywharf.scratch import materialize
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus_df
from tests.support import to_multiset, sample_dir, write_parquet

pytestmark = pytest.mark.usefixtures("scalable_writes")

DATA_DIR = sample_dir("sf0.001")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def documents():
    return pq.read_table(f"{DATA_DIR}/documents.parquet").sort_by("doc_id")


@pytest.fixture(scope="module")
def texts(documents):
    return dict(
        zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="module")
def encode():
    return brute_force.load_tiktoken_encoding(
        brute_force.tokenizer_file("byte_bpe_50k.tiktoken")
    ).encode_ordinary


def sha256(data) -> str:
    return hashlib.sha256(data).hexdigest()


def is_held_out(doc_id: int, folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == 2


def test_secret_spans(spark, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = brute_force.rule_spans(text)
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        kind_counts = Counter(kind for kind, *_ in spans)
        expected.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                sha256(spans_str.encode()),
                spans_str,
            )
        )
    assert to_multiset(queries.secret_spans(spark, DATA_DIR)) == to_multiset(expected)


def test_line_dedup(spark, texts):
    deduped_df = queries.line_dedup(spark, DATA_DIR).select("doc_id", "text")
    assert dict(deduped_df.collect()) == brute_force.without_repeated_lines(texts, 0.8)


def test_embedding_dedup(spark):
    table = pq.read_table(f"{DATA_DIR}/embeddings.parquet")
    vectors = np.array(table["embedding"].to_pylist())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = zip(
        table["vec_id"].to_pylist(),
        (vectors @ vectors.T >= 0.9).sum(axis=1) - 1,
        strict=True,
    )
    assert to_multiset(
        queries.embedding_dedup(spark, DATA_DIR).select("vec_id", "n_links")
    ) == to_multiset(expected)


def test_language_id(spark, documents):
    rows = zip(
        sorted(queries.language_id(spark, DATA_DIR).collect()),
        documents["lang"].to_pylist(),
        strict=True,
    )
    held_out_correct = {
        row.doc_id: row.lang_pred == lang for row, lang in rows if row.held_out
    }
    assert list(held_out_correct) == [
        doc_id for doc_id in documents["doc_id"].to_pylist() if is_held_out(doc_id, 4)
    ]
    assert np.mean(list(held_out_correct.values())) >= 0.95


def test_token_file_index(spark, texts, encode):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(queries.token_file_index(spark, DATA_DIR)) == to_multiset(
        expected
    )


def test_bpe_round_trip(spark, texts, encode):
    assert to_multiset(queries.bpe_round_trip(spark, DATA_DIR)) == to_multiset(
        (
            doc_id,
            len(encode(text)),
            sha256(np.array(encode(text), "<u4")),
            sha256(text.encode()),
        )
        for doc_id, text in texts.items()
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.quality_verdicts, queries_sql.TEXT_STATISTICS, id="quality"
        ),
        pytest.param(
            queries.minhash_dedup, queries_sql.NEAR_DUPLICATE_GROUPS, id="minhash"
        ),
    ],
)
def test_matches_reference_sql(spark, documents, query, sql):
    expected = duckdb.connect().register("documents", documents).sql(sql)
    assert to_multiset(query(spark, DATA_DIR).select(expected.columns)) == to_multiset(
        expected.fetchall()
    )


def test_class_model_scores(spark, texts):
    train_texts = [text for doc_id, text in texts.items() if not is_held_out(doc_id, 7)]
    rows = sorted(queries.class_model_scores(spark, DATA_DIR).collect())
    for row, expected in zip(
        rows, brute_force.unigram_scores(train_texts, texts.values()), strict=True
    ):
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_source_mix(spark, documents):
    rows = zip(
        sorted(queries.source_mix(spark, DATA_DIR).collect()),
        documents["source"].to_pylist(),
        strict=True,
    )
    by_source = {}
    for row, source in rows:
        by_source.setdefault(source, []).append(row)
    first_rows = [source_rows[0] for _, source_rows in sorted(by_source.items())]
    assert sum(row.target for row in first_rows) == pytest.approx(
        1.5 * sum(row.source_size for row in first_rows)
    )
    words_per_weight = [
        row.target / (3, 1, 2)[i % 3]
        for i, row in enumerate(first_rows)
        if row.target < 2 * row.source_size
    ]
    assert max(words_per_weight) == pytest.approx(min(words_per_weight))
    for source_rows in by_source.values():
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) < max(
            row.size for row in source_rows
        )


def test_each_pipeline_stage_takes_effect(spark, documents, encode):
    rows = [tuple(row.values()) for row in documents.to_pylist()]
    # A copy with different line breaks is missed by line dedup but caught by document dedup.
    longest_doc_words = max(
        (
            row[1]
            for row in rows
            if brute_force.text_statistics(row[1])[2:] == (0, 0, 0)
        ),
        key=len,
    ).split()
    rewrapped = "\n".join(
        " ".join(longest_doc_words[start : start + 29])
        for start in range(0, len(longest_doc_words), 29)
    )
    rows += [*rows[:5], (9000, rewrapped, "en", "src0", 0), (None,) * 5]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 9001)
    ]
    stage_dfs = [make_corpus_df(spark, rows, SCHEMA)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], DATA_DIR), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    filtered, line_deduped, doc_deduped, mixed = (
        df.select("doc_id", "text").collect() for df in stage_dfs[1:-1]
    )
    assert (
        0.7 * len(rows) < len(filtered) < len(rows)
        and not {9001, 9002, 9003} & dict(filtered).keys()
    )
    expected = brute_force.without_repeated_lines(dict(filtered), 0.8)
    assert dict(line_deduped) == {
        doc_id: text for doc_id, text in expected.items() if text.split()
    }
    assert stage_dfs[2].filter("n_chars <> length(text)").isEmpty()
    clusters = brute_force.near_duplicate_groups(dict(line_deduped), 5, 0.8)
    assert sorted(doc_id for doc_id, _ in doc_deduped) == sorted(
        doc_id for doc_id, *_, is_kept in clusters if is_kept
    )
    assert 9000 in dict(line_deduped) and 9000 not in dict(doc_deduped)
    assert set(mixed) <= set(doc_deduped) and set(Counter(mixed).values()) == {1, 2}
    assert to_multiset(stage_dfs[-1].select("doc_id", "token_ids")) == to_multiset(
        (doc_id, np.array(encode(text), "<u4").tobytes()) for doc_id, text in mixed
    )


def test_pipeline_on_empty_table(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", [], SCHEMA)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

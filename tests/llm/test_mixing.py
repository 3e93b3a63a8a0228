"""Tests for target allocation, tree-based quota splitting and source mixing."""

import random
from collections import Counter

import numpy as np
import pytest

from tallywharf.llm.mixing import mix_sources, allocate_by_weight, split_quotas
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus_df
from tests.support import to_multiset

SCHEMA = "doc_id bigint, text string, source string"


def test_allocation_redistributes_excess_above_caps():
    assert allocate_by_weight(60, [3, 1, 2], [100, 100, 100]) == [30, 10, 20]
    assert allocate_by_weight(60, [3, 1, 2, 0], [6, 100, 30, 100]) == [6, 24, 30, 0]
    assert allocate_by_weight(60, [1, 1], [0, 20]) == [0, 20]
    with pytest.raises(ValueError, match="negative"):
        allocate_by_weight(1, [-1], [1])


def test_split_quotas_is_exact_and_matches_random_shuffle_variance():
    quotas = np.array([30_000, 0, 9_990, 15])
    _, shard_quotas, offsets = map(
        np.array,
        zip(*split_quotas(quotas, 40, seed=0, wanted=range(2000)), strict=True),
    )
    assert shard_quotas.sum(axis=0).tolist() == quotas.tolist() and shard_quotas.sum(
        axis=1
    ).tolist() == [40] * 1000 + [5]
    assert (offsets == shard_quotas.cumsum(axis=0) - shard_quotas).all()
    assert shard_quotas[:-1, 0].var() == pytest.approx(40 * 0.75 * 0.25, rel=0.15)
    ((_, single_shard_quotas, _),) = split_quotas(
        quotas, 40, seed=0, wanted=range(617, 618)
    )
    assert single_shard_quotas.tolist() == shard_quotas[617].tolist()


def test_mix_meets_source_targets_and_is_deterministic(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["web", "books", "Code", None, "unwanted"], [50, 25, 2, 20, 3], k=2000
    )
    rows = [
        (doc_id, "word " * rng.choice([1, 5, 20, 40]), source)
        for doc_id, source in enumerate(sources)
    ]
    weights = {"web": 1, "books": 2, "Code": 3, None: 1}
    docs_df = make_corpus_df(spark, rows, SCHEMA)
    mix, rerun = (
        mix_sources(df, weights, block_words=64, shard_blocks=50)
        for df in (docs_df, docs_df.repartition(5))
    )

    source_sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    report = mix.report.collect()
    for row in report:
        assert row.size == len(rows[row.doc_id][1].split()) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        source_sizes[sources[row.doc_id]] += row.size
        sampled_sizes[sources[row.doc_id]] += row.taken
        targets[sources[row.doc_id]] = row.target
    words_per_weight = (source_sizes.total() - 2 * source_sizes["Code"]) / 4
    assert targets == {
        "web": words_per_weight,
        "books": 2 * words_per_weight,
        "Code": 2 * source_sizes["Code"],
        None: words_per_weight,
        "unwanted": 0,
    }
    assert sampled_sizes == pytest.approx(targets, abs=20)
    assert all(row.source_size == source_sizes[sources[row.doc_id]] for row in report)

    mixed_rows, rerun_rows = (
        sorted(result.documents.collect(), key=lambda row: row.shard)
        for result in (mix, rerun)
    )
    assert mixed_rows == rerun_rows and mix.documents.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        {row.doc_id: row.taken // row.size for row in report}
    )
    assert {row.source for row in mixed_rows[:60]} >= {
        "web",
        "books",
        None,
    } and mixed_rows[-1].shard >= 9


def test_edge_case_rows_and_positional_weights(spark):
    rows = [(None, text, "é") for text in EDGE_CASE_TEXTS * 2] + [
        (1, "a b", "z"),
        (1, "a b", None),
        (2, None, "Z"),
    ]
    seen_sources = []
    mix = mix_sources(
        make_corpus_df(spark, rows, SCHEMA),
        lambda names: seen_sources.extend(names) or [1] * len(names),
        volume=5,
    )
    assert seen_sources == ["Z", "z", "é", None]
    sizes = [(doc_id, len(brute_force.words(text))) for doc_id, text, _ in rows]
    assert to_multiset(mix.report.select("doc_id", "size", "taken")) == to_multiset(
        (doc_id, size, 2 * size) for doc_id, size in sizes
    )
    non_blank_rows = [row for row in rows if brute_force.words(row[1])]
    assert to_multiset(mix.documents.select("doc_id", "text", "source")) == to_multiset(
        non_blank_rows * 2
    )


def test_duplicate_rows_are_sampled_individually_and_spread_across_shards(spark):
    rows = [(None, "a b c d", "web", {"mirror": mirror}) for mirror in (1, 1, 2)] * 200
    rows += [(doc_id, "e f g h", "books", None) for doc_id in range(600)]
    docs_df = make_corpus_df(spark, rows, f"{SCHEMA}, origin map<string, int>")
    mix = mix_sources(docs_df, {"web": 3, "books": 1}, block_words=16, shard_blocks=30)
    report = mix.report.filter("doc_id IS NULL").collect()
    assert (
        len(report) == 600
        and sum(row.taken for row in report) == report[0].target == 3600
    )
    mixed_rows = mix.documents.collect()
    assert list(Counter(row.shard for row in mixed_rows).values()) == [120] * 10
    assert Counter(
        row.origin["mirror"] for row in mixed_rows if row.origin
    ) == pytest.approx({1: 600, 2: 300}, abs=30)


def test_empty_table(spark):
    mix = mix_sources(make_corpus_df(spark, [], SCHEMA), {})
    assert mix.documents.collect() == mix.report.collect() == []

"""Tests for the helpers shared by the LLM operators."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywharf.llm.batches import rebatch_by_size, rebatch_by_key, window_pairs
from tallywharf.llm.corpus import join_distinct, pack_with_key
from tallywharf.llm.counting import count_keys_dense
from tallywharf.llm.tiles import split_into_tiles
from tallywharf.llm.words import split_chunks, split_words
from tallywharf.scratch import materialize
from tallywharf.session import override_settings
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus_df
from tests.support import to_multiset, make_df, physical_plan

texts_strategy = st.lists(
    st.none()
    | st.sampled_from(EDGE_CASE_TEXTS[:-1])
    | st.text("aB \n\t\x00é ", max_size=40),
    max_size=6,
)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(texts_strategy)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [brute_force.words(text, lower=True) for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    pairs = set(zip(itertools.chain(*expected), words.hashes(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@hypothesis_settings
@given(texts_strategy)
def test_chunks_concatenate_to_original_texts(texts):
    chunks = split_chunks(pa.array(texts, pa.string()))
    ordered_chunks = chunks.distinct.take(chunks.order).to_pylist()
    joined = [
        b"".join(ordered_chunks[start:end]).decode()
        for start, end in itertools.pairwise(chunks.offsets)
    ]
    assert joined == [text or "" for text in texts]


@hypothesis_settings
@given(st.lists(st.integers(-3, 3)), st.integers(1, 5))
def test_rebatching_preserves_rows_and_key_groups(keys, batch_rows):
    table = pa.table(
        {
            "key": pa.array(sorted(keys), pa.int64()),
            "text": pa.array(["x" * 20] * len(keys), pa.string()),
        }
    )
    key_batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_rows), "key")
    ]
    assert list(itertools.chain(*key_batches)) == sorted(keys)
    assert sum(len(set(batch)) for batch in key_batches) == len(set(keys))
    size_batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_size(table.to_batches(batch_rows), "text", size=100)
    ]
    assert size_batches == list(map(list, itertools.batched(sorted(keys), 3)))


def test_window_pairs_yields_bounded_batches():
    batches = list(
        window_pairs(
            np.array([7, 8, 9]), np.array([0, 5, 2]), np.array([3, 5, 4]), at_once=2
        )
    )
    assert len(batches) > 1
    assert np.hstack(batches).T.tolist() == [[7, 0], [7, 1], [7, 2], [9, 2], [9, 3]]


@pytest.mark.parametrize("tasks", ["8", "1024"], ids=["one-level", "salted"])
def test_counts_are_exact_across_tasks(spark, tasks):
    keys = random.Random(0).choices(range(700), k=3000)
    docs_df = make_corpus_df(spark, enumerate(map(str, keys)))
    with override_settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        counts = count_keys_dense(
            docs_df, lambda batch: batch.cast("int64").to_numpy(), 700
        )
    assert counts.tolist() == np.bincount(keys, minlength=700).tolist()


def test_join_distinct_deduplicates_without_extra_shuffle(spark):
    packed_df = pack_with_key(
        make_corpus_df(spark, [(None, "a"), (1, "a"), (1, "b")] * 5)
    )
    keys_df = materialize(
        packed_df.filter("row.text = 'a'").select("key").distinct(), "keys"
    )
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_distinct(packed_df, keys_df).select("row.doc_id", "row.text")
        assert physical_plan(joined_df).count("Exchange hashpartitioning") == 2
    assert to_multiset(joined_df) == to_multiset([(None, "a"), (1, "a")])


def test_bounded_tiles_cover_each_probe_target_pair_once(spark):
    entries = [(1, entry_id, entry_id % 3 == 0) for entry_id in range(90)] + [
        (2, 90, True),
        (3, 91, False),
        (3, 92, False),
    ]
    tile_rows = split_into_tiles(
        make_df(spark, entries, "bucket bigint, id bigint, probes boolean"), side=10
    ).collect()
    pairs = [
        (a.id, b.id)
        for a in tile_rows
        for b in tile_rows
        if a.tile == b.tile and a.is_probe and b.is_target
    ]
    assert sorted(pairs) == list(itertools.product(range(0, 90, 3), range(90)))
    assert max(Counter(row.tile for row in tile_rows).values()) < 40

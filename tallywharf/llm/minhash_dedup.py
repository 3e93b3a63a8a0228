"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each document gets a few small bands of
minhashes, each hashed to a half key, and every pair of half keys forms one table's key: 17 bands of 4 minhashes cover
136 tables that would otherwise need 1,088 minhashes (Andoni and Indyk, "Efficient algorithms for substring near
neighbor problem", SODA 2006). A key collision only produces a candidate pair, which is verified on the full shingle
sets before it becomes an edge.

Clustering needs only connected components, not all pairwise comparisons. Identical sets are deduplicated up front, and
each remaining set is first compared with the representative of one of its buckets. After that, only sets in different
components are compared, in tiles of bounded size, and each tile emits only the edges that merge two components.
"""

import functools
import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.llm.batches import rebatch_by_size, columns, run_starts
from tallywharf.llm.corpus import document_key, join_distinct, pack_with_key
from tallywharf.llm.jaccard import are_similar, as_ratio, verify_pairs, shingle_set
from tallywharf.llm.tiles import split_into_tiles, map_tiles
from tallywharf.llm.words import mix_bits, split_words
from tallywharf.operators.graph import connected_components
from tallywharf.operators.skew import lookup_join
from tallywharf.scratch import Materializer, materialize, scratch_workspace

HASHES_PER_BAND = 4

# Fixed overhead per set, measured in shingles, so that tiles of very small sets also stay bounded.
_SHINGLES_PER_ENTRY = 128

_SKETCH_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "halves": pa.list_(pa.int64())}
)


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-4,
    tile_shingles: int = 1 << 18,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``key`` per row.

    Each text is represented as a set of ``width``-word shingles, with A to Z lowercased; shorter texts form a single
    shingle. Two texts are connected if their Jaccard similarity is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component, and that row is marked ``kept``. A pair exactly at the threshold is missed
    with probability at most ``false_negative_rate``, and more similar pairs far less often. ``tile_shingles`` only
    bounds task memory.

    Null texts and texts without words never match and are always kept. Null ids sort last. Rows with the same id are
    distinguished by text hash; if the hashes also match, they get the same result. Other columns are ignored.
    """
    ratio = as_ratio(threshold)
    texts = docs.select(document_key().alias("key"), "text")
    sketch_fn = functools.partial(
        _sketch_texts,
        width=width,
        collections=compute_num_bands(threshold, false_negative_rate),
    )
    schema = f"key {texts.dtypes[0][1]}, n_shingles bigint, digest binary, halves array<bigint>"
    with scratch_workspace(docs.sparkSession, "near-dedup") as store:
        sketches = store(texts.mapInArrow(sketch_fn, schema), "sketches")
        sketch_aggs = (F.first(name).alias(name) for name in ("n_shingles", "halves"))
        distinct_sets = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("key").alias("key"), *sketch_aggs)
        )
        distinct_sets = store(
            distinct_sets.withColumn("id", F.monotonically_increasing_id()), "sets"
        )
        entries = store(_assign_lsh_buckets(distinct_sets, store), "entries")
        candidates = distinct_sets.join(entries.select("id").distinct(), "id").select(
            "id", "key"
        )
        candidates = store(
            lookup_join(texts, candidates, ["key"])
            .dropDuplicates(["key"])
            .select("id", "text"),
            "involved",
        )
        components = connected_components(
            _find_verified_links(
                entries, candidates, width, ratio, tile_shingles, store
            )
        )

        members = _assign_components(distinct_sets, components).select(
            "digest", "key", "component"
        )
        canonical_keys = members.groupBy("component").agg(F.min("key").alias("first"))
        canonical_keys = lookup_join(members, canonical_keys, ["component"]).select(
            "digest", "first"
        )
        clusters = lookup_join(sketches, canonical_keys, ["digest"], "left").withColumn(
            "first", F.coalesce("first", "key")
        )
        result_exprs = ("first.doc_id AS component_id", "first = key AS kept")
        return materialize(
            clusters.selectExpr("key.doc_id", "n_shingles", *result_exprs, "key"),
            "near-duplicates",
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, per ``cluster_near_duplicates`` cluster. Identical rows are kept once."""
    canonical_keys = (
        cluster_near_duplicates(docs, width, threshold)
        .filter("kept")
        .select("key")
        .distinct()
    )
    return join_distinct(pack_with_key(docs), canonical_keys).select("row.*")


def compute_num_bands(threshold: float, false_negative_rate: float) -> int:
    """Return the minimum number of bands that meets ``false_negative_rate`` for sets with similarity ``threshold``.

    A pair is missed when fewer than two of its bands match.
    """
    match_prob = threshold**HASHES_PER_BAND
    for n_bands in range(2, 257):
        if (1 - match_prob) ** n_bands + n_bands * match_prob * (1 - match_prob) ** (
            n_bands - 1
        ) <= false_negative_rate:
            return n_bands
    raise ValueError(f"a threshold of {threshold} is too low to be found by banding")


def _assign_lsh_buckets(distinct_sets: DataFrame, store: Materializer) -> DataFrame:
    """Return one row per ``bucket`` and set ``id``, with the number of hash ``tables`` that assigned the set to it.

    A half key unique to one set can't be part of a shared table key, so most sets are pruned before keys are built.
    Near duplicates collide in many tables, so the sets sharing a table key are assigned to a representative: the set
    with the most frequent half keys. All keys with the same representative form one bucket, identified by its id.
    """
    half_keys = distinct_sets.selectExpr("id", "n_shingles", "explode(halves) AS half")
    shared_half_keys = lookup_join(
        half_keys, half_keys.groupBy("half").count().filter("count > 1"), ["half"]
    )
    shared_half_keys = shared_half_keys.groupBy("id", "n_shingles").agg(
        F.sort_array(F.collect_list("half")).alias("halves"),
        F.sum("count").alias("typical"),
    )
    shared_half_keys = store(
        shared_half_keys.filter("size(halves) > 1"), "shared-halves"
    )
    entries = (
        shared_half_keys.selectExpr("*", "posexplode(halves) AS (position, first)")
        .selectExpr("*", "explode(slice(halves, position + 2, size(halves))) AS second")
        .selectExpr(
            "id", "n_shingles", "typical", "xxhash64(first, second) AS table_key"
        )
    )
    table_keys = entries.groupBy("table_key").agg(
        F.count("*").alias("size"), F.expr("max((typical, id)).id AS bucket")
    )
    bucketed = lookup_join(entries, table_keys.filter("size > 1"), ["table_key"])
    return bucketed.groupBy("bucket", "id", "n_shingles").agg(
        F.count("*").alias("tables")
    )


def _find_verified_links(
    entries: DataFrame,
    texts: DataFrame,
    width: int,
    ratio: Fraction,
    tile_shingles: int,
    store: Materializer,
) -> DataFrame:
    """Return enough verified (``id``, ``other``) edges to connect all similar sets that share a bucket."""
    representative_pairs = (
        entries.filter("id <> bucket")
        .groupBy("id")
        .agg(F.max_by("bucket", "tables").alias("other"))
    )
    representative_edges = store(
        verify_pairs(representative_pairs, texts, width, ratio), "hub-links"
    )
    unresolved = store(
        _find_unresolved_buckets(_assign_components(entries, representative_edges)),
        "mixed",
    )
    tiles = split_into_tiles(
        unresolved, tile_shingles, weight=f"n_shingles + {_SHINGLES_PER_ENTRY}"
    ).join(texts, "id")
    link_fn = functools.partial(_link_tiles, width=width, ratio=ratio)
    return representative_edges.union(
        map_tiles(tiles, link_fn, "id bigint, other bigint")
    )


def _assign_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``id``, defaulting to the id itself."""
    labelled = df.join(components.toDF("id", "component"), "id", "left")
    return labelled.withColumn("component", F.coalesce("component", "id"))


def _find_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Return the entries of multi-component buckets, flagging those outside the largest component as ``probes``."""
    component_sizes = entries.groupBy("bucket", "component").count()
    # Break ties by component id so that task retries are deterministic.
    largest_component = F.expr("max((count, component)).component AS largest")
    bucket_stats = component_sizes.groupBy("bucket").agg(
        largest_component, F.count("*").alias("kinds")
    )
    unresolved = lookup_join(entries, bucket_stats.filter("kinds > 1"), ["bucket"])
    return unresolved.selectExpr(
        "bucket", "id", "n_shingles", "component", "component <> largest AS probes"
    )


def _sketch_texts(
    batches: Iterator[pa.RecordBatch], width: int, collections: int
) -> Iterator[pa.RecordBatch]:
    seeds = mix_bits(np.arange(1, collections * HASHES_PER_BAND + 1, dtype=np.uint64))
    for batch in rebatch_by_size(batches, "text"):
        words = split_words(batch["text"])
        sketches = [
            _compute_sketch(hashes, width, seeds)
            for hashes in np.split(words.hashes(), words.offsets[1:-1])
        ]
        yield pa.RecordBatch.from_pylist(sketches, _SKETCH_SCHEMA).add_column(
            0, "key", batch["key"]
        )


def _compute_sketch(words: np.ndarray, width: int, seeds: np.ndarray) -> dict:
    """Return the size, digest and half keys of the shingle set built from the word hashes in ``words``."""
    if not len(words):
        return {"n_shingles": 0}
    shingles = words
    for shift in range(1, min(width, len(words))):
        shingles = mix_bits(shingles[:-1]) + words[shift:]
    shingles = np.sort(mix_bits(shingles))
    shingles = shingles[run_starts(shingles)]

    multipliers = seeds.astype(np.uint32)[:, None] | 1
    values = (shingles >> 32).astype(np.uint32)
    chunk_minima = (
        (multipliers * values[start : start + 2048]).min(axis=1)
        for start in range(0, len(values), 2048)
    )
    half_keys = (
        mix_bits(functools.reduce(np.minimum, chunk_minima) + seeds)
        .reshape(-1, HASHES_PER_BAND)
        .sum(axis=1)
    )
    return {
        "n_shingles": len(shingles),
        "digest": xxhash.xxh3_128_digest(shingles),
        "halves": half_keys.view(np.int64),
    }


def _link_tiles(
    batch: pa.RecordBatch, width: int, ratio: Fraction
) -> Iterator[pa.RecordBatch]:
    offsets = [*np.flatnonzero(run_starts(batch["tile"].to_numpy())), len(batch)]
    edges = [
        edge
        for start, end in itertools.pairwise(offsets)
        for edge in _link_tile(batch[start:end], width, ratio)
    ]
    yield pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["id", "other"]
    )


def _link_tile(
    tile: pa.RecordBatch, width: int, ratio: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield a verified edge each time a probe merges two components within the tile."""
    ids, sizes, is_probe, is_target = columns(
        tile, "id", "n_shingles", "is_probe", "is_target"
    )
    components = tile["component"].to_numpy().copy()
    sets = [
        shingle_set(text, width) for text in tile["text"].cast(pa.binary()).to_pylist()
    ]
    signatures = _compute_parity_signatures(sets, words=1 + int(sizes.mean()) // 8)
    max_distance_ratio = (1 - ratio) / (1 + ratio)
    for probe in np.flatnonzero(is_probe):
        max_distances = (
            (sizes[probe] + sizes)
            * max_distance_ratio.numerator
            // max_distance_ratio.denominator
        )
        candidates = np.flatnonzero(
            is_target
            & (components != components[probe])
            & (abs(sizes - sizes[probe]) <= max_distances)
        )
        hamming_distances = np.bitwise_count(
            signatures[candidates] ^ signatures[probe]
        ).sum(axis=1)
        for candidate in candidates[hamming_distances <= max_distances[candidates]]:
            if components[candidate] != components[probe] and are_similar(
                sets[probe], sets[candidate], ratio
            ):
                components[components == components[candidate]] = components[probe]
                yield ids[probe], ids[candidate]


def _compute_parity_signatures(sets: list[set], words: int) -> np.ndarray:
    """Return a bit signature for each set, in which each element toggles one bit.

    The Hamming distance between two signatures is a lower bound on the size of the sets' symmetric difference.
    """
    signatures = np.zeros((len(sets), words), np.uint64)
    for signature, elements in zip(signatures, sets, strict=True):
        hashes = np.fromiter(map(hash, elements), np.int64, len(elements)).view(
            np.uint64
        )
        np.bitwise_xor.at(signature, (hashes >> 6) % words, 1 << (hashes & 63))
    return signatures

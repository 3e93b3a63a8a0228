"""Near-duplicate embedding detection: generate candidates from binary codes, then verify them on the full vectors.

The hash tables hold only codes. A pair becomes a candidate in the first table where its keys collide, provided its full
codes are within the Hamming radius. Vectors are then shuffled only to the tiles where they have a candidate. Candidate
pairs are never shuffled: each tile emits a link count per vector and just enough edges to preserve its components.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.llm.batches import (
    binary_array,
    columns,
    matrix,
    raw_bytes,
    window_pairs,
)
from tallywharf.llm.binary_codes import Quantiser, rescale_rows, train_quantiser
from tallywharf.llm.tiles import split_into_tiles, map_tiles
from tallywharf.operators.graph import connected_components
from tallywharf.operators.skew import lookup_join
from tallywharf.scratch import Materializer, materialize, scratch_workspace

_IS_VALID_EMBEDDING = (
    "coalesce(forall(embedding, value -> abs(double(value)) < double('inf'))"
    " AND exists(embedding, value -> value <> 0), false)"
)
_MIN_KEY_BITS = 16
_COLLISIONS_PER_BUCKET = 256


def cluster_embeddings(
    vectors: DataFrame,
    cosine: float = 0.9,
    recall: float = 0.97,
    sample_size: int = 4096,
    tile_side: int = 512,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Rows are linked if the double-precision cosine similarity of their ``embedding`` is at least ``cosine``; there are
    no false positives. ``n_links`` counts a row's direct links, ``component_id`` is the smallest id in its connected
    component, and ``kept`` marks the row with that id. The quantiser is trained on at most ``sample_size`` vectors, and
    every row is indexed. Pairs exactly at the threshold are found with a probability of about ``recall``, and more
    similar pairs almost always. ``tile_side`` only bounds task memory.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, are never linked. Neither are
    vectors of different dimensions. Duplicate rows are linked to each other. ``component_id`` is null only if every id
    in the component is null. Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding")
    valid_df = vectors.filter(_IS_VALID_EMBEDDING)
    clusters = vectors.filter(f"NOT {_IS_VALID_EMBEDDING}").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    with scratch_workspace(vectors.sparkSession, "embedding-dedup") as store:
        distinct_df = valid_df.groupBy("embedding").agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        )
        distinct_df = store(
            distinct_df.withColumn("id", F.monotonically_increasing_id()), "distinct"
        )
        if n_distinct := distinct_df.count():
            key_bits = max(
                _MIN_KEY_BITS, (n_distinct // _COLLISIONS_PER_BUCKET).bit_length()
            )
            quantiser = train_quantiser(
                _sample_vectors(distinct_df, n_distinct, sample_size),
                cosine,
                recall,
                key_bits,
            )
            linked_df = store(
                _link_similar_vectors(distinct_df, quantiser, cosine, tile_side, store),
                "linked",
            )
            labelled_df = lookup_join(
                valid_df, _assign_components(distinct_df, linked_df), ["embedding"]
            ).select(*clusters.columns)
            clusters = clusters.union(materialize(labelled_df, "embedding-groups"))
    return clusters.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _sample_vectors(distinct_df: DataFrame, n_distinct: int, size: int) -> np.ndarray:
    """Sample at most ``size`` vectors by hash and keep those with the most common dimension."""
    hashed_df = distinct_df.select(
        "embedding",
        ((F.xxhash64("embedding") / 2.0**64 + 0.5) * n_distinct).alias("turn"),
    )
    sample = (
        hashed_df.filter(F.col("turn") <= size + 50)
        .orderBy("turn")
        .limit(size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    lengths = sample.value_lengths()
    return matrix(sample.filter(pc.equal(lengths, pc.mode(lengths)[0]["mode"])))


def _link_similar_vectors(
    distinct_df: DataFrame,
    quantiser: Quantiser,
    cosine: float,
    tile_side: int,
    store: Materializer,
) -> DataFrame:
    """Return one row per tile and linked vector: its ``id``, and its link count and component ``root`` in that tile."""
    encode = functools.partial(_encode, quantiser=quantiser)
    schema = "id bigint, code binary, keys array<bigint>, length int"
    encoded_df = store(
        distinct_df.select("id", "embedding").mapInArrow(encode, schema), "codes"
    )
    entries = encoded_df.selectExpr(
        "id", "length", "posexplode(keys) AS (table, key)"
    ).selectExpr(
        "xxhash64(length, table, key) AS bucket", "id", "table", "true AS probes"
    )
    tiles = split_into_tiles(entries, tile_side).join(
        encoded_df.select("id", "code"), "id"
    )
    candidates = map_tiles(
        tiles,
        functools.partial(_filter_candidate_rows, quantiser=quantiser),
        tiles.schema.toDDL(),
    )
    candidate_vectors = candidates.join(
        distinct_df.select("id", "embedding", "copies"), "id"
    )
    rerank = functools.partial(_rerank, quantiser=quantiser, cosine=cosine)
    return map_tiles(candidate_vectors, rerank, "id bigint, links bigint, root bigint")


def _assign_components(distinct_df: DataFrame, linked_df: DataFrame) -> DataFrame:
    """Return each distinct ``embedding`` with its ``n_links`` and ``component_id``."""
    components = connected_components(linked_df.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    link_counts = (
        linked_df.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(components, "id")
    )
    members = distinct_df.select("id", "first_id").join(components, "id")
    link_counts = lookup_join(
        link_counts,
        members.groupBy("component").agg(F.min("first_id").alias("smallest")),
        ["component"],
    )
    return distinct_df.join(link_counts, "id", "left").selectExpr(
        "embedding",
        "zeroifnull(links) + copies - 1 AS n_links",
        "coalesce(smallest, first_id) AS component_id",
    )


def _split_by_dimension(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = batch["embedding"].value_lengths()
    return (batch.filter(pc.equal(lengths, length)) for length in lengths.unique())


def _encode(
    batches: Iterator[pa.RecordBatch], quantiser: Quantiser
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1024):
            for rows in _split_by_dimension(batch.slice(start, 1024)):
                codes = quantiser.encode(matrix(rows["embedding"]))
                yield pa.record_batch(
                    {
                        "id": rows["id"],
                        "code": binary_array(
                            codes, np.arange(len(rows) + 1) * codes[0].nbytes
                        ),
                        "keys": list(
                            quantiser.keys(codes).reshape(len(rows), -1).view(np.int64)
                        ),
                        "length": rows["embedding"].value_lengths(),
                    }
                )


def _generate_candidates(
    batch: pa.RecordBatch, quantiser: Quantiser, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's probe-target pairs that are within the Hamming radius and share no key in an earlier table."""
    tiles, tables, is_probe, is_target = columns(
        batch, "tile", "table", "is_probe", "is_target"
    )
    code_words = (
        raw_bytes(batch["code"])[0].view("<u8").reshape(len(batch), -1).T.copy()
    )
    probes = np.flatnonzero(is_probe)
    starts, stops = (
        np.searchsorted(tiles, tiles[probes], side) for side in ("left", "right")
    )
    for probe_idx, target_idx in window_pairs(probes, starts, stops, chunk_size):
        is_candidate = is_target[target_idx] & (probe_idx != target_idx)
        distance = np.zeros(len(probe_idx), np.int64)
        for word_idx, word in enumerate(code_words):
            probe_idx = probe_idx[is_candidate]
            target_idx = target_idx[is_candidate]
            distance = distance[is_candidate]
            diff_bits = word[probe_idx] ^ word[target_idx]
            distance += np.bitwise_count(diff_bits)
            is_candidate = distance <= quantiser.radius
            probe_table = tables[probe_idx]
            for table, key in enumerate(
                quantiser.keys(diff_bits).T, word_idx * quantiser.keys_per_word
            ):
                is_candidate &= (key != 0) | (probe_table <= table)
        yield probe_idx[is_candidate], target_idx[is_candidate]


def _filter_candidate_rows(
    batch: pa.RecordBatch, quantiser: Quantiser
) -> Iterator[pa.RecordBatch]:
    has_candidate = np.zeros(len(batch), bool)
    for probe_idx, target_idx in _generate_candidates(batch, quantiser, 1 << 15):
        has_candidate[probe_idx] = has_candidate[target_idx] = True
    yield batch.filter(has_candidate)


def _rerank(
    batch: pa.RecordBatch, quantiser: Quantiser, cosine: float
) -> Iterator[pa.RecordBatch]:
    for rows in _split_by_dimension(batch):
        ids, copies = columns(rows, "id", "copies")
        vectors = rescale_rows(matrix(rows["embedding"]))
        norms = np.linalg.norm(vectors, axis=1)
        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for probe_idx, target_idx in _generate_candidates(
            rows, quantiser, 1 + (1 << 21) // vectors.shape[1]
        ):
            is_similar = (
                np.einsum("ij,ij->i", vectors[probe_idx], vectors[target_idx])
                / (norms[probe_idx] * norms[target_idx])
                >= cosine
            )
            np.add.at(
                link_counts, probe_idx[is_similar], copies[target_idx[is_similar]]
            )
            roots = _union_components(
                roots, probe_idx[is_similar], target_idx[is_similar]
            )
        yield pa.record_batch(
            {"id": ids, "links": link_counts, "root": ids[roots]}
        ).filter((link_counts > 0) | (ids != ids[roots]))


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair of rows (union-find) and return every row's updated root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

"""Near-duplicate detection by weighted Jaccard similarity, weighting boilerplate below rare text.

Distinct texts that share an LSH band form a bucket. Members are first verified only against the
bucket's pivot, which resolves a near-duplicate cluster of any size in linear time; skewed buckets
get additional pivots. For members that exact bounds cannot prune, pairs from different clusters
are then verified in tiles, so no edge that affects the clustering is missed.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmill.llm.arrays import factorize, row_offsets, concat_ranges, unpack_binary
from linkmill.llm.classes import label_components
from linkmill.llm.documents import select_documents
from linkmill.llm.scratch import Store, scratch_space
from linkmill.llm.weighted_minhash import (
    TERM,
    TOLERANCE,
    SimilarityConfig,
    sketch_documents,
)
from linkmill.operators.skew import salted_lookup_join
from linkmill.storage.workspace import materialize

# Unresolved buckets are split into chunks of about this many bytes of vectors; a task holds two.
CHUNK_BYTES = 1 << 20

# While any bucket has more chunks than this, try more pivots as long as they reduce the skew.
_SKEWED_BUCKET_CHUNKS = 4
_MIN_PROGRESS = 0.05

_VECTOR_COLUMNS = ("weight", "own_weight", "terms")
_MEMBER_COLUMNS = ("bucket", "id", "size", "weight", "own_weight")


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each (``doc_id``, ``text``) row to a near-duplicate cluster.

    Returns ``doc_id``, ``class_id``, ``kept`` and ``content_hash``. Documents are linked if the
    weighted Jaccard similarity of their lowercased TF-IDF shingles meets the threshold. A cluster
    is a connected component; its smallest ``doc_id`` is the ``class_id`` and is marked ``kept``.

    A text shorter than a shingle counts as one shingle, and null, empty and blank texts are
    duplicates of each other. Duplicate rows count toward document frequencies and get identical
    results. Different texts with the same ``doc_id`` may merge their clusters. A row with a null
    ``doc_id`` is never linked, has a null ``class_id`` and is kept. Empty input returns no rows.
    """
    with scratch_space(docs.sparkSession) as store:
        sketches = store(sketch_documents(docs, similarity))
        texts = store(_deduplicate_sketches(sketches))
        threshold = similarity.threshold - TOLERANCE
        labels = _label_texts(texts, threshold / (1 + threshold), store)
        clusters = texts.join(labels, "id", "left").selectExpr(
            "digest", "nvl(label, id) AS label"
        )
        digests = sketches.select("doc_id", "content_hash", "digest")
        clustered = salted_lookup_join(
            digests.filter("digest IS NOT NULL"), store(clusters), "digest"
        )
        singletons = digests.filter("digest IS NULL").withColumn(
            "label", F.col("doc_id")
        )
        return materialize(
            clustered.unionByName(singletons).selectExpr(
                "doc_id",
                "label AS class_id",
                "doc_id <=> label AS kept",
                "content_hash",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows that ``cluster_near_duplicates`` keeps; duplicate rows appear once."""
    return select_documents(
        docs, cluster_near_duplicates(docs, similarity).filter("kept")
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep one sketch per group of exact duplicates, keyed by the smallest ``doc_id``."""
    sketch_aggs = (F.first(name).alias(name) for name in (*_VECTOR_COLUMNS, "bands"))
    by_digest = sketches.filter("digest IS NOT NULL").groupBy("digest")
    return by_digest.agg(F.min("doc_id").alias("id"), *sketch_aggs).selectExpr(
        "*", "octet_length(terms) AS size"
    )


def _label_texts(texts: DataFrame, min_overlap: float, store: Store) -> DataFrame:
    """Label clusters, linking texts that share at least ``min_overlap`` of their summed weight."""
    vectors = texts.select("id", *_VECTOR_COLUMNS)
    members = texts.selectExpr("explode(bands) AS bucket", *_MEMBER_COLUMNS[1:])
    edges, skewed_bytes = [], math.inf
    while True:
        with_pivots = store(_join_bucket_pivots(members, min_overlap))
        candidates = store(with_pivots.select("id", "pivot").distinct())
        pairs = store(_verify_pairs(candidates, vectors, min_overlap))
        edges.append(pairs.filter("is_linked").select("id", "pivot"))
        members = store(
            _unresolved_members(
                store(with_pivots.join(pairs, ["id", "pivot"])), min_overlap
            )
        )
        prev_skewed_bytes = skewed_bytes
        skewed_bytes = _bytes_in_skewed_buckets(members)
        if not 0 < skewed_bytes < (1 - _MIN_PROGRESS) * prev_skewed_bytes:
            break
    labels = label_components(reduce(DataFrame.union, edges), store)
    tiles = store(_tile_unresolved_buckets(members, labels, store))
    tile_edges = store(_verify_tiles(tiles, vectors, min_overlap))
    return (
        labels
        if tile_edges.isEmpty()
        else label_components(labels.union(tile_edges), store)
    )


def _join_bucket_pivots(members: DataFrame, min_overlap: float) -> DataFrame:
    """Return the non-pivot members that could match another member, with their bucket's ``pivot``."""
    # The text with the smallest fraction of unique weight is most likely the original.
    pivots = members.groupBy("bucket").agg(
        F.expr("min(struct(own_weight / weight, id)).id AS pivot"),
        F.min("weight").alias("lightest"),
        F.count("*").alias("n_members"),
    )
    # Prune members that could not match the lowest-weight member even with maximum overlap.
    may_match = f"weight - own_weight >= (weight + lightest) * {min_overlap!r}D"
    joined = salted_lookup_join(members, pivots.filter("n_members > 1"), "bucket")
    return joined.filter(f"id != pivot AND {may_match}").select(
        *_MEMBER_COLUMNS, "pivot"
    )


def _verify_pairs(
    pairs: DataFrame, vectors: DataFrame, min_overlap: float
) -> DataFrame:
    """Add the intersection weight ``common`` and ``is_linked`` to each (``id``, ``pivot``) pair."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlap = np.fromiter(
                map(_intersection_weight, batch["terms"], batch["pivot_terms"]), float
            )
            total_weight = batch["weight"].to_numpy() + batch["pivot_weight"].to_numpy()
            results = {
                "common": overlap,
                "is_linked": overlap >= min_overlap * total_weight,
            }
            yield pa.record_batch(
                {"id": batch["id"], "pivot": batch["pivot"]} | results
            )

    pivot_vectors = vectors.selectExpr(
        "id AS pivot", "weight AS pivot_weight", "terms AS pivot_terms"
    )
    joined = salted_lookup_join(pairs, pivot_vectors, "pivot").join(vectors, "id")
    return joined.mapInArrow(
        verify, "id bigint, pivot bigint, common double, is_linked boolean"
    )


def _unresolved_members(verified: DataFrame, min_overlap: float) -> DataFrame:
    """Return members that did not match their pivot, plus matched ones that could match them.

    Any weight shared by a matched and an unmatched member is either in the unmatched member's
    overlap with the pivot, or in the matched member's non-unique weight outside the pivot.
    """
    unmatched = verified.filter("NOT is_linked").groupBy("bucket")
    max_margins = unmatched.agg(
        F.expr(f"max(common - weight * {min_overlap!r}D) AS lead")
    )
    may_match = f"lead + (weight - own_weight - common) >= weight * {min_overlap!r}D"
    return (
        salted_lookup_join(verified, max_margins, "bucket")
        .filter(f"NOT is_linked OR {may_match}")
        .select(*_MEMBER_COLUMNS)
    )


def _bytes_in_skewed_buckets(members: DataFrame) -> int:
    sizes = members.groupBy("bucket").agg(F.sum("size").alias("size"))
    skewed = sizes.filter(F.col("size") > _SKEWED_BUCKET_CHUNKS * CHUNK_BYTES)
    return skewed.agg(F.sum("size")).first()[0] or 0


def _intersection_weight(left: pa.BinaryScalar, right: pa.BinaryScalar) -> float:
    a = np.frombuffer(left.as_buffer(), TERM)
    b = np.frombuffer(right.as_buffer(), TERM)
    aligned = b.take(np.searchsorted(b["shingle"], a["shingle"]), mode="clip")
    min_weights = np.minimum(a["weight"], aligned["weight"])
    return min_weights[a["shingle"] == aligned["shingle"]].sum(dtype=float)


def _tile_unresolved_buckets(
    members: DataFrame, labels: DataFrame, store: Store
) -> DataFrame:
    """Assign members of multi-cluster buckets to tiles, each pairing a ``low`` and ``high`` chunk.

    A bucket's largest cluster occupies the last chunks, which are never paired with each other.
    The cost of a huge cluster with a few unmatched members is therefore linear in its size.
    """
    labelled = store(
        members.join(labels, "id", "left").selectExpr(
            "bucket", "id", "size", "nvl(label, id) AS label"
        )
    )
    layouts = (
        labelled.groupBy("bucket", "label")
        .agg(F.sum("size").alias("size"))
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(size, label)).label AS largest"),
            F.expr(f"ceil((sum(size) - max(size)) / {CHUNK_BYTES}) AS n_mixed"),
            F.expr(f"ceil(max(size) / {CHUNK_BYTES}) AS n_pure"),
        )
        .filter("n_mixed > 0")
    )
    chunk = (
        "if(label = largest, n_mixed + pmod(hash(id), n_pure), pmod(hash(id), n_mixed))"
    )
    paired_chunk = "explode(sequence(0, n_mixed - 1 + if(label = largest, 0, n_pure)))"
    return (
        salted_lookup_join(labelled, layouts, "bucket")
        .selectExpr(
            "bucket", "id", "label", f"{chunk} AS chunk", f"{paired_chunk} AS partner"
        )
        .selectExpr(
            "*", "least(chunk, partner) AS low", "greatest(chunk, partner) AS high"
        )
        .drop("partner")
    )


def _verify_tiles(
    tiles: DataFrame, vectors: DataFrame, min_overlap: float
) -> DataFrame:
    def verify(tile: pa.Table) -> pa.Table:
        original = tile["label"].to_numpy()
        merged = _merge_labels(tile, min_overlap)
        return pa.table(
            {"id": original[original != merged], "label": merged[original != merged]}
        )

    grouped = salted_lookup_join(tiles, vectors, "id").groupBy("bucket", "low", "high")
    return grouped.applyInArrow(verify, "id bigint, label bigint")


def _merge_labels(tile: pa.Table, min_overlap: float) -> np.ndarray:
    """Merge the clusters connected by a tile's matching pairs and return each row's label."""
    labels = tile["label"].to_numpy().copy()
    chunks = tile["chunk"].to_numpy()
    weights = tile["weight"].to_numpy()
    shared_weights = weights - tile["own_weight"].to_numpy()
    terms, sizes = unpack_binary(tile["terms"], TERM)
    (codes, first_indices), offsets = factorize(terms["shingle"].copy()), row_offsets(
        sizes
    )
    is_candidate = chunks == tile["high"][0].as_py()
    for row in np.flatnonzero(chunks == tile["low"][0].as_py()):
        is_candidate[row] = False
        thresholds = (weights + weights[row]) * min_overlap
        may_match = np.minimum(shared_weights, shared_weights[row]) >= thresholds
        candidates = np.flatnonzero(is_candidate & may_match & (labels != labels[row]))
        if not len(candidates):
            continue
        dense = np.zeros(len(first_indices))
        row_slice = slice(offsets[row], offsets[row + 1])
        dense[codes[row_slice]] = terms["weight"][row_slice]
        term_indices = concat_ranges(offsets[candidates], sizes[candidates])
        min_weights = np.minimum(
            dense[codes[term_indices]], terms["weight"][term_indices]
        )
        overlap = np.add.reduceat(min_weights, row_offsets(sizes[candidates])[:-1])
        labels[
            np.isin(labels, labels[candidates[overlap >= thresholds[candidates]]])
        ] = labels[row]
    return labels

"""Approximate nearest neighbour search over unit vectors, with recall measured on every run.

Vectors are hashed with random-hyperplane LSH. Sorting by hash code tends to put similar vectors
close together, so each is compared only within its block of consecutive rows. One sweep does this
for about log2(n) sets of hyperplanes and costs O(n log n), since block size is independent of the
data distribution. Sweeps repeat until a sample reaches the target recall.

Each vector's candidates from a block are shuffled as a single row of numeric arrays. Only the final
neighbours are exploded into rows and joined to their names.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmill.operators.frames import (
    collect_in_rank_order,
    top_per_group,
    with_position,
)
from linkmill.operators.skew import find_hot_keys, salted_lookup_join
from linkmill.storage.workspace import WorkTable, materialize

BLOCK_SIZE = 512
MIN_RECALL = 0.95

# Number of vectors searched by brute force to measure recall.
RECALL_SAMPLE = 1_000

_CODE_BITS = 48
_TIE_TOLERANCE = 1e-11
_PAIRS_PER_MERGE = 100_000
_NEIGHBOUR_LIST_SCHEMA = (
    "id bigint, neighbours array<bigint>, similarities array<double>"
)

_log = logging.getLogger(__name__)


def nearest_neighbours(
    vectors: DataFrame, k: int, min_recall: float = MIN_RECALL
) -> DataFrame:
    """Find the ``k`` nearest neighbours for materialized rows of ``name`` and ``vector``.

    Returns ``name``, ``rank_no``, ``neighbour`` and ``similarity``.

    The search stops once recall on a sample reaches ``min_recall``. It falls back to an exact
    all-pairs comparison if ``min_recall`` is 1, or if the sweeps have cost as much as that
    comparison without reaching the target.
    """
    n_vectors = vectors.count()
    block_size = max(BLOCK_SIZE, 2 * k + 2)
    n_blocks = max(math.ceil(n_vectors / block_size), 1)
    # Ids are assigned in name order, so breaking ties by id is the same as by name.
    vectors = with_position(vectors.select("name", "vector"), ["name"], "id")
    table = WorkTable(vectors.sparkSession)
    n_orders = n_vectors.bit_length()
    if n_blocks > 1 and min_recall < 1:
        ground_truth = materialize(_sample_exact_similarities(vectors, k))
        top_k = None
        for sweep in range(math.ceil(n_blocks / n_orders)):
            candidates = _best_in_blocks(
                comparison_blocks(vectors, block_size, sweep), k
            )
            top_k = table.store(
                _merge_neighbour_lists(
                    candidates.union(top_k) if sweep else candidates, n_orders + 1, k
                )
            )
            recall = _recall(top_k, ground_truth)
            _log.info(
                "recall %.4f after sweep %d of %d vectors", recall, sweep + 1, n_vectors
            )
            if recall >= min_recall:
                return _resolve_neighbour_names(top_k, vectors)
    candidates = _best_in_blocks(_blocks_of_all_pairs(vectors, n_blocks), k)
    return _resolve_neighbour_names(
        table.store(_merge_neighbour_lists(candidates, n_blocks, k)), vectors
    )


def _best_in_blocks(blocks: DataFrame, k: int) -> DataFrame:
    """Return each vector's ``k`` nearest neighbours per block, as one row of unsorted arrays."""

    def find_block_top_k(block: pa.Table) -> pa.Table:
        block, size = block.sort_by("id"), len(block)
        ids = block["id"].to_numpy()
        block_k = min(k, size - 1)
        points = pc.list_flatten(block["vector"]).to_numpy().reshape(size, -1)
        costs = points @ points.T
        # Round so that identical vectors tie regardless of their position in the matrix product.
        np.negative(costs, out=costs).round(12, out=costs).clip(-1, 1, out=costs)
        np.fill_diagonal(costs, np.inf)
        in_top_k = costs <= np.partition(costs, block_k - 1, axis=1)[:, [block_k - 1]]
        # A row only needs a full sort if there is a tie at rank k.
        no_tie = in_top_k.sum(axis=1) == block_k
        top_idx = np.empty((size, block_k), int)
        top_idx[no_tie] = (np.flatnonzero(in_top_k[no_tie]) % size).reshape(
            no_tie.sum(), block_k
        )
        top_idx[~no_tie] = np.argsort(costs[~no_tie], axis=1)[:, :block_k]
        offsets = pa.array(np.arange(size + 1) * block_k, pa.int32())
        cosines = -np.take_along_axis(costs, top_idx, axis=1)
        return pa.table(
            {
                "id": ids,
                "neighbours": pa.ListArray.from_arrays(offsets, ids[top_idx].ravel()),
                "similarities": pa.ListArray.from_arrays(offsets, cosines.ravel()),
            }
        )

    # Sorting rows into groups is much faster on one packed numeric key than on two columns.
    keyed = blocks.selectExpr(
        "id", "vector", "shiftleft(bigint(order_no), 32) + block AS block"
    )
    return keyed.groupBy("block").applyInArrow(find_block_top_k, _NEIGHBOUR_LIST_SCHEMA)


def _merge_neighbour_lists(candidates: DataFrame, n_lists: int, k: int) -> DataFrame:
    """Merge up to ``n_lists`` rows per ``id`` into a deduplicated top-``k`` list, nearest first."""

    def merge_batch(batch: pa.Table) -> pa.Table:
        ids, query_idx = np.unique(batch["id"].to_numpy(), return_inverse=True)
        query_idx = np.repeat(
            query_idx, pc.list_value_length(batch["neighbours"]).to_numpy()
        )
        neighbour_ids = pc.list_flatten(batch["neighbours"]).to_numpy()
        cosines = pc.list_flatten(batch["similarities"]).to_numpy()
        pair_keys = query_idx * (neighbour_ids.max(initial=0) + 1) + neighbour_ids
        sort_idx = np.argsort(pair_keys)
        first_idx = np.flatnonzero(np.diff(pair_keys[sort_idx], prepend=-1))
        query_idx = query_idx[sort_idx[first_idx]]
        neighbour_ids = neighbour_ids[sort_idx[first_idx]]
        cosines = np.maximum.reduceat(cosines[sort_idx], first_idx)
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        top_idx = np.lexsort((-cosines, query_idx))[ranks < k]
        offsets = pa.array(
            np.searchsorted(query_idx[top_idx], np.arange(len(ids) + 1)), pa.int32()
        )
        return pa.table(
            {
                "id": ids,
                "neighbours": pa.ListArray.from_arrays(offsets, neighbour_ids[top_idx]),
                "similarities": pa.ListArray.from_arrays(offsets, cosines[top_idx]),
            }
        )

    ids_per_batch = math.ceil(_PAIRS_PER_MERGE / max(n_lists * k, 1))
    batches = candidates.selectExpr("*", f"id DIV {ids_per_batch} AS batch")
    return batches.groupBy("batch").applyInArrow(merge_batch, _NEIGHBOUR_LIST_SCHEMA)


def _resolve_neighbour_names(top_k: DataFrame, vectors: DataFrame) -> DataFrame:
    """Explode the materialized lists into one row per neighbour and replace ids with names."""
    names = vectors.select("id", "name")
    explode_expr = "posexplode(arrays_zip(neighbours, similarities)) AS (place, pair)"
    pairs = (
        top_k.join(names, "id")
        .selectExpr("name", explode_expr)
        .select("name", "place", "pair.*")
    )
    hot_keys = find_hot_keys(
        top_k.selectExpr("explode(neighbours) AS neighbours"), "neighbours"
    )
    return salted_lookup_join(
        pairs, names.toDF("neighbours", "neighbour"), "neighbours", hot=hot_keys
    ).selectExpr(
        "name", "place + 1 AS rank_no", "neighbour", "similarities AS similarity"
    )


def comparison_blocks(vectors: DataFrame, block_size: int, sweep: int = 0) -> DataFrame:
    """Assign each vector a ``block`` per sort order (``order_no``). ``sweep`` seeds the orders."""
    n_vectors = max(vectors.count(), 1)
    n_blocks = math.ceil(n_vectors / block_size)
    n_orders = n_vectors.bit_length()

    @F.pandas_udf("array<bigint>")
    def compute_lsh_codes(batch: pd.Series) -> pd.Series:
        points = np.stack(batch)
        planes = np.random.default_rng(sweep).normal(
            size=(n_orders, points.shape[1], _CODE_BITS)
        )
        return pd.Series(list(((points @ planes > 0) @ (1 << np.arange(_CODE_BITS))).T))

    # The sort does not need the vectors, so sort only the names and join the vectors back after.
    codes = vectors.select(
        "name", F.posexplode(compute_lsh_codes("vector")).alias("order_no", "code")
    )
    sort_key = F.expr(f"shiftleft(bigint(order_no), {_CODE_BITS}) + code")
    tie_breaker = F.hash(F.col("order_no") + sweep * n_orders, "name")
    ranked = with_position(codes, [sort_key, tie_breaker, "name"], "place")
    block_expr = f"place % {n_vectors} * {n_blocks} DIV {n_vectors} AS block"
    return vectors.join(
        ranked.selectExpr("name", "order_no", block_expr).hint("merge"), "name"
    )


def _blocks_of_all_pairs(vectors: DataFrame, n_chunks: int) -> DataFrame:
    """Build one block per pair of chunks, so that every pair of vectors shares a block."""
    own_chunk = f"pmod(hash(name), {n_chunks})"
    other_chunk = f"explode(sequence(0, {n_chunks - 1}))"
    return vectors.selectExpr(
        "*", f"{own_chunk} AS own", f"{other_chunk} AS other"
    ).selectExpr(
        "id", "vector", "least(own, other) AS order_no", "greatest(own, other) AS block"
    )


def _sample_exact_similarities(vectors: DataFrame, k: int) -> DataFrame:
    """Compute the top-``k`` similarities for a sample of ids by brute force, as ``exact``."""
    sample = vectors.orderBy(F.xxhash64("name"), "name").limit(RECALL_SAMPLE).collect()
    ids = np.array([row["id"] for row in sample])
    points = np.array([row["vector"] for row in sample])
    id_index = pd.Index(ids)

    def find_partition_top_k(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top_k = np.full((len(ids), k), -np.inf)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_SIZE):
                block = batch.iloc[start : start + BLOCK_SIZE]
                cosines = points @ np.stack(block["vector"]).T
                self_idx = id_index.get_indexer(block["id"])
                cosines[self_idx[self_idx >= 0], np.flatnonzero(self_idx >= 0)] = (
                    -np.inf
                )
                needs_update = cosines.max(axis=1) > top_k.min(axis=1, initial=np.inf)
                combined = np.hstack([top_k[needs_update], cosines[needs_update]])
                top_k[needs_update] = -np.partition(-combined, k, axis=1)[:, :k]
        candidates = {
            "id": np.repeat(ids, k),
            "similarity": top_k.round(12).clip(-1, 1).ravel(),
        }
        yield pd.DataFrame(candidates)[top_k.ravel() > -np.inf]

    candidates = vectors.drop("name").mapInPandas(
        find_partition_top_k, "id bigint, similarity double"
    )
    top_k = top_per_group(candidates, ["id"], [F.desc("similarity")], k)
    return top_k.groupBy("id").agg(collect_in_rank_order("similarity").alias("exact"))


def _recall(top_k: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours in ``top_k``. Ties at rank k are interchangeable."""
    sampled = top_k.join(F.broadcast(ground_truth), "id").select(
        "exact", "similarities"
    )
    n_found = n_true = 0
    for exact, approx in sampled.collect():
        exact, approx = np.array(exact) - exact[-1], np.array(approx) - exact[-1]
        n_found += (approx > _TIE_TOLERANCE).sum() + min(
            (abs(approx) <= _TIE_TOLERANCE).sum(), (exact <= _TIE_TOLERANCE).sum()
        )
        n_true += len(exact)
    return n_found / n_true if n_true else 1.0

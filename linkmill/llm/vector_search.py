"""Approximate maximum inner product search (MIPS) over learned partitions.

Each vector is assigned to the partition that the router ranks highest for it. A query probes its
top-ranked partitions and scores every vector in them exactly. The number of probes required
depends on the data, so it is calibrated against a brute-force search.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmill.llm.arrays import positions_in_runs
from linkmill.llm.routing import (
    assign_balanced_partitions,
    rms_normalize,
    predict_top_partitions,
    train_router,
)
from linkmill.operators.frames import top_per_group
from linkmill.session import shuffle_partitions
from linkmill.sinks.publish import new_output
from linkmill.storage.files import Files, join
from linkmill.storage.workspace import WorkTable, materialize

# Approximate limit on both the vectors and the queries a task compares, whatever the partition size.
TILE_ROWS = 16_384
CALIBRATION_QUERIES = 200
GRAPH_NEIGHBOURS = 10
MIN_SAMPLE_PER_PARTITION = 16

_ROUTER_FILE = "_router.json"
_SCORES_PER_STEP = 1 << 20
_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
)


@dataclass(frozen=True)
class PartitionIndex:
    """A vector index: ``rows`` labelled by ``part``, the partition ``sizes`` and the ``router``."""

    rows: DataFrame
    sizes: list[int]
    router: list[np.ndarray]
    n_dimensions: int

    @classmethod
    def build(
        cls, vectors: DataFrame, max_sample: int = 20_000, seed: int = 0
    ) -> "PartitionIndex":
        """Index (``vec_id``, ``embedding``) rows, training on at most ``max_sample`` of them.

        Creates sqrt(row count) / 4 partitions, or fewer if the sample is too small. Rows with a
        null id are skipped, as are vectors that are null or zero, contain null or non-finite
        components, or differ from the most common length. Rows are deduplicated by id, keeping the
        lexicographically smallest vector. Empty input produces an index that returns no results.
        """
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        n_dimensions, n_rows = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        with WorkTable(vectors.sparkSession) as table:
            rows = table.store(_deduplicate_vectors(vectors, n_dimensions))
            sample = rows.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(max_sample)
            router = (
                _fit_router(sample, n_dimensions, math.isqrt(n_rows) // 4, seed)
                if n_rows
                else []
            )
            rows = materialize(
                rows.withColumn(
                    "part", _route_to_partitions(router, n_dimensions, 1)[0]
                )
            )
        return cls(
            rows,
            _partition_sizes(rows, len(router[-1]) if router else 1),
            router,
            n_dimensions,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PartitionIndex":
        metadata_json = Files(spark, folder).read_text(join(folder, _ROUTER_FILE))
        sizes, params, n_dimensions = json.loads(metadata_json)
        router = [np.array(param, np.float32) for param in params]
        return cls(spark.read.parquet(folder), sizes, router, n_dimensions)

    def save(self, folder: str) -> None:
        """Write the index to a new folder so that it outlives this Spark application."""
        spark = self.rows.sparkSession
        params = [param.tolist() for param in self.router]
        with new_output(spark, folder) as staging_dir:
            self.rows.write.parquet(staging_dir)
            metadata_json = json.dumps([self.sizes, params, self.n_dimensions])
            Files(spark, staging_dir).write_text(
                join(staging_dir, _ROUTER_FILE), metadata_json
            )

    def search(self, queries: DataFrame, k: int, recall: float = 0.95) -> DataFrame:
        """Find each query's approximate top ``k``, probing enough partitions to reach ``recall``.

        Queries have ``vec_id`` and ``embedding`` and are filtered and deduplicated like indexed
        rows. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score`` (the inner product
        in double precision). Ties go to the smaller ``vec_id``. The row with the query's own id is
        excluded, and a query returns fewer than ``k`` rows only if the index has no more.
        """
        queries = materialize(_deduplicate_vectors(queries, self.n_dimensions))
        index = self._contenders(k)
        # Probe enough partitions that even the smallest ones total k rows besides the query's own.
        probes_for_k = int(np.searchsorted(np.cumsum(sorted(index.sizes)), k + 1)) + 1
        probes_for_recall = (
            int(np.searchsorted(index._recall_by_probes(queries, k), recall)) + 1
        )
        return index._probe(queries, k, max(probes_for_k, probes_for_recall))

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force version of ``search`` in which every query probes every partition."""
        queries = materialize(_deduplicate_vectors(queries, self.n_dimensions))
        return self._contenders(k)._probe(queries, k, len(self.sizes))

    def _contenders(self, k: int) -> "PartitionIndex":
        """Return the index without the duplicate vectors that cannot be in any query's top ``k``.

        Identical vectors tie, and ties go to the smaller id, so only the first ``k + 1`` copies
        (one of which may be the query) can be returned. Pruning the rest does not change the
        results and avoids scoring every copy of a heavily duplicated vector.
        """
        hashed = self.rows.withColumn("hash", F.xxhash64("embedding"))
        pruned = top_per_group(hashed, ["hash", "embedding"], ["vec_id"], k + 1)
        rows = materialize(pruned.select(*self.rows.columns))
        return replace(self, rows=rows, sizes=_partition_sizes(rows, len(self.sizes)))

    def _recall_by_probes(self, queries: DataFrame, k: int) -> np.ndarray:
        """Estimate recall at 1, 2, ... probes from a sample of the queries."""
        sample = materialize(
            queries.orderBy(F.xxhash64("vec_id")).limit(CALIBRATION_QUERIES)
        )
        n_parts = len(self.sizes)
        ranked_partitions = _route_to_partitions(
            self.router, self.n_dimensions, n_parts
        )
        probe_orders = sample.select(
            F.col("vec_id").alias("query_id"), ranked_partitions.alias("parts")
        )
        probes = sample.selectExpr("*", f"explode(sequence(0, {n_parts - 1})) AS part")
        ground_truth = self._rank(probes, [CALIBRATION_QUERIES] * n_parts, k)
        by_probe_rank = ground_truth.join(
            F.broadcast(probe_orders), "query_id"
        ).groupBy(F.expr("array_position(parts, part)"))
        hit_counts = dict(by_probe_rank.count().collect())
        cumulative_hits = np.cumsum([hit_counts.get(i + 1, 0) for i in range(n_parts)])
        return cumulative_hits / max(cumulative_hits[-1], 1)

    def _probe(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        partitions = _route_to_partitions(
            self.router, self.n_dimensions, min(n_probes, len(self.sizes))
        )
        probes = queries.withColumn("part", F.explode(partitions))
        return self._rank(probes, _partition_sizes(probes, len(self.sizes)), k).drop(
            "part"
        )

    def _rank(self, probes: DataFrame, query_counts: list[int], k: int) -> DataFrame:
        """Score each partition in tiles (vector shard by query batch); keep each query's top ``k``."""

        def build_split_count_expr(sizes: list[int]) -> str:
            return f"array({', '.join(str(1 + size // TILE_ROWS) for size in sizes)})[part]"

        n_shards = build_split_count_expr(self.sizes)
        n_batches = build_split_count_expr(query_counts)
        n_dimensions = self.n_dimensions
        tiled_rows = self.rows.selectExpr(
            "*",
            f"pmod(hash(vec_id), {n_shards}) AS shard",
            f"explode(sequence(0, {n_batches} - 1)) AS wave",
        )
        tiled_queries = probes.selectExpr(
            "*",
            f"explode(sequence(0, {n_shards} - 1)) AS shard",
            f"pmod(hash(vec_id), {n_batches}) AS wave",
        )

        def rank_tile(queries: pa.Table, rows: pa.Table) -> pa.Table:
            return _nearest_in_tile(queries, rows, n_dimensions, k)

        tile_keys = "part", "shard", "wave"
        tiles = tiled_queries.groupBy(*tile_keys).cogroup(
            tiled_rows.groupBy(*tile_keys)
        )
        candidates = tiles.applyInArrow(
            rank_tile, "query_id long, vec_id long, score double, part int"
        )
        top_k = top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
        return top_k.selectExpr(
            "query_id", "rank_no AS rank", "vec_id", "score", "part"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr("CAST(vec_id AS bigint) AS vec_id", "embedding")
    return rows.filter(f"vec_id IS NOT NULL AND {_IS_VALID_EMBEDDING}")


def _deduplicate_vectors(vectors: DataFrame, n_dimensions: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).filter(
        F.size("embedding") == n_dimensions
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _partition_sizes(rows: DataFrame, n_parts: int) -> list[int]:
    counts = dict(rows.groupBy("part").count().collect())
    return [counts.get(part, 0) for part in range(n_parts)]


def _to_matrix(column: pa.Array | pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(column), np.float64).reshape(
        len(column), n_dimensions
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.int32).ravel())


def _route_to_partitions(
    router: list[np.ndarray], n_dimensions: int, n_parts: int
) -> Column:
    @F.arrow_udf("array<int>")
    def route(vectors: pa.Array) -> pa.Array:
        return _to_list_array(
            predict_top_partitions(router, _to_matrix(vectors, n_dimensions), n_parts)
        )

    return route("embedding")


def _fit_router(
    sample: DataFrame, n_dimensions: int, n_parts: int, seed: int
) -> list[np.ndarray]:
    """Build the sample's k-NN graph on the executors, partition it and train the router."""
    points = rms_normalize(_to_matrix(sample.toArrow()["embedding"], n_dimensions))
    spark = sample.sparkSession
    k = min(GRAPH_NEIGHBOURS + 1, len(points))
    broadcast_points = spark.sparkContext.broadcast(points)

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(_SCORES_PER_STEP // len(broadcast_points.value), 1)
        for chunk in (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            scores = (
                broadcast_points.value[chunk["id"].to_numpy()]
                @ broadcast_points.value.T
            )
            yield chunk.append_column(
                "near", _to_list_array(np.sort(scores.argpartition(-k)[:, -k:]))
            )

    ids = spark.range(len(points), numPartitions=min(shuffle_partitions(spark), 16))
    graph = (
        ids.mapInArrow(find_neighbours, "id long, near array<int>")
        .toArrow()
        .sort_by("id")
    )
    neighbours = pc.list_flatten(graph["near"]).to_numpy().reshape(-1, k)
    n_parts = max(min(n_parts, len(points) // MIN_SAMPLE_PER_PARTITION), 1)
    rng = np.random.default_rng(seed)
    labels = assign_balanced_partitions(points, neighbours, n_parts, rng)
    return train_router(points, labels[neighbours], n_parts, rng)


def _nearest_in_tile(
    queries: pa.Table, rows: pa.Table, n_dimensions: int, k: int
) -> pa.Table:
    query_vectors, index_vectors = (
        _to_matrix(table["embedding"], n_dimensions) for table in (queries, rows)
    )
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    results = [(np.arange(0), np.arange(0), np.zeros(0))]
    chunk_size = max(_SCORES_PER_STEP // max(len(index_vectors), 1), 1)
    for start in range(0, len(query_vectors) if len(index_vectors) else 0, chunk_size):
        query_idx, row_idx = _top_k_candidates(
            query_vectors[start : start + chunk_size], index_vectors, k + 1
        )
        is_not_self = query_ids[query_idx + start] != row_ids[row_idx]
        query_idx, row_idx = query_idx[is_not_self] + start, row_idx[is_not_self]
        # Sum in a fixed order so identical vectors get identical scores; matmul does not ensure it.
        scores = sum(
            query_vectors[query_idx, i] * index_vectors[row_idx, i]
            for i in range(n_dimensions)
        )
        top_k = np.lexsort((row_ids[row_idx], -scores, query_idx))[
            positions_in_runs(query_idx) < k
        ]
        results.append((query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*results, strict=True))
    columns = query_ids[query_idx], row_ids[row_idx], scores, rows["part"].take(row_idx)
    return pa.table(list(columns), names=["query_id", "vec_id", "score", "part"])


def _top_k_candidates(
    query_vectors: np.ndarray, index_vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices in each query's top ``k``, or within rounding error of it."""
    # Scaling preserves the ranking, prevents overflow and bounds the rounding error.
    scores = (query_vectors / np.abs(query_vectors).max(axis=1, keepdims=True)) @ (
        index_vectors / np.abs(index_vectors).max()
    ).T
    k = min(k, len(index_vectors))
    tolerance = 4 * query_vectors.shape[1] ** 2 * np.finfo(float).eps
    return np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]] - tolerance)

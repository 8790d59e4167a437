"""Aggregate over every word window in a corpus and join the results back to the documents.

With one row per window, the aggregation and the join would shuffle more than ten times the size of
the text. This module uses three grouped stages over packed rows instead:

1. Documents are hash-partitioned into *blocks*. Each block pre-aggregates its windows and emits
   each distinct fingerprint once, so even a passage in a third of all documents is not a hot key.
2. Fingerprints are hash-partitioned into the same number of *buckets*. Each bucket combines the
   values from all blocks and responds in request order, so responses can omit the fingerprints.
3. Each block is cogrouped with its responses. The shuffle output of step 1 is reused, so the text
   is shuffled only once.

Blocks, buckets and their internal order depend only on the data, so any task is safe to retry.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkmill.llm.arrays import factorize, pack_binary, unpack_binary
from linkmill.llm.documents import DOC_ID, TEXT, content_hash

# Bytes of text per block; a task needs about 30 times as much memory. Within these bounds, block
# size grows with the corpus so that each packed row still covers TEXT_BYTES_PER_ROW of text.
MIN_BLOCK_BYTES = 3 << 20
MAX_BLOCK_BYTES = 64 << 20
TEXT_BYTES_PER_ROW = 1 << 10


class Block(Protocol):
    """The windows in a block of documents. Each array has one element per distinct window."""

    fingerprints: np.ndarray
    # A second hash selects the bucket. Windows collide only if both hashes match, so the collision
    # probability depends on bucket size rather than corpus size.
    routes: np.ndarray
    values: np.ndarray

    def finish(self, aggregates: np.ndarray) -> dict[str, pa.Array]:
        """Build the per-document result columns from the corpus-wide aggregates of ``values``."""


@dataclass(frozen=True)
class Corpus:
    """Documents hash-partitioned into blocks. Duplicate rows are stored once with a ``count``."""

    blocks: DataFrame
    n_blocks: int
    n_rows: int

    @classmethod
    def of(cls, docs: DataFrame, block_scale: float = 1.0) -> "Corpus":
        """Partition ``docs`` into blocks. Lower ``block_scale`` for memory-intensive workloads."""
        hashed = docs.selectExpr(DOC_ID, TEXT, content_hash())
        n_rows, total_bytes = hashed.selectExpr(
            "count(*)", "nvl(sum(octet_length(text)), 0)"
        ).first()
        # Add per-row overhead, since even an empty document uses memory.
        total_bytes += 32 * n_rows
        target_bytes = math.isqrt(total_bytes * TEXT_BYTES_PER_ROW)
        block_bytes = block_scale * min(
            max(target_bytes, MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
        )
        n_blocks = 1 + int(total_bytes / block_bytes)
        with_block = hashed.selectExpr(
            "*", f"pmod(hash(doc_id, content_hash), {n_blocks}) AS block"
        )
        return cls(
            with_block.repartition("block").groupBy(*with_block.columns).count(),
            n_blocks,
            n_rows,
        )

    def tally(
        self,
        block_factory: Callable[[pa.Table], Block],
        combine: np.ufunc,
        schema: str,
        fingerprint_bytes: int = 8,
    ) -> DataFrame:
        """Return ``doc_id``, ``content_hash`` and the ``schema`` columns for each input row.

        ``block_factory`` receives ``doc_id``, ``text`` and ``count`` sorted by ``doc_id``, nulls
        last. ``combine`` aggregates each window's values, e.g. ``np.add`` or ``np.minimum``.
        """
        n_buckets = self.n_blocks

        def prepare_block(docs: pa.Table) -> tuple[pa.Table, Block, np.ndarray]:
            docs = docs.sort_by(
                [("doc_id", "ascending"), ("content_hash", "ascending")]
            )
            block = block_factory(docs)
            return (
                docs,
                block,
                (block.routes % n_buckets).astype(np.min_scalar_type(n_buckets)),
            )

        def build_requests(docs: pa.Table) -> pa.Table:
            _, block, buckets = prepare_block(docs)
            return _build_bucket_requests(
                docs["block"][0], block, buckets, fingerprint_bytes
            )

        def build_responses(requests: pa.Table) -> pa.Table:
            return _build_bucket_responses(requests, combine, fingerprint_bytes)

        def finalize_block(docs: pa.Table, responses: pa.Table) -> pa.Table:
            docs, block, buckets = prepare_block(docs)
            deltas, _ = unpack_binary(responses.sort_by("bucket")["changes"], np.int64)
            aggregates = block.values.copy()
            aggregates[np.argsort(buckets, kind="stable")] += deltas
            passthrough_columns = {
                name: docs[name] for name in ("doc_id", "content_hash", "count")
            }
            return pa.table(passthrough_columns | block.finish(aggregates))

        responses = (
            self.blocks.groupBy("block")
            .applyInArrow(
                build_requests,
                "asker int, bucket int, fingerprints binary, values binary",
            )
            .groupBy("bucket")
            .applyInArrow(build_responses, "asker int, bucket int, changes binary")
        )
        return (
            self.blocks.toDF(*self.blocks.columns)
            .groupBy("block")
            .cogroup(responses.groupBy("asker"))
            .applyInArrow(
                finalize_block,
                f"doc_id bigint, content_hash bigint, count bigint, {schema}",
            )
            .selectExpr("*", "explode(sequence(1, count)) AS repeat")
            .drop("count", "repeat")
        )


def _build_bucket_requests(
    asker: pa.Scalar, block: Block, buckets: np.ndarray, byte_width: int
) -> pa.Table:
    """Pack the block's fingerprints and values into one request row per non-empty bucket."""
    order = np.argsort(buckets, kind="stable")
    sizes = np.bincount(buckets)
    nonempty_buckets = np.flatnonzero(sizes)
    fingerprints = (
        block.fingerprints[order].view(np.uint8).reshape(-1, 8)[:, :byte_width]
    )
    return pa.table(
        {
            "asker": pa.repeat(asker, len(nonempty_buckets)),
            "bucket": pa.array(nonempty_buckets, pa.int32()),
            "fingerprints": pack_binary(fingerprints, sizes[nonempty_buckets]),
            "values": pack_binary(block.values[order], sizes[nonempty_buckets]),
        }
    )


def _build_bucket_responses(
    requests: pa.Table, combine: np.ufunc, byte_width: int
) -> pa.Table:
    """Return aggregates as deltas from the request values. Most are zero, so they compress well."""
    values, sizes = unpack_binary(requests["values"], np.int64)
    fingerprints = np.zeros((len(values), 8), np.uint8)
    fingerprints[:, :byte_width] = unpack_binary(requests["fingerprints"], np.uint8)[
        0
    ].reshape(-1, byte_width)
    codes, first_indices = factorize(fingerprints.view(np.uint64).ravel())
    aggregates = values[first_indices]
    combine.at(
        aggregates, np.delete(codes, first_indices), np.delete(values, first_indices)
    )
    deltas = pack_binary(aggregates[codes] - values, sizes)
    return requests.select(["asker", "bucket"]).append_column("changes", deltas)

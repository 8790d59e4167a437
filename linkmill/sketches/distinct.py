"""Approximate distinct counts using HyperLogLog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmill.operators.counts import anchor_of_key
from linkmill.operators.releases import aggregate_all_grains

# 2 ** 14 registers give a standard error of 0.8%. A sketch uses a few bytes per value at low
# cardinality and at most 16 kB, whereas ``approx_count_distinct`` allocates full size per group.
LOG_REGISTERS = 14

_SKETCH_COLUMNS = {
    "urls": "target_url",
    "domains": "target_domain",
    "anchors": "anchor",
}


def _sketch(column: str) -> Column:
    # Hash values first, because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), LOG_REGISTERS
    )


def estimate_hosts_per_anchor(counts: DataFrame) -> DataFrame:
    """Estimate distinct hosts per anchor from keyed counts, in one shuffle without host names."""
    est_hosts = F.hll_sketch_estimate(_sketch("key")).alias("est_hosts")
    return counts.groupBy(anchor_of_key("key").alias("anchor")).agg(est_hosts)


def segment_sketches(links: DataFrame) -> DataFrame:
    """Build per-segment sketches of target ``urls``, target ``domains`` and ``anchors``."""
    sketches = (_sketch(column).alias(name) for name, column in _SKETCH_COLUMNS.items())
    return links.groupBy("release_id", "segment_id").agg(*sketches)


def estimate_distincts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per segment, per release and overall from any stored sketches."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"est_{name}")
        for name in _SKETCH_COLUMNS
    )
    return aggregate_all_grains(sketches, *estimates).filter("est_urls > 0")

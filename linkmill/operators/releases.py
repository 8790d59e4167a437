"""Helpers for crawl releases, whose ids sort chronologically."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmill.operators.frames import collect_bounded

# Releases are published about once a month.
MAX_RELEASES = 10_000

_KEYS_BY_GRAIN = {
    "segment": ("release_id", "segment_id"),
    "release": ("release_id",),
    "all": (),
}


def release_ids(records: DataFrame) -> list[str]:
    """Return the distinct ``release_id`` values, oldest first."""
    ids_df = records.select("release_id").distinct()
    return sorted(
        row.release_id for row in collect_bounded(ids_df, MAX_RELEASES, "releases")
    )


def latest_release_id(records: DataFrame) -> str | None:
    return records.agg(F.max("release_id")).first()[0]


def aggregate_all_grains(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate a materialized table per segment, per release and overall.

    ``grain`` identifies the aggregation level, and rolled-up ids are set to ``*``.
    """

    def roll_up(grain: str, keys: tuple[str, ...]) -> DataFrame:
        totals = df.groupBy(*keys).agg(*aggregates)
        ids = [
            key if key in keys else F.lit("*").alias(key)
            for key in _KEYS_BY_GRAIN["segment"]
        ]
        return totals.select(
            F.lit(grain).alias("grain"), *ids, *totals.columns[len(keys) :]
        )

    return reduce(
        DataFrame.union,
        (roll_up(grain, keys) for grain, keys in _KEYS_BY_GRAIN.items()),
    )

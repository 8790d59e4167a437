"""Mix sources to target weights by balanced sampling with the cube method (Deville, Tillé, 2004).

A source sampled at rate 1.4 contributes every document once, and again with probability 0.4.
Independent sampling would miss the target due to variance. Instead, the *flight phase* moves the
inclusion probabilities in a random walk that preserves the expected word and document counts, until
all but two are 0 or 1. Blocks of documents run in parallel, their undecided documents are merged
for another flight phase, and the *landing phase* rounds the last two of each source. A source that
still misses its target is resampled with its long documents decided first, so that shorter ones
can compensate across all of its blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmill.llm.documents import DOC_ID, content_hash, select_documents
from linkmill.llm.words import SPACE
from linkmill.operators.frames import with_position
from linkmill.operators.skew import salted_lookup_join
from linkmill.storage.workspace import materialize

# Weights by source, or a function that adds a ``weight`` column to a table with one row per source.
Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]

BLOCK_DOCUMENTS = 2_048

# If the landing phase misses a source's word target by more than this fraction, the document count
# constraint is dropped.
TARGET_TOLERANCE = 0.01

_CONTENT = ("source", "text")
_EPSILON = 1e-9
_MAX_FLIGHT_PHASES = 50

# Null-safe join key for the source.
_SOURCE_KEY = "nvl('=' || source, '') AS source_key"
_SIZE_KEY = "size || source_key AS size_key"


def repeating_weights(*pattern: float) -> Weights:
    """Return weights that repeat ``pattern`` over the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_position(sources, [F.asc_nulls_last("source")], "place")
        weight = F.get(
            F.lit(list(map(float, pattern))), F.expr(f"int(place % {len(pattern)})")
        )
        return ranked.withColumn("weight", weight).drop("place")

    return assign_weights


def compute_source_targets(
    sources: DataFrame, weights: Weights, fraction: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` word count to a materialized table of ``source`` and ``source_size``.

    Allocates ``fraction`` of the total word count by weight. Targets are capped at ``max_repeats``
    times the source size, and the excess is redistributed until no source exceeds its cap.
    """
    weighted = (
        weights(sources)
        if callable(weights)
        else _with_listed_weights(sources, weights)
    )
    weight = F.expr("greatest(weight, 0D)")
    max_words = max_repeats * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * weight
        totals = weighted.agg(
            fraction * F.sum("source_size")
            - F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        remaining_words, uncapped_weight = totals.first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            break
        words_per_weight = remaining_words / uncapped_weight
    target = F.least(words_per_weight * weight, max_words.cast("double"))
    return weighted.select(*sources.columns, target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each (``doc_id``, ``source``, ``text``) row the mix includes.

    Returns one row per input row, with ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    the source's ``target``, ``copies`` (at most ``max_repeats``) and ``content_hash``.
    Documents are never split. A source misses its target by at most half a document, usually a
    short one. Its document count differs from the expected count by less than two, unless a
    document is so large that the word target takes priority. The result is deterministic,
    regardless of input order or partitioning.

    Null text has size 0, null is treated as a regular source, and a source with no weight or no
    words contributes nothing. Rows with a null or duplicate ``doc_id`` are sampled individually
    like any other row. Empty input returns no rows.
    """
    doc_sizes = materialize(
        docs.selectExpr(
            DOC_ID,
            "CAST(source AS string) AS source",
            f"bigint(nvl(regexp_count(text, r'[^{SPACE}]+'), 0)) AS size",
            content_hash(_CONTENT),
        )
    )
    doc_sizes = doc_sizes.selectExpr("*", _SOURCE_KEY)
    n_blocks = F.expr(f"1 + count(*) DIV {BLOCK_DOCUMENTS} AS n_blocks")
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), n_blocks
    )
    sources = compute_source_targets(
        materialize(sources), weights, fraction, max_repeats
    )
    rate = "target / greatest(source_size, 1)"
    units = salted_lookup_join(
        doc_sizes.drop("source"), sources, "source_key"
    ).selectExpr(
        "*",
        "0L AS stratum",
        f"{rate} % 1 AS chance",
        f"xxhash64(doc_id, content_hash, {seed:d}) AS draw",
    )
    sampled = materialize(
        _draw_balanced_sample(units, sources.agg(F.max("n_blocks")).first()[0] or 1)
    )
    errors = sampled.groupBy("source_key", "source_size", "target").agg(
        F.expr(f"abs(sum(size * bigint(chance)) - {rate} % 1 * source_size) AS miss")
    )
    off_target = errors.filter(f"miss > {TARGET_TOLERANCE} * target").select(
        "source_key", "miss"
    )
    if not off_target.isEmpty():
        sampled = _resample_missed_sources(units, sampled, off_target)
    copies = f"int(floor({rate}) + chance) AS copies"
    return sampled.selectExpr(
        "doc_id", "source", "size", "source_size", "target", copies, "content_hash"
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``plan_mix`` specifies."""
    return select_documents(
        docs, plan_mix(docs, weights, fraction, max_repeats, seed), _CONTENT
    )


def _with_listed_weights(
    sources: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    names = pa.array(list(weights), pa.string())
    values = pa.array(weights.values(), pa.float64())
    lookup = sources.sparkSession.createDataFrame(
        pa.table({"name": names, "weight": values})
    )
    return sources.join(lookup, F.expr("source <=> name"), "left").drop("name")


def _resample_missed_sources(
    units: DataFrame, sampled: DataFrame, off_target: DataFrame
) -> DataFrame:
    """Resample each ``off_target`` source in ``sampled`` if stratifying by size reduces its error.

    A task holds one row per distinct size in a source: fewer than 1.5 million for a trillion words.
    """
    size_counts = units.groupBy("source_key", "target", "chance", "size").agg(
        F.count("*").alias("n_documents"), F.min("draw").alias("draw")
    )
    by_source = size_counts.join(off_target, "source_key").groupBy("source_key")
    schema = (
        "source_key string, size bigint, stratum bigint, chance double, n_blocks bigint"
    )
    probs = materialize(
        by_source.applyInArrow(_inclusion_probabilities_by_size, schema)
    )
    max_blocks = probs.agg(F.max("n_blocks")).first()[0]
    if not max_blocks:
        return sampled
    adjusted = salted_lookup_join(
        sampled.drop("stratum", "chance").selectExpr("*", _SIZE_KEY),
        probs.selectExpr(_SIZE_KEY, "stratum", "chance", "n_blocks"),
        "size_key",
    )
    unchanged = salted_lookup_join(
        sampled, probs.select("source_key").distinct(), "source_key", "left_anti"
    )
    return unchanged.unionByName(
        _draw_balanced_sample(adjusted.select(units.columns), max_blocks)
    )


def _inclusion_probabilities_by_size(source: pa.Table) -> pa.Table:
    """Return a source's new probabilities by size, or no rows if they would not reduce ``miss``.

    In descending order, each size above the tolerance is allocated an integer number of documents,
    and the probabilities of smaller sizes absorb the remainder. Each such size is a ``stratum``
    sampled separately, so it yields exactly that number. The error from the remaining sizes is at
    most half the tolerance.
    """
    source = source.sort_by("size")
    sizes = source["size"].to_numpy()
    counts = source["n_documents"].to_numpy()
    target, prob, prev_error = (
        source[name][0].as_py() for name in ("target", "chance", "miss")
    )
    rng = Random(source["draw"][-1].as_py())
    is_long = sizes > TARGET_TOLERANCE * target
    available = sizes @ counts
    deficit, probs = prob * available, np.full(len(sizes), prob)
    for i in np.flatnonzero(is_long)[::-1]:
        n_floor, fraction = divmod(counts[i] * min(max(deficit / available, 0), 1), 1)
        available -= sizes[i] * counts[i]
        options = n_floor, min(n_floor + 1, counts[i])
        errors = {
            n: max(n * sizes[i] - deficit, deficit - n * sizes[i] - available, 0)
            for n in options
        }
        n_selected = min(
            options[::-1] if rng.random() < fraction else options, key=errors.get
        )
        probs[i], deficit = n_selected / counts[i], deficit - n_selected * sizes[i]
    if available:
        probs[~is_long] = np.clip(deficit / available, 0, 1)
    columns = {
        "source_key": source["source_key"],
        "size": sizes,
        "stratum": sizes * is_long,
        "chance": probs,
        "n_blocks": 1
        + np.where(is_long, counts, counts[~is_long].sum()) // BLOCK_DOCUMENTS,
    }
    reduces_error = max(-deficit, deficit - available) < prev_error - _EPSILON * target
    return pa.table(columns).slice(0, len(sizes) if reduces_error else 0)


def _draw_balanced_sample(units: DataFrame, max_blocks: int) -> DataFrame:
    """Resolve each ``chance`` to 0 or 1. Each pass leaves about 0.1% of its rows for the next."""
    decided = []
    while True:
        blocks = units.withColumn("block", F.expr("pmod(draw, n_blocks)"))
        sampled = blocks.groupBy("source", "stratum", "block").applyInArrow(
            _run_block_flight_phase, units.schema.toNullable()
        )
        if max_blocks == 1:
            return reduce(DataFrame.union, decided, sampled).drop("n_blocks")
        sampled = materialize(sampled)
        decided.append(sampled.filter("chance IN (0, 1)"))
        units = sampled.filter("chance NOT IN (0, 1)").withColumns(
            {
                "n_blocks": F.expr(f"1 + 2 * n_blocks DIV {BLOCK_DOCUMENTS}"),
                "draw": F.xxhash64("draw"),
            }
        )
        max_blocks = 1 + 2 * max_blocks // BLOCK_DOCUMENTS


def _run_block_flight_phase(block: pa.Table) -> pa.Table:
    block = block.sort_by([(name, "ascending") for name in ("size", "draw", "chance")])
    sizes = block["size"].to_pylist()
    probs = block["chance"].to_pylist()
    rng = Random(int(block["draw"].to_numpy().sum()))
    if block["n_blocks"][0].as_py() == 1:
        probs = cube_sample(
            sizes, probs, rng, TARGET_TOLERANCE * block["target"][0].as_py()
        )
    else:
        run_flight_phase(sizes, probs, rng)
    return block.drop_columns(["block", "chance"]).append_column(
        "chance", pa.array(probs)
    )


def run_flight_phase(
    sizes: Sequence[int], probs: list[float], rng: Random
) -> list[int]:
    """Update ``probs`` in place until at most two are fractional, and return their indices.

    Preserves each probability's expectation, their sum, and their sum weighted by ``sizes``, which
    must be ascending. Each step trades off the two largest undecided documents against the
    smallest, so large documents are decided while others remain to compensate for them.
    """
    undecided = [i for i, prob in enumerate(probs) if 0 < prob < 1]
    while len(undecided) > 2:
        a, b, c = undecided[0], undecided[-2], undecided[-1]
        # The cross product of (1, 1, 1) and the sizes is orthogonal to both.
        slopes = {
            a: sizes[b] - sizes[c],
            b: sizes[c] - sizes[a],
            c: sizes[a] - sizes[b],
        }
        slopes = {i: slope for i, slope in slopes.items() if slope} or {b: 1, c: -1}
        max_forward = min(
            ((slope > 0) - probs[i]) / slope for i, slope in slopes.items()
        )
        max_back = min((probs[i] - (slope < 0)) / slope for i, slope in slopes.items())
        step = (
            max_forward
            if rng.random() * (max_forward + max_back) < max_back
            else -max_back
        )
        for i, slope in slopes.items():
            prob = probs[i] + step * slope
            probs[i] = prob if _EPSILON < prob < 1 - _EPSILON else float(round(prob))
        undecided[-2:] = [i for i in (b, c) if 0 < probs[i] < 1]
        if not 0 < probs[a] < 1:
            del undecided[0]
    return undecided


def cube_sample(
    sizes: Sequence[int], probs: Sequence[float], rng: Random, tolerance: float
) -> list[float]:
    """Resolve ``probs`` to 0 or 1, within ``tolerance`` of the expected word count if possible.

    Exceeding the tolerance means a document is too large for the others to compensate for. In that
    case the largest documents are decided up front, the other probabilities are adjusted to restore
    the expected word count, and the flight phase is retried.
    """
    words, initial = np.array(sizes), np.array(probs)
    target, attempts = words @ initial, []
    for largest in range(len(sizes))[::-1][:_MAX_FLIGHT_PHASES]:
        sample = initial.tolist()
        _run_landing_phase(sizes, sample, run_flight_phase(sizes, sample, rng))
        attempts.append((abs(words @ sample - target), sample))
        if attempts[-1][0] <= tolerance:
            break
        deficit = target - words[largest + 1 :] @ initial[largest + 1 :]
        available = words[:largest].sum()
        errors = {
            0.0: max(deficit - available, 0),
            1.0: max(words[largest] - deficit, 0),
        }
        initial[largest] = min((sample[largest], 1 - sample[largest]), key=errors.get)
        initial[:largest] = np.clip(
            initial[:largest] + (target - words @ initial) / max(available, 1), 0, 1
        )
    return min(attempts)[1]


def _run_landing_phase(
    sizes: Sequence[int], probs: list[float], undecided: Sequence[int]
) -> None:
    """Round the undecided ``probs`` in place, minimizing word error, then document count error."""

    def rounding_errors(rounded: tuple[float, ...]) -> tuple[float, float]:
        deltas = [(value - probs[i], sizes[i]) for i, value in zip(undecided, rounded)]
        return abs(sum(delta * size for delta, size in deltas)), abs(
            sum(delta for delta, _ in deltas)
        )

    best = min(product((0.0, 1.0), repeat=len(undecided)), key=rounding_errors)
    for i, value in zip(undecided, best):
        probs[i] = value

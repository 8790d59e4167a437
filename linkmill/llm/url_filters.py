"""Filter captures against blocklists and allowlists as of each page's fetch time.

Lists change over time: a domain may be hijacked for a month, or cleaned up and delisted. Applying
today's list to old captures would drop legitimate pages and keep ones that should be blocked.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkmill.functions.urls import (
    canonical_host,
    is_valid_url,
    url_host,
    url_path_query,
)
from linkmill.operators.skew import salted_lookup_join
from linkmill.storage.workspace import materialize

_VERDICT_COLUMNS = ("list_name", "pattern", "valid_from", "valid_to")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated list entries into validity intervals for each block or allow rule.

    An entry has a ``list_name``, a ``pattern`` (a host with an optional path), a ``listed_on`` date
    and an ``action``: ``block``, ``allow`` or ``remove``. It applies from the start of that UTC day
    until the same list changes the pattern's action. Returns ``list_name``, ``pattern``,
    ``blocks``, ``valid_from`` and ``valid_to`` (exclusive; null if open-ended).

    For entries on the same day, precedence is ``block``, then ``allow``, then ``remove``.
    Duplicates have no effect. Entries without a pattern, date or known action are ignored. A null
    ``list_name`` is treated as a list of its own.
    """
    valid_entries = entries.select(
        F.col("list_name").cast("string").alias("list_name"),
        _normalize_url(
            F.regexp_replace(F.trim("pattern"), r"^(\w+://)?", "http://")
        ).alias("pattern"),
        F.col("listed_on").try_cast("date").alias("valid_from"),
        F.expr(
            "array_position(array('remove', 'allow', 'block'), lower(action)) AS strength"
        ),
    ).filter("pattern IS NOT NULL AND valid_from IS NOT NULL AND strength > 0")
    # Pre-aggregate so each window has at most one row per day, however often a pattern is listed.
    daily_entries = valid_entries.groupBy("list_name", "pattern", "valid_from").agg(
        F.max("strength").alias("strength")
    )
    history_window = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    return (
        daily_entries.withColumn("before", F.lag("strength").over(history_window))
        .filter("strength IS DISTINCT FROM before")
        .withColumn("valid_to", F.lead("valid_from").over(history_window))
        .filter("strength > 1")
        .selectExpr(
            "list_name", "pattern", "strength = 3 AS blocks", "valid_from", "valid_to"
        )
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each (``page_id``, ``url``, ``fetched_at``) row by the entries valid at fetch time.

    A host-only pattern matches the host and its subdomains; adding a path restricts it to pages at
    or below that path. Precedence is longest host, then longest path, then ``block`` over
    ``allow``, then list name in ascending order. Returns the three input columns, a ``verdict``
    (``blocked``, ``allowed`` or ``unlisted``) and the selected rule's ``list_name``, ``pattern``,
    ``valid_from`` and ``valid_to``.

    Captures with a null or malformed URL, or a null fetch time, are ``invalid``. Duplicate rows and
    null ids pass through. If ``entries`` is empty, all valid captures are ``unlisted``. If
    ``captures`` is empty, no rows are returned.
    """
    intervals = materialize(validity_intervals(entries))
    fetch_date = F.expr(
        "date_from_unix_date(floor(unix_seconds(timestamp(fetched_at)) / 86400))"
    )
    normalized = captures.select(
        "page_id",
        "url",
        "fetched_at",
        _normalize_url("url").alias("address"),
        fetch_date.alias("day"),
    )
    normalized = materialize(
        normalized.selectExpr("*", "concat(day, ' ', address) AS visit")
    )

    # Captures with the same address and day share a verdict, so deduplicate before the join.
    valid_captures = normalized.filter("visit IS NOT NULL")
    candidates = _explode_candidate_patterns(
        valid_captures.select("visit", "address", "day").distinct(), intervals
    )
    active_rules = salted_lookup_join(candidates, intervals, "pattern").filter(
        "valid_from <= day AND (day < valid_to OR valid_to IS NULL)"
    )
    precedence = (
        f"-n_labels, -n_segments, NOT blocks AS allows, {', '.join(_VERDICT_COLUMNS)}"
    )
    best_rules = materialize(
        active_rules.groupBy("visit").agg(F.expr(f"min(struct({precedence})) AS rule"))
    )
    classified = salted_lookup_join(
        valid_captures, best_rules, "visit", "left"
    ).unionByName(normalized.filter("visit IS NULL"), allowMissingColumns=True)
    verdict_expr = (
        "CASE WHEN visit IS NULL THEN 'invalid' WHEN rule IS NULL THEN 'unlisted'"
        " WHEN rule.allows THEN 'allowed' ELSE 'blocked' END AS verdict"
    )
    rule_columns = (f"rule.{name}" for name in _VERDICT_COLUMNS)
    return classified.selectExpr(
        "page_id", "url", "fetched_at", verdict_expr, *rule_columns
    )


def drop_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop rows that ``classify_captures`` marks ``blocked``, preserving columns and duplicates."""
    blocked = classify_captures(captures, entries).filter("verdict = 'blocked'")
    blocked_keys = materialize(blocked.select("url", "fetched_at").distinct())
    join_condition = [
        captures[name] == blocked_keys[name] for name in blocked_keys.columns
    ]
    return captures.join(blocked_keys, join_condition, "left_anti")


def _normalize_url(url: Column | str) -> Column:
    """Return the lowercased host plus the path, minus query and trailing slashes; null if invalid."""
    path = F.rtrim(F.substring_index(url_path_query(url), "?", 1), F.lit("/"))
    return F.when(is_valid_url(url), F.concat(canonical_host(url_host(url)), path))


def _explode_candidate_patterns(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Emit one row per ``pattern`` that could match a visit, up to the maximum listed depth."""

    def build_depth_exprs(column: str) -> tuple[str, str]:
        n_labels = f"size(split(substring_index({column}, '/', 1), '[.]'))"
        return n_labels, f"size(split({column}, '/')) - 1"

    max_depths = intervals.selectExpr(
        *(f"nvl(max({n}), 1)" for n in build_depth_exprs("pattern"))
    ).first()
    n_labels, n_segments = (
        f"least({n}, {limit})"
        for n, limit in zip(build_depth_exprs("address"), max_depths)
    )
    host_suffix = "substring_index(host, '.', -n_labels)"
    path_prefix = (
        "substr(substring_index(address, '/', n_segments + 1), length(host) + 1)"
    )
    return (
        visits.withColumn("host", F.substring_index("address", "/", 1))
        .selectExpr("*", f"explode(sequence(1, {n_labels})) AS n_labels")
        .selectExpr("*", f"explode(sequence(0, {n_segments})) AS n_segments")
        .withColumn("pattern", F.expr(f"{host_suffix} || {path_prefix}"))
        .drop("address", "host")
    )

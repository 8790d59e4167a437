"""Extract registered domains using public suffix list rules.

The rules compile to a few hash-set lookups in a single expression. Resolving a link's domain
therefore needs no join, and a page's links can be evaluated without exploding them into rows.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain, takewhile
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkmill.functions.literals import sql_in

# Marks the start of the private section (hosting services) of a public suffix list.
_PRIVATE_SECTION = "===BEGIN PRIVATE DOMAINS==="


class _RuleShape(NamedTuple):
    """Grouping key for rules that share a lookup set. Shapes that sort higher take precedence."""

    is_exception: bool
    n_labels: int
    wildcards: tuple[int, ...]  # 1-based label positions, counted from the right


@dataclass(frozen=True)
class SuffixRules:
    """Public suffix rules: plain (``co.uk``), wildcard (``*.ck``) and exception (``!www.ck``)."""

    rules: frozenset[str]

    @classmethod
    def parse(cls, lines: Iterable[str], include_private: bool = True) -> "SuffixRules":
        """Parse suffix list lines, skipping hosting service rules unless ``include_private``."""
        if not include_private:
            lines = takewhile(lambda line: _PRIVATE_SECTION not in line, lines)
        rules = (re.match(r"\S*", line)[0].lower() for line in lines)
        return cls(
            frozenset(rule for rule in rules if rule and not rule.startswith("//"))
        )

    def domain_of(self, column: str) -> Column:
        """Return the registered domain of the canonical hostname in ``column``.

        The registered domain is the public suffix plus one label. IP addresses and hostnames with
        no label beyond the suffix are returned unchanged.
        """
        return F.expr(self._domain_sql(f"`{column}`"))

    def domains_of(self, column: str) -> Column:
        """Return the registered domain of each hostname in an array column, as in ``domain_of``."""
        return F.expr(f"transform(`{column}`, name -> {self._domain_sql('name')})")

    def _domain_sql(self, host: str) -> str:
        patterns_by_shape = defaultdict(list)
        for rule in sorted(self.rules):
            pattern = rule.removeprefix("!")
            labels = pattern.split(".")[::-1]
            wildcards = tuple(i for i, label in enumerate(labels, 1) if label == "*")
            patterns_by_shape[
                _RuleShape(rule != pattern, len(labels), wildcards)
            ].append(pattern)
        # The top-level domain is a public suffix whether or not it is listed.
        patterns_by_shape.pop(_RuleShape(False, 1, ()), None)

        cases = [f"WHEN {_is_ip_address_sql(host)} THEN {host}"]
        if fast_path := _no_rule_applies_sql(
            host, chain.from_iterable(patterns_by_shape.values())
        ):
            cases.append(f"WHEN {fast_path} THEN {_last_labels_sql(host, 2)}")
        for shape, patterns in sorted(patterns_by_shape.items(), reverse=True):
            n_domain_labels = (
                shape.n_labels if shape.is_exception else shape.n_labels + 1
            )
            cases.append(
                f"WHEN {_match_sql(host, shape, patterns)} THEN {_last_labels_sql(host, n_domain_labels)}"
            )
        return f"CASE {' '.join(cases)} ELSE {_last_labels_sql(host, 2)} END"


def _last_labels_sql(host: str, n_labels: int) -> str:
    return f"substring_index({host}, '.', {-n_labels})"


def _is_ip_address_sql(host: str) -> str:
    starts_with_digit = f"{host} >= '0' AND {host} < ':'"
    is_ipv4 = rf"{starts_with_digit} AND {host} RLIKE r'^[0-9]+(?:\.[0-9]+){{3}}\z'"
    return f"startswith({host}, '[') OR ({is_ipv4})"


def _no_rule_applies_sql(host: str, patterns: Iterable[str]) -> str | None:
    """Build a fast-path predicate for the common case: no rule ends in a host's last two labels."""
    suffixes = sorted({".".join(pattern.split(".")[-2:]) for pattern in patterns})
    if any("." not in suffix or suffix.endswith("*") for suffix in suffixes):
        return None
    wildcard_tlds = [
        suffix.removeprefix("*.") for suffix in suffixes if suffix.startswith("*.")
    ]
    last_two_labels = _last_labels_sql(host, 2)
    tld = _last_labels_sql(host, 1)
    return f"NOT ({sql_in(last_two_labels, suffixes)} OR {sql_in(tld, wildcard_tlds)})"


def _match_sql(host: str, shape: _RuleShape, patterns: list[str]) -> str:
    """Build SQL matching the host's suffix to ``patterns``, masking wildcard labels with ``*``."""
    if not shape.wildcards:
        return sql_in(_last_labels_sql(host, shape.n_labels), patterns)
    n_trailing_labels = shape.wildcards[0] - 1
    parts = [
        (
            "'*'"
            if position in shape.wildcards
            else f"split_part({host}, '.', {-position})"
        )
        for position in range(shape.n_labels, n_trailing_labels, -1)
    ]
    if n_trailing_labels:
        parts.append(_last_labels_sql(host, n_trailing_labels))
    has_enough_labels = f"{_last_labels_sql(host, shape.n_labels - 1)} != {host}"
    masked_suffix = f"concat_ws('.', {', '.join(parts)})"
    return f"{sql_in(masked_suffix, patterns)} AND {has_enough_labels}"

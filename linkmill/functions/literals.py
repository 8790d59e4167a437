"""Helpers for embedding large lists of literals in SQL expressions."""

import re
from collections.abc import Iterable


def sql_in(value: str, constants: Iterable[str | int]) -> str:
    """Build a SQL predicate that tests whether the expression ``value`` is in ``constants``.

    A SQL string reaches the JVM in one call, whereas ``Column.isin`` makes several calls per
    constant. Spark evaluates either form as a hash-set lookup.
    """
    in_list = ", ".join(map(_sql_literal, constants))
    return f"{value} IN ({in_list})" if in_list else "false"


def _sql_literal(value: str | int) -> str:
    if isinstance(value, int):
        return str(value)
    # Escape the brace so that Spark does not apply variable substitution to ``${...}``.
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", value) + "'"

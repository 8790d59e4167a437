"""Anchor text normalization, tokenization and classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ANCHOR_KINDS = ("empty", "url", "brand", "keyword")

# Control characters 0x00-0x1F and the space character.
_PADDING = "".join(map(chr, range(0x21)))


def strip_padding(text: Column | str) -> Column:
    """Remove leading and trailing spaces and control characters."""
    return F.trim(text, F.lit(_PADDING))


def normalize_anchor(text: Column | str) -> Column:
    """Normalize anchor text for counting.

    Lowercase and trim the text, and collapse each run of ASCII whitespace to one space, so the
    result has no tabs or line breaks. Unicode spaces and HTML entities are left unchanged.
    """
    return F.regexp_replace(strip_padding(F.lower(text)), r"\s+", " ")


def words(text: Column | str) -> Column:
    """Split text on spaces and return the non-empty tokens in order."""
    return F.array_remove(F.split(text, " "), "")


def has_token(text: Column | str, token: str) -> Column:
    """Check for ``token`` in a whitespace-separated attribute (e.g. ``rel``), lowercased first."""
    return F.coalesce(
        F.array_contains(F.split(F.lower(text), r"\s"), token), F.lit(False)
    )


def anchor_kind(anchor: Column, target_domain: Column) -> Column:
    """Classify an anchor as ``empty``, ``url``, the target's ``brand`` or otherwise ``keyword``."""
    return (
        F.when(anchor == "", "empty")
        .when(
            anchor.rlike(r"^(?:https?://|www\.)") | anchor.contains(target_domain),
            "url",
        )
        .when(anchor.contains(F.substring_index(target_domain, ".", 1)), "brand")
        .when(anchor.isNotNull(), "keyword")
    )

"""URL validation and parsing.

Spark's ``parse_url`` rejects spaces, underscores and ``|``, all of which occur in working links,
so these functions use a more lenient pattern.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkmill.functions.text import strip_padding

_UP_TO_PATH = (
    r"^(?i:https?|ftp)://"
    r"(?:[^/?#@]*+@)?+"  # user info
    r"(\[[0-9A-Fa-f:.]++\]|[^/?#@:\[]++)"  # host
    r"(?::[0-9]*+)?"  # port
    r"(?=[/?#]|\z)"
)


def is_valid_url(url: Column | str) -> Column:
    """Check that a URL uses http, https or ftp and has a host, and that any port is numeric."""
    return strip_padding(url).rlike(_UP_TO_PATH)


def url_host(url: Column | str) -> Column:
    """Return the host in its original case, without user info or port; empty for an invalid URL."""
    return F.regexp_extract(strip_padding(url), _UP_TO_PATH, 1)


def url_path_query(url: Column | str) -> Column:
    """Return the raw path and query, without the fragment; empty for an invalid URL."""
    return F.regexp_extract(strip_padding(url), _UP_TO_PATH + r"([^#]*)", 2)


def strip_fragment(url: Column | str) -> Column:
    return F.substring_index(url, "#", 1)


def encode_line_breaks(url_text: Column | str) -> Column:
    """Percent-encode CR and LF in a URL or host so that it stays on one output line."""
    cr_encoded = F.replace(url_text, F.lit("\r"), F.lit("%0D"))
    return F.replace(cr_encoded, F.lit("\n"), F.lit("%0A"))


def canonical_host(host: Column) -> Column:
    """Lowercase the host and strip the trailing dot of a fully qualified name."""
    return F.lower(
        F.when(host.endswith("."), F.left(host, F.length(host) - 1)).otherwise(host)
    )


def page_key(url: Column | str) -> Column:
    """Return a normalized key shared by URL variants of the same page.

    Lowercase the host and drop the scheme, user info, port, fragment, leading ``www.`` and
    trailing slashes.
    """
    host = F.regexp_replace(F.lower(url_host(url)), r"^www\.", "")
    return F.concat(host, F.rtrim(url_path_query(url), F.lit("/")))


def ipv4_subnet(address: Column | str) -> Column:
    """Return the first three octets (/24 prefix) of an IPv4 address, or null for other input."""
    is_ipv4 = F.rlike(address, F.lit(r"^[0-9]+(?:\.[0-9]+){3}\z"))
    return F.when(is_ipv4, F.substring_index(address, ".", 3))

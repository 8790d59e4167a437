"""Parse crawl paths of the form ``crawl-data/<release>/segments/<id>/{warc,wat}/<file>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Location of the WAT metadata files within a segment.
WAT_FOLDER = "wat"
WAT_FILES = "*.wat.gz"

_SEGMENT_URI = r"(?s)segments/(.+)/"
_WAT_PATH = r"segments/([^/]+)/wat/[^/]+\.wat\.gz\z"
_WARC_PATH = r"^(crawl-data/[^/]+/segments/([^/]+))/warc/([^/]+)\.warc\.gz\z"


def _regexp_extract_or_null(text: Column | str, pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def extract_segment_folder(manifest_line: Column | str) -> Column:
    """Return the text before a manifest line's first ``warc``, or the whole line if it has none."""
    return F.substring_index(manifest_line, "warc", 1)


def segment_of_uri(uri: Column | str) -> Column:
    """Return the segment id between the first ``segments/`` and the last slash, or null."""
    return _regexp_extract_or_null(uri, _SEGMENT_URI, 1)


def segment_of_wat_path(path: Column | str) -> Column:
    """Return the segment id of a WAT file path, or null for any other path."""
    return _regexp_extract_or_null(path, _WAT_PATH, 1)


def release_of_wat_path(path: Column | str) -> Column:
    """Return the release name (the parent folder of ``segments``), or an empty string if absent."""
    return F.regexp_extract(path, r"(?:^|/)([^/]+)/" + _WAT_PATH, 1)


def segment_of_warc_path(path: Column | str) -> Column:
    """Return the segment id of a manifest's WARC path, or null if the path is malformed."""
    return _regexp_extract_or_null(path, _WARC_PATH, 2)


def warc_to_wat_path(warc_path: Column | str) -> Column:
    """Convert a valid WARC path from a manifest to the corresponding WAT file path."""
    return F.regexp_replace(warc_path, _WARC_PATH, "$1/wat/$3.warc.wat.gz")

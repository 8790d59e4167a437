"""Direct file listing and reading from Python workers, using Arrow file systems.

Spark's ``binaryFile`` source copies file contents several times before they reach Python, which
uses gigabytes of heap for a single crawl file. It also skips empty and hidden files.
"""

import re
from collections.abc import Mapping
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Set to false if storage is only accessible through Hadoop, e.g. via a credential provider.
DIRECT_READS_SETTING = "spark.linkmill.directReads"

_S3_SCHEMES = ("s3", "s3a", "s3n")
_SCHEMES = ("file", "hdfs", "gs", *_S3_SCHEMES)

# Maps Hadoop settings under ``fs.s3a.`` to the equivalent Arrow options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_USES_TLS = "connection.ssl.enabled"
_PROVIDERS = "aws.credentials.provider"


def can_read_directly(spark: SparkSession, *qualified_paths: str) -> bool:
    is_enabled = spark.conf.get(DIRECT_READS_SETTING, "true").lower() == "true"
    return is_enabled and all(
        path.partition(":")[0] in _SCHEMES for path in qualified_paths
    )


def storage_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's Hadoop settings that ``arrow_location`` supports."""
    key_pattern = "|".join(map(re.escape, [*_S3_OPTIONS, _USES_TLS, _PROVIDERS]))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return dict(
        hadoop_conf.getValByRegex(rf"^fs\.s3a\.(bucket\..+\.)?({key_pattern})$")
    )


def arrow_location(
    qualified_path: str, settings: Mapping[str, str]
) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and a path within it."""
    scheme, _, rest = qualified_path.partition(":")
    if scheme not in _S3_SCHEMES:
        return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
    path = rest.lstrip("/")
    return fs.S3FileSystem(**s3_options(path.partition("/")[0], settings)), path


def s3_options(bucket: str, settings: Mapping[str, str]) -> dict[str, str | bool]:
    """Build Arrow's S3 options for a bucket. As in Hadoop, per-bucket settings take precedence."""

    def get_setting(name: str) -> str:
        return settings.get(
            f"fs.s3a.bucket.{bucket}.{name}", settings.get(f"fs.s3a.{name}", "")
        )

    options = {
        option: get_setting(name)
        for name, option in _S3_OPTIONS.items()
        if get_setting(name)
    }
    if get_setting(_USES_TLS).lower() == "false":
        options["scheme"] = "http"
    if "Anonymous" in get_setting(_PROVIDERS) and "access_key" not in options:
        options["anonymous"] = True
    if not options.keys() & {"region", "endpoint_override"}:
        options["region"] = fs.resolve_s3_region(bucket)
    return options

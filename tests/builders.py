"""Builders for small test crawls. All pages, hosts and corrupt data are synthetic."""

import gzip
import json
import zlib
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkmill.functions.domains import SuffixRules
from linkmill.sources.tables import SCHEMAS

SUFFIX_LINES = ["// made up", "test", "co.test", "*.zone.test", "!city.zone.test"]
RULES = SuffixRules.parse(SUFFIX_LINES)
START = datetime(2022, 3, 1, tzinfo=UTC)

_ids = count()


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dict or tuple rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def make_records_df(spark: SparkSession, records) -> DataFrame:
    return make_df(spark, SCHEMAS["wat_records"], records)


def make_lines_df(spark: SparkSession, **lines_by_segment) -> DataFrame:
    rows = [
        (segment, "part-0", line)
        for segment, lines in lines_by_segment.items()
        for line in lines
    ]
    return make_df(spark, SCHEMAS["anchor_lines"], rows)


def link(url, text="text", **extra_fields) -> dict:
    return {"path": "A@/href", "url": url, "text": text, **extra_fields}


def links_to(*names: str, text="text") -> list[dict]:
    return [link(f"http://{name}.test/", text) for name in names]


def document(url, links=(), status="200", location=None, kind="response") -> str:
    response = {
        "Response-Message": {"Status": status},
        "Headers": {"Location": location},
        "HTML-Metadata": {"Links": links},
    }
    header = {"WARC-Type": kind, "WARC-Target-URI": url, "WARC-IP-Address": "10.0.0.1"}
    payload = {"HTTP-Response-Metadata": response}
    return json.dumps(
        {"Envelope": {"WARC-Header-Metadata": header, "Payload-Metadata": payload}}
    )


def record(
    body, *, segment="1.4", release="R1", minute=0, record_type="metadata"
) -> dict:
    """Build a ``wat_records`` row. Record IDs increase with each call."""
    return {
        "record_id": f"<urn:test:{next(_ids):08d}>",
        "release_id": release,
        "segment_id": segment,
        "file_path": f"crawl-data/{release}/segments/{segment}/wat/f.warc.wat.gz",
        "record_type": record_type,
        "warc_date": START + timedelta(minutes=minute),
        "landed_at": START + timedelta(days=1, minutes=minute % 7),
        "target_uri": None,
        "body": body,
    }


def page(url, links=(), *, status="200", location=None, **record_kwargs) -> dict:
    return record(document(url, links, status, location), **record_kwargs)


def warc_record(body: str | bytes, record_type="metadata", **headers: str) -> bytes:
    content = body.encode() if isinstance(body, str) else body
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<urn:test:{next(_ids):08d}>",
        "WARC-Date": "2022-03-01T00:00:00Z",
        "Content-Length": len(content),
        **{name.replace("_", "-"): value for name, value in headers.items()},
    }
    header_block = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.0\r\n{header_block}\r\n".encode() + content + b"\r\n\r\n"


def wat_bytes(*bodies: str) -> bytes:
    """Build the contents of a WAT file with one gzip member per record."""
    return b"".join(gzip.compress(warc_record(body)) for body in bodies)


def write_file(path: Path, content: bytes | str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def write_wat(root: Path, segment: str, content: bytes, name: str = "a.wat.gz") -> str:
    """Write a WAT file to a segment of release R1 and return the segment directory."""
    segment_dir = root / "crawl-data" / "R1" / "segments" / segment
    write_file(segment_dir / "wat" / name, content)
    return f"{segment_dir}/"


def read_lines_by_file(directory: Path) -> list[list[str]]:
    """Read the lines of each part file in a directory without using Spark."""
    contents = (
        (
            zlib.decompress(path.read_bytes())
            if path.suffix == ".deflate"
            else path.read_bytes()
        )
        for path in sorted(directory.glob("part-*"))
    )
    return [content.decode().split("\n")[:-1] for content in contents]


def read_sorted_lines(directory: Path) -> list[str]:
    return sorted(line for lines in read_lines_by_file(directory) for line in lines)


def visible_names(directory: Path) -> list[str]:
    return sorted(path.name for path in directory.glob("[!_.]*"))

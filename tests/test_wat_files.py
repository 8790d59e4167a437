"""Tests for reading WAT files. The corrupt files are synthetic."""

import gzip
from io import BytesIO
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkmill.errors import BadInputError
from linkmill.plans.ingest import read_corrupt_files, ingest_records
from linkmill.sources import warc, wat
from linkmill.sources.tables import SCHEMAS
from linkmill.storage.direct import (
    DIRECT_READS_SETTING,
    arrow_location,
    storage_settings,
)
from tests.builders import START, make_df, write_wat, warc_record, wat_bytes
from tests.compare import assert_same_rows

VALID_WAT_BYTES = wat_bytes("one", "two")
CORRUPT_FILE_CASES = {
    "zero": (b"", "empty"),
    "cut-stream": (VALID_WAT_BYTES[:-3], "bad_gzip"),
    "error-page": (b"<html>try later</html>", "bad_gzip"),
    "padded": (VALID_WAT_BYTES + b"\0\0", "bad_gzip"),
    "checksum": (VALID_WAT_BYTES[:-8] + b"\0\0\0\0" + VALID_WAT_BYTES[-4:], "bad_gzip"),
    "junk-and-cut": (gzip.compress(b"junk") + VALID_WAT_BYTES[:-3], "bad_gzip"),
    "cut-record": (
        VALID_WAT_BYTES + gzip.compress(warc_record("three")[:-6]),
        "bad_record",
    ),
    "long-body": (
        gzip.compress(warc_record("three", Content_Length="2")),
        "bad_record",
    ),
    "no-length": (gzip.compress(warc_record("", Content_Length=None)), "bad_record"),
    "trailing-line": (VALID_WAT_BYTES + gzip.compress(b"\r\n"), "bad_record"),
}


def make_wat_files_df(spark, contents: dict[str, bytes]):
    rows = [
        (f"R/segments/1/wat/{name}.wat.gz", START, data)
        for name, data in contents.items()
    ]
    return make_df(spark, SCHEMAS["wat_files"], rows)


@settings(max_examples=200, deadline=None, database=None)
@given(
    bodies=st.lists(st.binary(max_size=60) | st.just(warc_record("inner")), max_size=5),
    member_size=st.integers(1, 400),
    block_size=st.integers(1, 400),
)
def test_records_round_trip_for_any_gzip_member_and_block_size(
    bodies, member_size, block_size
):
    uncompressed = b"".join(map(warc_record, bodies))
    members = (
        uncompressed[i : i + member_size]
        for i in range(0, len(uncompressed) + 1, member_size)
    )
    gzip_stream = BytesIO(b"".join(map(gzip.compress, members)))
    with patch.object(warc, "_UNPACKED_STEP", block_size):
        assert [
            body
            for _, block_bodies in warc.iter_record_blocks(gzip_stream)
            for body in block_bodies
        ] == bodies


def test_corrupt_files_yield_no_records(spark):
    files_df = make_wat_files_df(
        spark,
        {"sound": VALID_WAT_BYTES}
        | {name: case[0] for name, case in CORRUPT_FILE_CASES.items()},
    )
    file_name_expr = r"regexp_extract(file_path, 'wat/([^.]+)', 1)"
    assert_same_rows(
        wat.unpack_records(files_df).selectExpr(file_name_expr, "damage", "body"),
        [("sound", None, "one"), ("sound", None, "two")]
        + [(name, reason, None) for name, (_, reason) in CORRUPT_FILE_CASES.items()],
    )
    temp_file_df = make_df(
        spark,
        SCHEMAS["wat_files"],
        [("segments/1/wat/x.wat.gz.tmp", START, VALID_WAT_BYTES)],
    )
    audit_df = wat.audit_files(files_df.union(temp_file_df))
    assert_same_rows(
        audit_df.selectExpr(file_name_expr, "status", "size_bytes", "n_records"),
        [
            ("sound", "ok", len(VALID_WAT_BYTES), 2),
            ("x", "ignored", len(VALID_WAT_BYTES), 0),
        ]
        + [
            (name, reason, len(data), 0)
            for name, (data, reason) in CORRUPT_FILE_CASES.items()
        ],
    )


@pytest.mark.parametrize("held_bytes", [wat.MAX_HELD_BYTES, 500])
def test_multi_block_file_is_read_atomically(spark, monkeypatch, held_bytes):
    monkeypatch.setattr(wat, "MAX_HELD_BYTES", held_bytes)
    monkeypatch.setattr(warc, "_STORED_STEP", 100)
    monkeypatch.setattr(warc, "_UNPACKED_STEP", 100)
    multi_block_bytes = wat_bytes(*map(str, range(20)))
    records_df = wat.unpack_records(
        make_wat_files_df(
            spark, {"whole": multi_block_bytes, "cut": multi_block_bytes[:-1]}
        )
    )
    expected = [(str(i), None) for i in range(20)] + [(None, "bad_gzip")]
    assert_same_rows(records_df.select("body", "damage"), expected)


def test_headers_are_null_if_missing_or_malformed(spark):
    records = [
        warc_record("é\r\n", WARC_Target_URI="http://ü.test/a b"),
        warc_record("", record_type=None, WARC_Date="2022-13-45T00:00:00Z"),
        warc_record(b"\xff", "warcinfo", WARC_Date="2022"),
    ]
    records_df = wat.unpack_records(
        make_wat_files_df(spark, {"a": gzip.compress(b"".join(records))})
    )
    assert_same_rows(
        records_df.select("record_type", "target_uri", "warc_date", "body"),
        [
            ("metadata", "http://ü.test/a b", START, "é\r\n"),
            (None, None, None, ""),
            ("warcinfo", None, None, "\ufffd"),
        ],
    )


@pytest.fixture(params=["true", "false"])
def either_reader(spark, request):
    spark.conf.set(DIRECT_READS_SETTING, request.param)
    yield
    spark.conf.unset(DIRECT_READS_SETTING)


@pytest.mark.usefixtures("either_reader")
def test_ingest_reads_directories_and_reports_corrupt_files(spark, tmp_path):
    crawl_dir = tmp_path / "my crawl 100%"
    table_path = str(tmp_path / "records")
    segment_dirs = [
        write_wat(crawl_dir, "1.4", wat_bytes("a")),
        write_wat(crawl_dir, "1.40", wat_bytes("b")),
    ]
    write_wat(crawl_dir, "1.4", b"", "empty.wat.gz")
    write_wat(crawl_dir, "1.4", VALID_WAT_BYTES[:-1], "cut.wat.gz")
    write_wat(crawl_dir, "1.4", VALID_WAT_BYTES, "landing.wat.gz.tmp")
    write_wat(crawl_dir, "2.0", wat_bytes("not asked for"))

    with pytest.raises(BadInputError):
        ingest_records(spark, segment_dirs, table_path, strict=True)
    with pytest.raises(FileNotFoundError):
        ingest_records(
            spark, [*segment_dirs, f"{crawl_dir}/crawl-data/R1/segments/9"], table_path
        )

    records_df = ingest_records(
        spark, segment_dirs, table_path, relative_to=str(crawl_dir)
    )
    assert_same_rows(
        records_df.select("release_id", "segment_id", "file_path", "body"),
        [
            ("R1", "1.4", "crawl-data/R1/segments/1.4/wat/a.wat.gz", "a"),
            ("R1", "1.40", "crawl-data/R1/segments/1.40/wat/a.wat.gz", "b"),
        ],
    )
    assert_same_rows(
        read_corrupt_files(spark, table_path).select("damage"),
        [("empty",), ("bad_gzip",)],
    )


@pytest.mark.usefixtures("either_reader")
def test_hidden_files_are_read_or_reported_as_unreadable(spark, tmp_path):
    table_path = str(tmp_path / "records")
    file_names = ["_b.wat.gz", ".c.wat.gz"]
    segment_dirs = [
        write_wat(tmp_path, "1", wat_bytes(name), name) for name in file_names
    ]
    bodies_df = ingest_records(spark, segment_dirs, table_path).select("body")
    expected = (
        file_names
        if spark.conf.get(DIRECT_READS_SETTING) == "true"
        else ["unreadable"] * 2
    )
    assert_same_rows(
        bodies_df.union(read_corrupt_files(spark, table_path).select("damage")),
        zip(expected),
    )


def test_empty_crawl_yields_no_records_with_missing_ok(spark, tmp_path):
    records_df = ingest_records(
        spark, f"{tmp_path}/segments/*", f"{tmp_path}/t", missing_ok=True
    )
    assert records_df.isEmpty()


def test_hadoop_settings_propagate_to_direct_reader(spark):
    # The credentials and endpoints are fake, and no network requests are made.
    session = spark.newSession()
    s3a_config = {
        "access.key": "anyone",
        "secret.key": "made-up",
        "endpoint.region": "eu-west-1",
    }
    s3a_config |= {
        "bucket.crawl.access.key": "reader",
        "bucket.crawl.endpoint": "store.test:9000",
    }
    for name, value in s3a_config.items():
        session.conf.set(f"fs.s3a.{name}", value)
    file_system, path = arrow_location(
        "s3a://crawl/a b/c.wat.gz", storage_settings(session)
    )
    (options,) = file_system.__reduce__()[1]
    assert path == "crawl/a b/c.wat.gz"
    assert [
        options[name] for name in ("access_key", "secret_key", "endpoint_override")
    ] == [*("reader", "made-up", "store.test:9000")]

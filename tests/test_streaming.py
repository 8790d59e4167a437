"""Tests for streaming jobs with restarts, replayed batches, duplicates and late data."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linkmill.plans.extraction import AnchorOutput
from linkmill.sinks.quarantine import BAD_LINES_SCHEMA, read_quarantine
from linkmill.sources.lines import read_lines_stream
from linkmill.sources.tables import SCHEMAS, read_records_stream
from linkmill.streaming import tables
from linkmill.streaming.intake import read_intake_counts, start_intake
from tests.builders import (
    RULES,
    START,
    arrow_table,
    document,
    link,
    links_to,
    page,
    write_file,
    write_wat,
    record,
    wat_bytes,
)
from tests.compare import sorted_rows


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash between writing and committing a batch, so a restart replays it."""
    last_batch_id = max(
        int(path.name) for path in output_dir.glob("_progress/commits/[0-9]*")
    )
    for path in output_dir.glob(f"_progress/commits/*{last_batch_id}*"):
        path.unlink()


def run_batches_with_replay(spark, tmp_path: Path, table_cls, *batches):
    """Run a table's streaming job once per batch, simulating a crash after the first."""
    table = table_cls(spark, f"{tmp_path}/table")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for batch_index, records in enumerate(batches):
        pq.write_table(
            arrow_table(SCHEMAS["wat_records"], records),
            landing_dir / f"{batch_index}.parquet",
        )
        table.start(
            read_records_stream(spark, str(landing_dir)), RULES
        ).awaitTermination()
        if batch_index == 0:
            delete_last_commit(tmp_path / "table")
    return table


def test_intake_counts_each_file_once_including_late_arrivals(spark, tmp_path):
    output = AnchorOutput(f"{tmp_path}/out", by_host=True)
    content = wat_bytes(document("http://a.test/", links_to("x", "y")))

    def run_intake():
        input_glob = f"{tmp_path}/crawl-data/*/segments/*"
        start_intake(spark, input_glob, RULES, [output]).awaitTermination()

    write_wat(tmp_path, "1.4", content)
    write_wat(tmp_path, "1.4", b"", "empty.wat.gz")
    write_wat(tmp_path, "1.4", content, "_hidden.wat.gz")
    run_intake()
    delete_last_commit(tmp_path / "out")
    segment_dir = write_wat(tmp_path, "1.4", content, "late.wat.gz")
    os.utime(f"{segment_dir}wat/late.wat.gz", (START.timestamp(), START.timestamp()))
    write_wat(tmp_path, "1.40", content)
    write_wat(tmp_path, "1.40", content[:-1], "cut.wat.gz")
    write_wat(tmp_path, "1.40", content, "landing.wat.gz.tmp")
    run_intake()

    expected = [("1.4", "a.test", "text", 6), ("1.40", "a.test", "text", 2)]
    assert sorted_rows(read_intake_counts(spark, output)) == expected
    quarantined_df = read_quarantine(spark, f"{tmp_path}/out/_quarantine").select(
        "segment_id", "reason"
    )
    assert sorted_rows(quarantined_df) == [("1.4", "empty"), ("1.40", "bad_gzip")]


def test_intake_rejects_threshold_on_partial_counts(spark, tmp_path):
    with pytest.raises(ValueError, match="threshold"):
        start_intake(
            spark, str(tmp_path), RULES, [AnchorOutput(f"{tmp_path}/out", threshold=5)]
        )


def test_totals_include_counts_below_threshold(spark, tmp_path):
    totals = tables.AnchorTotalsStream(spark, f"{tmp_path}/table")
    write_file(tmp_path / "in/1/part-0", "a\t3\nb\t5\nmade-up bad line\n")
    totals.start(read_lines_stream(spark, f"{tmp_path}/in/*")).awaitTermination()
    assert sorted_rows(totals.read(threshold=5)) == []

    delete_last_commit(tmp_path / "table")
    write_file(tmp_path / "in/2/part-0", "a\t3\n")
    totals.start(read_lines_stream(spark, f"{tmp_path}/in/*")).awaitTermination()
    assert sorted_rows(totals.read(threshold=5)) == [("a", 6)]
    bad_lines_df = read_quarantine(spark, totals.quarantine, BAD_LINES_SCHEMA)
    assert sorted_rows(bad_lines_df) == [("1", "part-0", "made-up bad line", "no_tab")]


def test_hosts_per_anchor_counts_distinct_hosts_across_batches(spark, tmp_path):
    page_a, page_b = (
        page(f"http://{name}.test/", links_to("x", "y", text="")) for name in "ab"
    )
    assert sorted_rows(
        run_batches_with_replay(
            spark, tmp_path, tables.HostsPerAnchorStream, [page_a], [page_a, page_b]
        ).read()
    ) == [("", 2)]


def test_link_pages_are_deduplicated(spark, tmp_path):
    first_page, duplicate_page, other_page = (
        page(f"http://{name}.test/links", links_to(*"vwxyz")) for name in "aab"
    )
    table = run_batches_with_replay(
        spark,
        tmp_path,
        tables.LinkPagesStream,
        [first_page, first_page],
        [duplicate_page, other_page],
    )
    assert sorted_rows(table.read()) == [
        ("http://a.test/links", first_page["record_id"]),
        ("http://b.test/links", other_page["record_id"]),
    ]


def test_late_records_update_their_event_time_window(spark, tmp_path):
    link_page = page("http://a.test/links", links_to(*"vwxyz"), minute=59)
    future_record = record("", minute=60 * 24 * 90)
    late_record = record("plain", record_type="warcinfo")
    table = run_batches_with_replay(
        spark,
        tmp_path,
        tables.HourlyYieldStream,
        [link_page, link_page, future_record],
        [link_page, late_record],
    )
    assert sorted_rows(table.read()) == [
        (START, 2, 1, 1, 0, 5),
        (START + timedelta(days=90), 1, 0, 0, 1, 0),
    ]


def test_late_arriving_earlier_link_replaces_first_backlink(spark, tmp_path):
    later_page = page("http://a.test/new", links_to("x", "y"), minute=9)
    earlier_page = page(
        "http://a.test/old", [link("http://x.test/", None), link("http://x.test/")]
    )
    table = run_batches_with_replay(
        spark, tmp_path, tables.FirstBacklinksStream, [later_page], [earlier_page]
    )
    assert sorted_rows(table.read()) == [
        ("x.test", "a.test", START, "http://a.test/old", None),
        ("y.test", "a.test", START + timedelta(minutes=9), "http://a.test/new", "text"),
    ]

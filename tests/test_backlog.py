"""Test the segment list, the ledger, and stopping, resuming and retrying backlog runs."""

import gzip
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linkmill.errors import UnfinishedSegmentsError
from linkmill.operators.segments import pending_segments
from linkmill.plans.backlog import Backlog, records_in_table
from linkmill.plans.file_backlog import FileBacklog, SegmentFiles
from linkmill.plans.ledger import Attempt, Ledger
from linkmill.plans.segment_list import build_segment_list
from linkmill.plans.workflow import run_workflow
from linkmill.sources.lines import read_list
from tests.builders import (
    RULES,
    document,
    read_sorted_lines,
    links_to,
    page,
    write_file,
    write_wat,
    make_records_df,
    visible_names,
    wat_bytes,
)
from tests.compare import assert_same_rows, sorted_rows


def uri(segment: str) -> str:
    return f"s3://bucket.test/R1/segments/{segment}/"


def segment_list(spark, tmp_path, *lines: str):
    return read_list(
        spark, str(write_file(tmp_path / "list.txt", "\n".join(lines) + "\n"))
    )


def write_manifest(path: Path, *segments: str) -> None:
    lines = (
        f"crawl-data/R1/segments/{segment}/warc/f.warc.gz\n" for segment in segments
    )
    write_file(path, gzip.compress("".join(lines).encode()))


def ledger_statuses(backlog: Backlog) -> list[tuple]:
    return sorted_rows(backlog.ledger.read().select("segment_id", "status"))


@pytest.fixture
def backlog(spark, tmp_path) -> Backlog:
    fetches = [
        page("http://a.test/", links_to("b", text=segment), segment=segment)
        for segment in "123"
    ]
    source = records_in_table(make_records_df(spark, fetches))
    return Backlog(
        source, RULES, Ledger(spark, f"{tmp_path}/ledger"), f"{tmp_path}/out"
    )


def test_segment_list_is_sorted_and_overwritten_on_rerun(spark, tmp_path):
    pattern = f"{tmp_path}/paths/*.gz"
    list_path = tmp_path / "segments.txt"
    write_manifest(tmp_path / "paths/a.gz", "1.40", "1.40")
    build_segment_list(spark, pattern, str(list_path), "s3://b/")
    write_manifest(tmp_path / "paths/b.gz", "2", "1.4")
    segments_df = build_segment_list(spark, pattern, str(list_path), "s3://b/")
    assert sorted_rows(segments_df.select("list_pos", "segment_id")) == [
        (1, "1.4"),
        (2, "1.40"),
        (3, "2"),
    ]
    expected = [
        f"s3://b/crawl-data/R1/segments/{segment}/" for segment in ("1.4", "1.40", "2")
    ]
    assert list_path.read_text().splitlines() == expected


def test_pending_segments_are_tracked_per_mode(spark, tmp_path):
    segments_df = segment_list(
        spark, tmp_path, uri("1.4"), uri("1.40"), "", "stray", uri("1.4")
    )
    ledger = Ledger(spark, f"{tmp_path}/ledger")
    assert pending_segments(segments_df, ledger.read()).count() == 6
    ledger.log("link", [Attempt("1.4", uri("1.4"), "made-up failure")])
    assert_same_rows(
        pending_segments(segments_df, ledger.read()).drop("segment_uri"),
        [
            *(("anchor", "1.4", 1), ("anchor", None, 2), ("anchor", "1.40", 3)),
            *(("link", None, 1), ("link", "1.40", 2)),
        ],
    )


def test_stopped_run_resumes_with_pending_segments(spark, tmp_path, backlog):
    segments_df = segment_list(
        spark, tmp_path, "stray", uri("absent"), uri("1"), uri("2")
    )

    def request_stop_and_read(batch):
        write_file(Path(backlog.stop_marker), "")
        return backlog.source(batch)

    replace(backlog, source=request_stop_and_read, segments_per_wave=1).run(segments_df)
    assert ledger_statuses(backlog) == [("2", "done")]
    assert backlog.run(segments_df) == []

    Path(backlog.stop_marker).unlink()
    assert [attempt.segment_id for attempt in backlog.run(segments_df)] == [
        "1",
        "absent",
        None,
    ]
    assert backlog.run(segments_df) == []
    expected_statuses = [
        (None, "failed"),
        ("1", "done"),
        ("2", "done"),
        ("absent", "failed"),
    ]
    assert ledger_statuses(backlog) == expected_statuses
    assert visible_names(tmp_path / "out") == ["1", "2"]


def test_failed_segment_is_isolated_and_retried_on_request(spark, tmp_path, backlog):
    segments_df = segment_list(spark, tmp_path, uri("1"), uri("2"))
    write_file(tmp_path / "out/2/part-0", "a.test\tleftover\t1\n")

    def read_with_task_failure(batch):
        body = F.expr("if(segment_id = '2', raise_error('made-up read error'), body)")
        return backlog.source(batch).repartition(2).withColumn("body", body)

    replace(backlog, source=read_with_task_failure).run(segments_df)
    assert ledger_statuses(backlog) == [("1", "done"), ("2", "failed")]
    assert backlog.run(segments_df) == []

    files_before_retry = visible_names(tmp_path / "out/1")
    assert backlog.retry_failed() == [Attempt("2", uri("2"), None)]
    assert backlog.retry_failed() == []
    assert read_sorted_lines(tmp_path / "out/2") == ["a.test\t2\t1"]
    assert visible_names(tmp_path / "out/1") == files_before_retry


def test_workflow_processes_only_new_segments(spark, tmp_path):
    def run():
        return run_workflow(
            spark, f"{tmp_path}/paths", str(tmp_path), RULES, f"{tmp_path}/work"
        )

    write_manifest(tmp_path / "paths/0.gz", "never-fetched")
    assert sorted_rows(run()) == []

    for segment, host in ("1", "a"), ("2", "b"), ("unlisted", "c"):
        write_wat(
            tmp_path,
            segment,
            wat_bytes(document(f"http://{host}.test/", links_to("x", "y"))),
        )
    write_manifest(tmp_path / "paths/1.gz", "1")
    assert sorted_rows(run()) == [("text", 1)]

    first_output = visible_names(tmp_path / "work/anchor/segments/1")
    write_manifest(tmp_path / "paths/2.gz", "2")
    assert sorted_rows(run()) == [("text", 2)]
    assert read_sorted_lines(tmp_path / "work/anchor/result") == ["text\t2"]
    assert visible_names(tmp_path / "work/anchor/segments/1") == first_output


def test_workflow_publishes_nothing_until_every_segment_is_read(
    spark, tmp_path, monkeypatch
):
    def run():
        return run_workflow(
            spark, f"{tmp_path}/paths", str(tmp_path), RULES, f"{tmp_path}/work"
        )

    def write_page(segment: str, host: str):
        content = wat_bytes(document(f"http://{host}.test/", links_to("x")))
        write_wat(tmp_path, segment, content, f"{host}.wat.gz")

    def read_with_failure(source, batch, original_read=SegmentFiles.__call__):
        if "2" in batch:
            raise OSError("made-up read error")
        return original_read(source, batch)

    write_manifest(tmp_path / "paths/0.gz", "1", "2", "late")
    write_page("1", "a")
    write_page("2", "b")
    monkeypatch.setattr(SegmentFiles, "__call__", read_with_failure)
    with pytest.raises(UnfinishedSegmentsError, match="segments/2/"):
        run()
    monkeypatch.undo()
    assert visible_names(tmp_path / "work/anchor") == ["segments"]

    write_page("late", "c")
    write_page("1", "d")
    assert sorted_rows(run()) == [("text", 4)]


@pytest.mark.parametrize("mode", ["anchor", "link"])
def test_failed_retry_removes_stale_output(spark, tmp_path, backlog, mode):
    backlog = replace(backlog, mode=mode)
    write_file(tmp_path / "out/absent/part-0", "a.test\tleftover\t1\n")
    backlog.ledger.log(mode, [Attempt("absent", uri("absent"), "made-up failure")])
    assert [bool(attempt.error) for attempt in backlog.retry_failed()] == [True]
    assert backlog.output.read(spark).isEmpty()


def test_reads_segments_from_listed_uris(spark, tmp_path):
    content = wat_bytes(document("http://a.test/", links_to("x")))
    valid_uri = write_wat(tmp_path / "a", "1", content)
    mirror_uri = write_wat(tmp_path / "b", "1", b"")
    truncated_uri = write_wat(tmp_path / "a", "2", content[:-1])
    missing_uri = f"{tmp_path}/c/segments/1/"
    write_file(tmp_path / "out/2/part-0", "a.test\tleftover\t1\n")
    source = SegmentFiles.at_listed_uris(spark)
    ledger = Ledger(spark, f"{tmp_path}/ledger")
    backlog = FileBacklog(source, RULES, ledger, f"{tmp_path}/out")

    backlog.run(
        segment_list(spark, tmp_path, "stray", truncated_uri, valid_uri, missing_uri)
    )
    extended_df = segment_list(
        spark, tmp_path, mirror_uri, "stray", truncated_uri, valid_uri, missing_uri
    )
    assert len(backlog.run(extended_df)) == 1 and backlog.run(extended_df) == []
    assert_same_rows(
        backlog.report().drop("run_mode", "segment_id"),
        [
            *(
                (valid_uri, "done", 1, 0, 1),
                (truncated_uri, "done", 1, 1, 0),
                (mirror_uri, "failed", 1, 1, 0),
            ),
            *((missing_uri, "failed", 0, 0, 0), ("stray", "failed", 0, 0, 0)),
        ],
    )

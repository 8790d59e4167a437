"""Test typical sequences of CLI commands end to end."""

import pytest

from linkmill.cli import main
from tests.builders import (
    SUFFIX_LINES,
    document,
    read_sorted_lines,
    links_to,
    write_file,
    write_wat,
    wat_bytes,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temporary directory containing a small crawl."""
    for segment in "ab":
        link_page = document(
            f"http://{segment}.test/links", links_to(*"vwxyz", text="Shop")
        )
        write_wat(tmp_path, segment, wat_bytes(link_page, link_page))
        write_file(
            tmp_path / "paths" / segment,
            f"crawl-data/R1/segments/{segment}/warc/f.warc.gz\n",
        )
    write_file(tmp_path / "suffixes", "\n".join(SUFFIX_LINES))
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_segment_list_backlog_and_aggregate_anchors(run, tmp_path, capsys):
    assert run("segment-list @/paths @/list --prefix @/") == 0
    assert (
        run("backlog @/list @/anchors --ledger @/ledger --suffix-list @/suffixes") == 0
    )
    assert run("aggregate-anchors @/anchors/* @/hosts --hosts count --threshold 1") == 0
    assert read_sorted_lines(tmp_path / "hosts") == ["shop\t2"]
    assert run("aggregate-anchors @/anchors/* @/hosts") == 1
    assert "already exists" in capsys.readouterr().err


def test_extract_and_aggregate_link_pages_for_one_segment(run, tmp_path):
    assert (
        run(
            "extract @/crawl-data/R1/segments/a --link-pages @/l --suffix-list @/suffixes"
        )
        == 0
    )
    assert run("aggregate-links @/l/* @/merged --files 2") == 0
    assert read_sorted_lines(tmp_path / "merged") == ["http://a.test/links"]


def test_ingest_and_query(run, spark, tmp_path):
    assert (
        run("ingest @/crawl-data/*/segments/* --table @/tables/wat_records.parquet")
        == 0
    )
    assert run("query normalize_anchor @/tables --result @/result") == 0
    assert spark.read.parquet(f"{tmp_path}/result").collect() == [("Shop", "shop", 20)]


def test_extract_requires_output_option(run):
    with pytest.raises(SystemExit):
        run("extract @/crawl-data/R1/segments/a --suffix-list @/suffixes")

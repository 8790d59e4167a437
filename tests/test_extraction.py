"""Tests for the extraction job and its output files."""

import pytest

from linkmill.errors import BadInputError
from linkmill.plans.aggregation import aggregate_counts, read_counts
from linkmill.plans.extraction import (
    AnchorOutput,
    LinkPageOutput,
    extract,
    extract_segments,
)
from linkmill.sinks.quarantine import read_quarantine
from linkmill.sources.lines import read_lines_stream
from linkmill.streaming.tables import AnchorTotalsStream
from tests.builders import (
    RULES,
    document,
    read_lines_by_file,
    read_sorted_lines,
    link,
    links_to,
    page,
    write_wat,
    record,
    make_records_df,
    visible_names,
    wat_bytes,
)
from tests.compare import assert_same_rows


def test_single_run_writes_both_outputs_from_wat_files(spark, tmp_path):
    anchor_texts = ['Say "hi"', "ZEBRA", "", "zebra ", None]
    link_page = document(
        "http://A.test:80/links",
        [link("http://b.test/", text) for text in anchor_texts],
    )
    # The truncated document and the invalid gzip file are synthetic.
    write_wat(tmp_path, "1.4", wat_bytes(link_page, link_page, '{"Envelope": '))
    write_wat(tmp_path, "1.4", b"no gzip", "b.wat.gz")
    write_wat(tmp_path, "1.40", wat_bytes(document("http://c.test/")))
    anchors_dir = tmp_path / "anchors"
    link_pages_dir = tmp_path / "links"
    outputs = [
        AnchorOutput(str(anchors_dir), by_host=True),
        LinkPageOutput(str(link_pages_dir)),
    ]

    stats = extract_segments(
        spark, f"{tmp_path}/crawl-data/*/segments/*", RULES, outputs
    )

    assert stats == {"1.4": (3, 1, 1), "1.40": (1, 0, 0)}
    assert (
        visible_names(anchors_dir) == visible_names(link_pages_dir) == ["1.4", "1.40"]
    )
    assert read_sorted_lines(anchors_dir / "1.4") == [
        "A.test\t\t2",
        'A.test\tsay "hi"\t2',
        "A.test\tzebra\t4",
    ]
    assert read_sorted_lines(link_pages_dir / "1.4") == ["http://A.test:80/links"] * 2
    assert {path.suffix for path in link_pages_dir.glob("1.4/part-*")} == {".deflate"}
    assert_same_rows(
        read_quarantine(spark, f"{anchors_dir}/_quarantine").select(
            "segment_id", "reason", "body"
        ),
        [("1.4", "bad_json", '{"Envelope": '), ("1.4", "bad_gzip", None)],
    )
    assert not list(tmp_path.glob("*/_staging*"))


def test_large_segment_is_split_into_sorted_files(spark, tmp_path):
    links = [link("http://b.test/", f"{i * 7919 % 300}") for i in range(300)]
    records = [page("http://a.test/", links), page("http://a.test/", links[:200])]
    extract(
        make_records_df(spark, records),
        RULES,
        [AnchorOutput(str(tmp_path), threshold=1)],
    )
    lines_by_file = read_lines_by_file(tmp_path / "1.4")
    assert len(lines_by_file) > 1 and sum(map(len, lines_by_file)) == 200
    assert all(lines == sorted(lines) for lines in lines_by_file)


def test_existing_output_raises_by_default_and_is_backed_up_on_replace(spark, tmp_path):
    def run_extraction(text, *segments, **options):
        records = [
            page("http://a.test/", links_to("b", text=text), segment=s)
            for s in segments
        ]
        extract(
            make_records_df(spark, records),
            RULES,
            [AnchorOutput(str(tmp_path))],
            **options,
        )

    run_extraction("old", "1", "2")
    with pytest.raises(FileExistsError):
        run_extraction("new", "2", "3")
    assert visible_names(tmp_path) == ["1", "2"]

    run_extraction("new", "2", if_exists="replace")
    assert (read_sorted_lines(tmp_path / "1"), read_sorted_lines(tmp_path / "2")) == (
        ["old\t1"],
        ["new\t1"],
    )
    assert [
        read_sorted_lines(backup_dir)
        for backup_dir in (tmp_path / "_replaced").iterdir()
    ] == [["old\t1"]]


def test_strict_mode_writes_nothing_on_invalid_input(spark, tmp_path):
    records_df = make_records_df(
        spark, [page("http://a.test/", links_to("b")), record("{}")]
    )
    with pytest.raises(BadInputError, match="no_header"):
        extract(records_df, RULES, [AnchorOutput(str(tmp_path))], strict=True)
    assert not list(tmp_path.iterdir())


def test_special_characters_in_segment_ids_and_urls_are_escaped(spark, tmp_path):
    segments = ["..", "_x", "a/b c+d%20=*"]
    records = [
        page("http://a\t.test/links\n", links_to(*"bcdef"), segment=segment)
        for segment in segments
    ]
    anchor_output = AnchorOutput(f"{tmp_path}/a", by_host=True)
    link_page_output = LinkPageOutput(f"{tmp_path}/l")
    extract(make_records_df(spark, records), RULES, [anchor_output, link_page_output])
    assert_same_rows(
        anchor_output.read(spark),
        [(segment, "a%09.test", "text", 5) for segment in segments],
    )
    assert_same_rows(
        link_page_output.read(spark),
        [(segment, "http://a\t.test/links%0A") for segment in segments],
    )


def test_hosts_with_same_escaped_form_are_aggregated(spark, tmp_path):
    records = [
        page(f"http://a{suffix}.test/", links_to("b"))
        for suffix in ("\t", "%09", "\n", "%0A")
    ]
    anchor_output = AnchorOutput(str(tmp_path), by_host=True)
    extract(make_records_df(spark, records), RULES, [anchor_output])
    assert_same_rows(
        anchor_output.read(spark).select("host", "n"),
        [("a%09.test", 2), ("a%0A.test", 2)],
    )


def test_leading_bom_in_key_is_preserved_in_batch_and_streaming(spark, tmp_path):
    anchor_texts = [f"\ufeff{i}" for i in range(20)]
    links = [link("http://b.test/", text) for text in anchor_texts]
    records = [page("http://a.test/", links, segment=segment) for segment in "123"]
    anchor_output = AnchorOutput(f"{tmp_path}/a")
    expected = [(text, 3) for text in anchor_texts]
    extract(make_records_df(spark, records), RULES, [anchor_output])
    aggregate_counts(spark, anchor_output.root, f"{tmp_path}/totals", num_files=3)
    assert_same_rows(read_counts(spark, f"{tmp_path}/totals"), expected)
    totals_stream = AnchorTotalsStream(spark, f"{tmp_path}/streamed")
    totals_stream.start(
        read_lines_stream(spark, f"{anchor_output.root}/*")
    ).awaitTermination()
    assert_same_rows(totals_stream.read(), expected)

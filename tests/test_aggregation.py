"""Test aggregation of per-segment files. The malformed lines are synthetic."""

import gzip
import zlib

import pytest

from linkmill.errors import BadInputError
from linkmill.operators.counts import parse_count_lines
from linkmill.plans.aggregation import aggregate_counts, aggregate_link_pages
from linkmill.sinks.quarantine import BAD_LINES_SCHEMA, read_quarantine
from tests.builders import (
    read_lines_by_file,
    make_lines_df,
    read_sorted_lines,
    write_file,
)
from tests.compare import assert_same_rows

INT32_MAX = 2**31 - 1


def test_counts_are_parsed_as_strict_32_bit_integers(spark):
    valid = {
        "a\t+3": 3,
        "a\t003": 3,
        "\t5": 5,
        "h\ta\t-2": -2,
        f"🔗\t{INT32_MAX}": INT32_MAX,
    }
    invalid = [
        "",
        "5",
        "a\t",
        "a\t3.0",
        "a\t3 ",
        "a\t 3",
        "a\t\u0663",
        "a\t3\x85",
        f"a\t{INT32_MAX + 1}",
    ]
    parsed_df = parse_count_lines(make_lines_df(spark, s=[*valid, *invalid]))
    assert dict(parsed_df.select("line", "n").collect()) == valid | dict.fromkeys(
        invalid
    )
    assert {row.key for row in parsed_df.filter("n IS NOT NULL").collect()} == {
        "a",
        "",
        "h\ta",
        "🔗",
    }


def test_threshold_applies_to_64_bit_totals_across_segments(spark, tmp_path):
    write_file(tmp_path / "in/1.4/part-0", f"six\t3\nfive\t5\n\t{INT32_MAX}\nno tab\n")
    write_file(tmp_path / "in/1.40/part-0", f"six\t3\n\t{INT32_MAX}\nx\ty\n")
    write_file(tmp_path / "in/_quarantine/part-0", "hidden\t9\n")
    aggregate_counts(spark, f"{tmp_path}/in/*", f"{tmp_path}/out", threshold=5)
    assert read_lines_by_file(tmp_path / "out") == [[f"\t{2 * INT32_MAX}", "six\t6"]]
    assert_same_rows(
        read_quarantine(spark, f"{tmp_path}/out/_quarantine", BAD_LINES_SCHEMA),
        [
            ("1.4", "part-0", "no tab", "no_tab"),
            ("1.40", "part-0", "x\ty", "bad_count"),
        ],
    )

    aggregate_counts(
        spark, f"{tmp_path}/out/*", f"{tmp_path}/again", wide_counts=True, strict=True
    )
    assert read_sorted_lines(tmp_path / "again") == read_sorted_lines(tmp_path / "out")
    with pytest.raises(FileExistsError):
        aggregate_counts(spark, f"{tmp_path}/in/*", f"{tmp_path}/out")
    with pytest.raises(BadInputError):
        aggregate_counts(spark, f"{tmp_path}/in/*", f"{tmp_path}/strict", strict=True)
    assert not (tmp_path / "strict").exists()


def test_output_files_are_partitioned_by_key_and_sorted(spark, tmp_path):
    for segment in "ab":
        write_file(
            tmp_path / "in" / segment / "part-0",
            "".join(f"k{i}\t1\n" for i in range(99, -1, -1)),
        )
    aggregate_counts(spark, f"{tmp_path}/in/*", f"{tmp_path}/out", num_files=4)
    files = read_lines_by_file(tmp_path / "out")
    assert len(files) == 4 and all(lines == sorted(lines) for lines in files)
    assert read_sorted_lines(tmp_path / "out") == sorted(f"k{i}\t2" for i in range(100))


def test_host_count_matches_two_pass_collapse_and_sum(spark, tmp_path):
    write_file(
        tmp_path / "in/1/part-0", "a.test\tshop\t7\nA.test\tshop\t1\na.test\t\t1\n"
    )
    write_file(tmp_path / "in/2/part-0", "a.test\tshop\t9\nshop\t4\n")
    input_glob = f"{tmp_path}/in/*"
    aggregate_counts(
        spark, input_glob, f"{tmp_path}/ones", hosts="collapse", threshold=5
    )
    assert read_sorted_lines(tmp_path / "ones") == [
        "\t1",
        "shop\t1",
        "shop\t1",
        "shop\t1",
    ]
    aggregate_counts(spark, f"{tmp_path}/ones", f"{tmp_path}/two-pass", threshold=1)
    aggregate_counts(
        spark, input_glob, f"{tmp_path}/one-pass", hosts="count", threshold=1
    )
    assert (
        read_sorted_lines(tmp_path / "one-pass")
        == read_sorted_lines(tmp_path / "two-pass")
        == ["shop\t3"]
    )


def test_deduplicates_link_pages_by_exact_match_across_compression_codecs(
    spark, tmp_path
):
    write_file(
        tmp_path / "in/1/part-0.deflate",
        zlib.compress(b"http://b.test/\nhttp://a.test/\n\n"),
    )
    write_file(
        tmp_path / "in/2/part-0.gz", gzip.compress(b"http://a.test/\nhttp://A.test/\n")
    )
    write_file(tmp_path / "in/3/part-0", "http://a.test/ \nhttp://b.test/\n")
    expected = [
        ["", "http://A.test/", "http://a.test/", "http://a.test/ ", "http://b.test/"]
    ]
    aggregate_link_pages(spark, f"{tmp_path}/in/*", f"{tmp_path}/out")
    aggregate_link_pages(spark, f"{tmp_path}/out", f"{tmp_path}/again")
    assert (
        read_lines_by_file(tmp_path / "out")
        == read_lines_by_file(tmp_path / "again")
        == expected
    )


def test_raises_when_glob_matches_no_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        aggregate_link_pages(spark, f"{tmp_path}/nothing/*", f"{tmp_path}/out")

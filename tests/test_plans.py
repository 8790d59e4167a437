"""Tests for the physical plans of queries that process the full crawl."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from linkmill.operators.digest import digest_records
from linkmill.operators.links import LinkPageRule
from linkmill.operators.segments import in_segments
from linkmill.queries.catalog import all_queries
from linkmill.queries.warehouse import Warehouse
from linkmill.storage.workspace import materialize, shared_root

# Match the from_json call applied to every body. The others are fallbacks that run only if it fails.
UNGUARDED_FROM_JSON_PATTERN = re.compile(r"(?<!THEN )(?<!lambdafunction\()from_json\(")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "external_links",
        "crawl_anchor_counts",
        "top_anchors",
        "anchor_trends",
        "page_link_counts",
    ],
)
def test_crawl_is_scanned_and_parsed_once_in_jvm(spark, data_dir, plan_of, name):
    plan = plan_of(all_queries()[name](spark, data_dir))
    assert extract_operators(plan).count("Scan") == 1
    assert len(UNGUARDED_FROM_JSON_PATTERN.findall(plan)) == 1
    assert not [
        op
        for op in extract_operators(plan)
        if re.search("Join|Python|Pandas|Arrow", op)
    ]
    assert "EqualTo(record_type,metadata)" in plan


def test_anchor_counts_use_column_pruning_and_partial_aggregation(
    spark, data_dir, plan_of
):
    plan = plan_of(all_queries()["crawl_anchor_counts"](spark, data_dir))
    assert "ReadSchema: struct<record_type:string,body:string>" in plan
    operators = extract_operators(plan)
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    operators = extract_operators(
        plan_of(all_queries()["top_anchors"](spark, data_dir))
    )
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


def test_extraction_uses_segment_filter_pushdown_and_partial_aggregation(
    spark, data_dir, plan_of
):
    warehouse = Warehouse(spark, data_dir)
    records_df = warehouse.records().where(in_segments(["1.4", "1.40"]))
    plan = plan_of(
        digest_records(records_df, warehouse.rules(), F.col("anchor"), LinkPageRule())
    )
    assert "In(segment_id, [1.4,1.40])" in plan
    operators = extract_operators(plan)
    assert (
        len(UNGUARDED_FROM_JSON_PATTERN.findall(plan))
        == operators.count("Exchange")
        == 1
    )
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_work_tables_are_stored_under_shared_root(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(shared_root(spark) in path for path in files)


def test_shared_root_uses_configured_checkpoint_dir():
    session = SimpleNamespace(
        sparkContext=None, conf={"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert shared_root(session) == "hdfs:///work"


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))

"""Extraction jobs on the ``wat_records`` table. Results are read back from the written output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmill.operators.frames import create_string_dataframe
from linkmill.operators.segments import MODES, failed_segments
from linkmill.plans.backlog import Backlog, records_in_table
from linkmill.plans.extraction import AnchorOutput, LinkPageOutput, Output, extract
from linkmill.plans.ledger import Attempt, Ledger, attempts_to_df
from linkmill.queries.warehouse import Warehouse, output_folder
from linkmill.session import run_concurrently
from linkmill.sinks.quarantine import read_quarantine
from linkmill.storage.files import join


def _extract(warehouse: Warehouse, output: Output) -> DataFrame:
    extract(warehouse.records(), warehouse.rules(), [output])
    return output.read(warehouse.spark)


def extract_anchor_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-segment counts of external links by anchor."""
    root = output_folder(spark, output, "anchors")
    return _extract(Warehouse(spark, data_dir), AnchorOutput(root))


def extract_host_anchor_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-segment counts of external links by source host and anchor."""
    root = output_folder(spark, output, "host-anchors")
    return _extract(Warehouse(spark, data_dir), AnchorOutput(root, by_host=True))


def extract_link_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the URLs of each segment's link pages (pages that serve as link collections)."""
    root = output_folder(spark, output, "link-pages")
    return _extract(Warehouse(spark, data_dir), LinkPageOutput(root))


def extract_both_modes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write host anchor counts and link pages in one pass, and return output counts per segment."""
    warehouse = Warehouse(spark, data_dir)
    root = output_folder(spark, output, "extraction")
    anchors = AnchorOutput(join(root, "anchor"), by_host=True)
    link_pages = LinkPageOutput(join(root, "link"))
    quarantine = join(root, "quarantine")
    stats = extract(
        warehouse.records(),
        warehouse.rules(),
        [anchors, link_pages],
        quarantine=quarantine,
    )
    sizes = [
        anchors.sizes(spark).withColumnRenamed("n_lines", "n_anchor_lines"),
        link_pages.sizes(spark).selectExpr("segment_id", "n_lines AS n_link_pages"),
        read_quarantine(spark, quarantine)
        .groupBy("segment_id")
        .agg(F.count("*").alias("n_bad")),
    ]
    return reduce(
        _with_sizes, sizes, create_string_dataframe(spark, segment_id=list(stats))
    )


def run_anchor_backlog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract host anchor counts for pending segments and report each outcome."""
    return _run_backlog(Warehouse(spark, data_dir), output, "anchor")


def run_link_backlog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract link pages for pending segments and report each outcome."""
    return _run_backlog(Warehouse(spark, data_dir), output, "link")


def retry_failed_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retry extraction in each mode for segments that have failed and never succeeded."""
    backlogs = _build_backlogs(Warehouse(spark, data_dir), output)
    failures = failed_segments(backlogs["anchor"].ledger.read()).drop("segment_uri")
    retried = run_concurrently(
        spark, [backlog.retry_failed for backlog in backlogs.values()]
    )
    outcomes = (
        _build_attempt_report(backlog, attempts).select(
            "segment_id", "run_mode", "status", "n_lines"
        )
        for backlog, attempts in zip(backlogs.values(), retried, strict=True)
    )
    return failures.join(reduce(DataFrame.union, outcomes), ["segment_id", "run_mode"])


def _build_backlogs(warehouse: Warehouse, output: str | None) -> dict[str, Backlog]:
    """Build a backlog for each mode. A new ledger is seeded from the ``segment_status`` table."""
    root = output_folder(warehouse.spark, output, "backlog")
    ledger = Ledger(warehouse.spark, join(root, "ledger"))
    if not ledger.exists():
        ledger.append(warehouse.table("segment_status"))
    source = records_in_table(warehouse.records())
    rules = warehouse.rules()
    return {
        mode: Backlog(source, rules, ledger, join(root, mode), mode) for mode in MODES
    }


def _run_backlog(warehouse: Warehouse, output: str | None, mode: str) -> DataFrame:
    backlog = _build_backlogs(warehouse, output)[mode]
    return _build_attempt_report(
        backlog, backlog.run(warehouse.table("segment_list"))
    ).drop("run_mode")


def _build_attempt_report(backlog: Backlog, attempts: list[Attempt]) -> DataFrame:
    spark = backlog.ledger.spark
    sizes = backlog.output.sizes(spark)
    report = _with_sizes(attempts_to_df(spark, backlog.mode, attempts), sizes)
    return report.select(
        "segment_uri", "segment_id", "run_mode", "status", *sizes.columns[1:]
    )


def _with_sizes(segments: DataFrame, sizes: DataFrame) -> DataFrame:
    return segments.join(sizes, "segment_id", "left").fillna(0, sizes.columns[1:])

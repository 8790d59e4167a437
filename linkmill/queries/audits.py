"""Data quality checks for the crawl's files, records, manifests and ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmill.operators import counts
from linkmill.operators.records import bad_records
from linkmill.queries.warehouse import Warehouse, output_folder
from linkmill.reports import crawl
from linkmill.sinks.quarantine import quarantine_segments, read_quarantine
from linkmill.sources.wat import audit_files
from linkmill.storage.workspace import WorkTable, write_table


def wat_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's status, indicating whether it must be fetched again."""
    return audit_files(Warehouse(spark, data_dir).table("wat_files"))


def wat_bad_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid metadata records with their bodies, and list them with reject reasons."""
    quarantine = output_folder(spark, output, "bad-records")
    with WorkTable(spark) as work_table:
        rejects = work_table.store(bad_records(Warehouse(spark, data_dir).records()))
        quarantine_segments(rejects, quarantine)
    return read_quarantine(spark, quarantine).drop("body")


def bad_count_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return the lines in both count tables that would break aggregation."""
    warehouse = Warehouse(spark, data_dir)
    anchor_lines, host_anchor_lines = (
        warehouse.table(name).select(F.lit(name).alias("source_table"), "*")
        for name in ("anchor_lines", "host_anchor_lines")
    )
    bad_lines = counts.bad_count_lines(anchor_lines.union(host_anchor_lines)).hint(
        "rebalance"
    )
    return write_table(bad_lines, output_folder(spark, output, "bad-lines"))


def release_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each release's manifest lists 100 segments; report duplicate and invalid lines."""
    return crawl.release_completeness(
        Warehouse(spark, data_dir).table("manifest_lines")
    )


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile crawl files with the manifests to find missing, unlisted or partly duplicated ones."""
    warehouse = Warehouse(spark, data_dir)
    return crawl.manifest_reconciliation(
        warehouse.table("manifest_lines"), warehouse.records()
    )


def ledger_output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the stored output for each segment and mode."""
    table = Warehouse(spark, data_dir).table
    outputs = {"anchor": table("host_anchor_lines"), "link": table("link_page_lines")}
    return crawl.ledger_output_audit(table("segment_status"), outputs)


def crawl_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up crawl totals by segment, by release and overall."""
    warehouse = Warehouse(spark, data_dir)
    return crawl.crawl_rollup(warehouse.records(), warehouse.rules())

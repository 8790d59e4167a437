"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from linkmill.errors import BadInputError
from linkmill.functions.domains import SuffixRules
from linkmill.operators.counts import NO_THRESHOLD
from linkmill.operators.links import DEFAULT_LINK_PAGE_RULE, LinkPageRule
from linkmill.operators.segments import MODES
from linkmill.plans.aggregation import aggregate_counts, aggregate_link_pages
from linkmill.plans.extraction import (
    AnchorOutput,
    LinkPageOutput,
    Output,
    extract_segments,
)
from linkmill.plans.file_backlog import FileBacklog, SegmentFiles
from linkmill.plans.ingest import read_corrupt_files, ingest_records
from linkmill.plans.ledger import Ledger
from linkmill.plans.segment_list import build_segment_list
from linkmill.plans.workflow import run_workflow
from linkmill.queries.catalog import all_queries, run_query
from linkmill.session import build_session
from linkmill.sources.lines import read_list
from linkmill.sources.suffixes import read_suffix_list
from linkmill.streaming.intake import start_intake

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "anchors" in args and not (args.anchors or args.link_pages):
        parser.error("give --anchors, --link-pages or both")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("linkmill").setLevel(logging.INFO)
    try:
        args.run(build_session(master=args.master), args)
    except (BadInputError, FileExistsError, FileNotFoundError) as error:
        print(f"linkmill: {error}", file=sys.stderr)
        return 1
    return 0


def _run_segment_list(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the sorted list of segment folders that path manifests name."""
    build_segment_list(spark, args.manifests, args.list, args.prefix)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write anchor counts, link pages or both for each of the given segments."""
    rules = _load_suffix_rules(spark, args)
    outputs = _build_outputs(args, args.threshold)
    stats = extract_segments(spark, args.segments, rules, outputs, strict=args.strict)
    for segment_id, metrics in sorted(stats.items()):
        print(
            segment_id,
            *(f"{name}={n}" for name, n in metrics._asdict().items()),
            sep="\t",
        )


def _run_aggregate_anchors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge anchor count files into sorted totals."""
    aggregate_counts(
        spark,
        args.input,
        args.output,
        num_files=args.files,
        threshold=args.threshold,
        hosts=args.hosts,
        wide_counts=args.wide_counts,
        strict=args.strict,
    )


def _run_aggregate_links(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge link page files into a sorted list without repeats."""
    aggregate_link_pages(spark, args.input, args.output, num_files=args.files)


def _run_backlog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the listed segments that the ledger does not have yet."""
    backlog = FileBacklog(
        SegmentFiles.at_listed_uris(spark),
        _load_suffix_rules(spark, args),
        Ledger(spark, args.ledger),
        args.output,
        args.mode,
        _build_link_page_rule(args),
        args.segments_per_wave,
    )
    retried = backlog.retry_failed() if args.retry_failed else []
    for attempt in retried + backlog.run(read_list(spark, args.list)):
        print(attempt.segment_uri, "failed" if attempt.error else "done", sep="\t")


def _run_workflow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Go from manifests and WAT files to hosts per anchor, or to distinct link pages."""
    run_workflow(
        spark,
        args.manifests,
        args.crawl_root,
        _load_suffix_rules(spark, args),
        args.folder,
        args.mode,
        num_files=args.files,
        threshold=args.threshold,
        link_page_rule=_build_link_page_rule(args),
        segments_per_wave=args.segments_per_wave,
    )


def _run_intake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract WAT files as they land in segment folders."""
    rules = _load_suffix_rules(spark, args)
    outputs = _build_outputs(args)
    start_intake(
        spark, args.segments, rules, outputs, interval=args.interval
    ).awaitTermination()


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load WAT files into a wat_records table for the ready-made queries."""
    ingest_records(
        spark,
        args.segments,
        args.table,
        relative_to=args.crawl_root,
        strict=args.strict,
    )
    print(f"{read_corrupt_files(spark, args.table).count()} damaged files")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on the warehouse tables."""
    result = run_query(args.name, spark, args.data_dir, args.store)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)


def _load_suffix_rules(spark: SparkSession, args: argparse.Namespace) -> SuffixRules:
    return read_suffix_list(
        spark, args.suffix_list, include_private=not args.icann_only
    )


def _build_link_page_rule(args: argparse.Namespace) -> LinkPageRule:
    return LinkPageRule(tuple(args.keywords.split(",")), args.min_external)


def _build_outputs(
    args: argparse.Namespace, threshold: int = NO_THRESHOLD
) -> list[Output]:
    outputs = [
        AnchorOutput(args.anchors, args.by_host, threshold),
        LinkPageOutput(args.link_pages, _build_link_page_rule(args)),
    ]
    return [output for output in outputs if output.root]


_ARGUMENTS = {
    "manifests": {"help": "pattern of the path manifests, plain or gzip"},
    "list": {"help": "text file with one segment URI per line"},
    "input": {"help": "pattern of the per-segment folders, such as 'anchors/*'"},
    "output": {"help": "output folder"},
    "crawl_root": {"help": "bucket or folder that holds crawl-data"},
    "folder": {"help": "folder for list, ledger, per-segment output and result"},
    "data_dir": {"help": "folder of the warehouse tables"},
    "--prefix": {
        "required": True,
        "help": "bucket that the manifests' paths are relative to",
    },
    "--suffix-list": {"required": True, "help": "public suffix list file"},
    "--icann-only": {
        "action": "store_true",
        "help": "ignore the rules of hosting services",
    },
    "--keywords": {
        "default": ",".join(DEFAULT_LINK_PAGE_RULE.keywords),
        "help": "words that mark a link page's URL (default: %(default)s)",
    },
    "--min-external": {
        "type": int,
        "default": DEFAULT_LINK_PAGE_RULE.min_external,
        "help": "external links that a link page needs (default: %(default)s)",
    },
    "--anchors": {
        "metavar": "ROOT",
        "help": "write anchor counts to ROOT/<segment id>",
    },
    "--by-host": {"action": "store_true", "help": "count anchors per source host"},
    "--link-pages": {
        "metavar": "ROOT",
        "help": "write link pages to ROOT/<segment id>",
    },
    "--threshold": {
        "type": int,
        "default": NO_THRESHOLD,
        "help": "keep only counts above this",
    },
    "--files": {
        "type": int,
        "default": 1,
        "help": "number of result files (default: 1)",
    },
    "--hosts": {
        "choices": ("keep", "collapse", "count"),
        "default": "keep",
        "help": "sum per whole key, write 'anchor TAB 1' per host, or count hosts per anchor",
    },
    "--wide-counts": {"action": "store_true", "help": "accept counts beyond 32 bits"},
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "--mode": {"choices": MODES, "default": "anchor"},
    "--ledger": {"required": True, "help": "folder of the ledger"},
    "--segments-per-wave": {
        "type": int,
        "default": 100,
        "help": "segments in one Spark job",
    },
    "--retry-failed": {
        "action": "store_true",
        "help": "first run the failed segments again",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '10 minutes'"
    },
    "--table": {"required": True, "help": "folder of the new table"},
    "--crawl-root": {"help": "store file paths relative to this folder"},
    "--result": {"help": "write the rows here as Parquet instead of showing a few"},
    "--store": {"help": "folder for the files, table or model that the query stores"},
}
_RULE_OPTIONS = ("--suffix-list", "--icann-only", "--keywords", "--min-external")
_OUTPUT_OPTIONS = ("--anchors", "--by-host", "--link-pages")
_BACKLOG_OPTIONS = ("--mode", "--segments-per-wave", *_RULE_OPTIONS)
_RESULT_OPTIONS = ("--files", "--threshold")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "linkmill", description="Anchor text and link analytics."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, /, *arg_names: str, **custom_args: dict
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, spec in (
            custom_args | {key: _ARGUMENTS[key] for key in arg_names}
        ).items():
            subparser.add_argument(arg_name, **spec)

    segments_spec = {"nargs": "+", "help": "paths or patterns of segment folders"}
    watch_spec = {"help": "pattern of the segment folders to watch"}
    query_spec = {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    }
    add_command("segment-list", _run_segment_list, "manifests", "list", "--prefix")
    extract_options = (*_OUTPUT_OPTIONS, *_RULE_OPTIONS)
    add_command(
        "extract",
        _extract,
        *extract_options,
        "--threshold",
        "--strict",
        segments=segments_spec,
    )
    aggregate_options = (*_RESULT_OPTIONS, "--hosts", "--wide-counts", "--strict")
    add_command(
        "aggregate-anchors",
        _run_aggregate_anchors,
        "input",
        "output",
        *aggregate_options,
    )
    add_command("aggregate-links", _run_aggregate_links, "input", "output", "--files")
    add_command(
        "backlog",
        _run_backlog,
        "list",
        "output",
        "--ledger",
        "--retry-failed",
        *_BACKLOG_OPTIONS,
    )
    path_args = ("manifests", "crawl_root", "folder")
    add_command(
        "workflow", _run_workflow, *path_args, *_RESULT_OPTIONS, *_BACKLOG_OPTIONS
    )
    add_command(
        "intake", _run_intake, *extract_options, "--interval", segments=watch_spec
    )
    add_command(
        "ingest",
        _run_ingest,
        "--table",
        "--crawl-root",
        "--strict",
        segments=segments_spec,
    )
    add_command("query", _run_query, "data_dir", "--result", "--store", name=query_spec)
    return parser

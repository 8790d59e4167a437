"""Process a segment backlog, with a progress ledger, a stop marker, restarts and retries.

Segments are extracted in batches (waves), each a single Spark job that uses the whole cluster. A
wave is logged only after its output is published, so a crash loses at most one wave. On rerun,
any output left by that wave is replaced, or archived if the segment fails.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from linkmill.functions.domains import SuffixRules
from linkmill.operators.digest import SegmentStats
from linkmill.operators.frames import collect_bounded
from linkmill.operators.links import DEFAULT_LINK_PAGE_RULE, LinkPageRule
from linkmill.operators.segments import (
    MAX_SEGMENTS,
    MODES,
    failed_segments,
    in_segments,
    pending_segments,
)
from linkmill.plans.extraction import AnchorOutput, LinkPageOutput, Output, extract
from linkmill.plans.ledger import ERROR_NO_SEGMENT_ID, ERROR_NO_RECORDS, Attempt, Ledger
from linkmill.sinks.publish import folder_name, archive_output
from linkmill.storage.files import Files, join

log = logging.getLogger(__name__)

# A batch of segments, mapping each segment id to its listed URIs.
Wave = Mapping[str | None, Sequence[str | None]]

# Returns the records for a wave's segments, or None if there are known to be none.
RecordSource = Callable[[Wave], DataFrame | None]


def records_in_table(records: DataFrame) -> RecordSource:
    """Create a source over a ``wat_records`` table, pushing the segment filter down to the scan."""
    return lambda wave: records.filter(in_segments(wave))


def group_entries_by_segment(entries: Iterable[Row]) -> Wave:
    uris_by_segment = defaultdict(list)
    for entry in entries:
        uris_by_segment[entry.segment_id].append(entry.segment_uri)
    return uris_by_segment


@dataclass(frozen=True)
class Backlog:
    """Extract a backlog of segments into ``output_root`` in one ``mode``: ``anchor`` or ``link``.

    Anchor mode tracks hosts. Create the file ``<output_root>/_STOP`` to stop a run before its next
    wave; remove it to allow further runs.
    """

    source: RecordSource
    rules: SuffixRules
    ledger: Ledger
    output_root: str
    mode: str = "anchor"
    link_page_rule: LinkPageRule = DEFAULT_LINK_PAGE_RULE
    segments_per_wave: int = 100

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {self.mode!r}")

    @property
    def output(self) -> Output:
        if self.mode == "anchor":
            return AnchorOutput(self.output_root, by_host=True)
        return LinkPageOutput(self.output_root, self.link_page_rule)

    @property
    def stop_marker(self) -> str:
        return join(self.output_root, "_STOP")

    def is_stopped(self) -> bool:
        return Files(self.ledger.spark, self.stop_marker).exists(self.stop_marker)

    def pending(self, segment_list: DataFrame) -> DataFrame:
        """Return the list entries that have not been attempted in this mode."""
        attempts = self._attempts()
        # Entries without a segment id can only be matched by URI.
        attempts_without_id = attempts.filter("segment_id IS NULL")
        pending = pending_segments(segment_list, attempts, [self.mode])
        return pending.join(attempts_without_id, "segment_uri", "left_anti")

    def run(self, segment_list: DataFrame) -> list[Attempt]:
        """Extract the pending segments in reverse list order. Failed segments are not retried."""
        pending = self.pending(segment_list).orderBy("run_order")
        return self._work_through(collect_bounded(pending, MAX_SEGMENTS, "segments"))

    def retry_failed(self) -> list[Attempt]:
        """Retry the segments that have failed and never succeeded."""
        failed = failed_segments(self._attempts()).orderBy("segment_id")
        return self._work_through(collect_bounded(failed, MAX_SEGMENTS, "segments"))

    def _attempts(self) -> DataFrame:
        return self.ledger.read().filter(F.col("run_mode") == self.mode)

    def _done(self, segment_ids: Collection[str]) -> dict[str, str | None]:
        """Map each given segment that has ever succeeded to the URI of a successful attempt."""
        if not segment_ids:
            return {}
        done = self._attempts().filter(
            in_segments(segment_ids) & (F.col("status") == "done")
        )
        return dict(done.groupBy("segment_id").agg(F.max("segment_uri")).collect())

    def _work_through(self, entries: Iterable[Row]) -> list[Attempt]:
        # Create the output folder up front so that it exists for the stop marker and for readers.
        Files(self.ledger.spark, self.output_root).make_folder(self.output_root)
        segments = list(group_entries_by_segment(entries).items())
        attempts = []
        for start in range(0, len(segments), self.segments_per_wave):
            if self.is_stopped():
                log.info(
                    "found %s; %d segments are left",
                    self.stop_marker,
                    len(segments) - start,
                )
                break
            attempts += self._run_wave(
                dict(segments[start : start + self.segments_per_wave])
            )
        return attempts

    def _run_wave(self, wave: Wave) -> list[Attempt]:
        try:
            attempts = self._attempt(wave)
        except (Py4JJavaError, PySparkException, OSError) as exc:
            if len(wave) > 1:
                return self._isolate_failure(wave)
            error = f"{type(exc).__name__}: {exc}"
            attempts = [
                Attempt(seg_id, uri, error)
                for seg_id, uris in wave.items()
                for uri in uris
            ]
        self._set_aside_leftovers(
            wave.keys() - {a.segment_id for a in attempts if not a.error}
        )
        self.ledger.log(self.mode, attempts)
        for failed in (attempt for attempt in attempts if attempt.error):
            level = logging.WARNING if failed.was_interrupted else logging.INFO
            name = failed.segment_uri or failed.segment_id
            log.log(level, "%s mode: %s failed: %.300s", self.mode, name, failed.error)
        n_done = sum(not attempt.error for attempt in attempts)
        log.info(
            "%s mode: %d of a wave of %d entries done", self.mode, n_done, len(attempts)
        )
        return attempts

    def _isolate_failure(self, wave: Wave) -> list[Attempt]:
        """Recursively bisect and rerun a failed wave to isolate the failing segments."""
        segments, attempts = list(wave.items()), []
        for half in segments[: len(wave) // 2], segments[len(wave) // 2 :]:
            if not self.is_stopped():
                attempts += self._run_wave(dict(half))
        return attempts

    def _set_aside_leftovers(self, failed_ids: set[str | None]) -> None:
        """Archive these segments' output from incomplete attempts so that aggregation skips it."""
        files = Files(self.ledger.spark, self.output_root)
        existing = set(files.names_in(self.output_root))
        leftover_ids = {
            seg_id for seg_id in failed_ids - {None} if folder_name(seg_id) in existing
        }
        for segment_id in leftover_ids - self._done(leftover_ids).keys():
            archive_output(files, join(self.output_root, folder_name(segment_id)))

    def _attempt(self, wave: Wave) -> list[Attempt]:
        stats = self._extract(
            {seg_id: uris for seg_id, uris in wave.items() if seg_id is not None}
        )
        errors = {
            seg_id: None for seg_id, metrics in stats.items() if metrics.n_records
        }
        errors[None] = ERROR_NO_SEGMENT_ID
        return [
            Attempt(segment_id, uri, errors.get(segment_id, ERROR_NO_RECORDS))
            for segment_id, uris in wave.items()
            for uri in uris
        ]

    def _extract(
        self, wave: Wave, even_if_empty: bool = False
    ) -> dict[str, SegmentStats]:
        records = self.source(wave) if wave else None
        if records is None:
            return {}
        required_ids = list(wave) if even_if_empty else []
        return extract(
            records,
            self.rules,
            [self.output],
            if_exists="replace",
            even_if_empty=required_ids,
        )

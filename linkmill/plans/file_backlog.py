"""Backlog processing for segments stored as folders of WAT files."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmill.functions.paths import WAT_FOLDER, segment_of_wat_path
from linkmill.operators.frames import collect_bounded
from linkmill.operators.segments import (
    MAX_SEGMENTS,
    failed_segments,
    in_segments,
    pending_segments,
)
from linkmill.plans.backlog import Backlog, Wave, group_entries_by_segment
from linkmill.plans.ledger import (
    ERROR_ALREADY_DONE,
    ERROR_NO_SEGMENT_ID,
    ERROR_NO_RECORDS,
    Attempt,
)
from linkmill.sources.wat import audit_files, read_wat_files, unpack_records
from linkmill.sources.wat_listing import find_segments, list_wat_files
from linkmill.storage.files import Files, base_name, join


class FileCounts(NamedTuple):
    n_files: int = 0
    n_misplaced: int = 0


@dataclass(frozen=True)
class SegmentFiles:
    """A record source that resolves each entry's folders from its segment id and URI."""

    spark: SparkSession
    folders_of: Callable[[str | None, str], Sequence[str]]

    @classmethod
    def at_listed_uris(
        cls, spark: SparkSession, resolve_uri: Callable[[str], str] = str
    ) -> "SegmentFiles":
        """Create a source for the listed URIs. ``resolve_uri`` can remap them, e.g. to a mirror."""

        def resolve_folders(_: str | None, uri: str) -> list[str]:
            folder = resolve_uri(uri)
            files = Files(spark, folder)
            return (
                [files.qualified(folder)]
                if files.exists(join(folder, WAT_FOLDER))
                else []
            )

        return cls(spark, resolve_folders)

    @classmethod
    def by_id(cls, spark: SparkSession, segment_pattern: str) -> "SegmentFiles":
        """Create a source that maps each segment id to all folders with that name.

        Only folders that match ``segment_pattern`` at the time of this call are included.
        """
        folders_by_id = defaultdict(list)
        for folder in find_segments(spark, segment_pattern):
            folders_by_id[base_name(folder)].append(folder)
        return cls(spark, lambda segment_id, _: folders_by_id.get(segment_id, []))

    def __call__(self, wave: Wave) -> DataFrame:
        return unpack_records(self._files(wave)).filter(in_segments(wave))

    def count_damaged(self, wave: Wave) -> int:
        """Audit files without extracting them and return the number of corrupt files."""
        return (
            audit_files(self._files(wave))
            .filter("status NOT IN ('ok', 'ignored')")
            .count()
        )

    def count(self, wave: Wave) -> dict[str, FileCounts]:
        """Count each URI's total files and misplaced files (skipped because of their path)."""
        folders, counts = self._folders(wave), {}
        if distinct_folders := sorted(set().union(*folders.values())):
            n_misplaced = F.count_if(segment_of_wat_path("file_path").isNull())
            by_folder = list_wat_files(self.spark, distinct_folders).groupBy("folder")
            rows = collect_bounded(
                by_folder.agg(F.count("*"), n_misplaced), MAX_SEGMENTS, "segments"
            )
            counts = {folder: values for folder, *values in rows}
        uri_counts = {
            uri: filter(None, map(counts.get, paths)) for uri, paths in folders.items()
        }
        return {
            uri: FileCounts(*map(sum, zip(*values)))
            for uri, values in uri_counts.items()
        }

    def _files(self, wave: Wave) -> DataFrame:
        return read_wat_files(
            self.spark, sorted(set().union(*self._folders(wave).values()))
        )

    def _folders(self, wave: Wave) -> dict[str, Sequence[str]]:
        return {
            uri: self.folders_of(segment_id, uri) if uri else []
            for segment_id, uris in wave.items()
            for uri in uris
        }


@dataclass(frozen=True)
class FileBacklog(Backlog):
    """A backlog that attempts each listed URI once and records its file counts in the ledger.

    An entry with a segment id and files is marked done, even if the files are corrupt. Each segment
    has a single output folder, so any other URI with the id of a completed segment fails.
    """

    source: SegmentFiles

    def pending(self, segment_list: DataFrame) -> DataFrame:
        attempts = self._attempts()
        # Attempts imported from a status table have no URI, so they match on segment id alone.
        pending = pending_segments(
            segment_list, attempts.filter("segment_uri IS NULL"), [self.mode]
        )
        return pending.join(attempts, "segment_uri", "left_anti")

    def retry_failed(self) -> list[Attempt]:
        """Retry every URI of the segments that have failed and never succeeded."""
        attempts = self._attempts()
        failed = attempts.join(failed_segments(attempts), "segment_id", "left_semi")
        entries = (
            failed.select("segment_id", "segment_uri").distinct().orderBy("segment_uri")
        )
        return self._work_through(collect_bounded(entries, MAX_SEGMENTS, "segments"))

    def catch_up(self) -> list[Attempt]:
        """Reprocess segments whose latest attempt hit an error or whose file count has changed."""
        attempts = self._attempts().dropna(subset=["segment_id", "segment_uri"])
        latest = (
            attempts.filter(~F.col("error").eqNullSafe(ERROR_ALREADY_DONE))
            .groupBy("segment_id")
            .agg(F.max(F.struct("logged_at", "segment_uri", "n_files")).alias("last"))
            .select("segment_id", "last.*")
        )
        entries = collect_bounded(latest, MAX_SEGMENTS, "segments")
        counts = self.source.count(group_entries_by_segment(entries))
        return self._work_through(
            e for e in entries if counts[e.segment_uri].n_files != e.n_files
        )

    def report(self) -> DataFrame:
        """Return the latest outcome and output line count for every attempted URI."""
        latest = F.max(F.struct("logged_at", "status", "n_files", "n_damaged")).alias(
            "last"
        )
        outcomes = (
            self._attempts()
            .groupBy("run_mode", "segment_uri", "segment_id")
            .agg(latest)
        )
        with_sizes = outcomes.join(
            self.output.sizes(self.ledger.spark), "segment_id", "left"
        )
        return with_sizes.selectExpr(
            *outcomes.columns[:3],
            "last.status",
            "last.n_files",
            "last.n_damaged",
            "if(last.status = 'done', nvl(n_lines, 0), 0) AS n_lines",
        )

    def _attempt(self, wave: Wave) -> list[Attempt]:
        counts = self.source.count(wave)
        candidates = {
            segment_id: nonempty_uris
            for segment_id, uris in wave.items()
            if segment_id is not None
            and (nonempty_uris := [u for u in uris if counts[u].n_files])
        }
        primary_uris = {
            segment_id: uris[0] for segment_id, uris in candidates.items()
        } | self._done(candidates)
        selected = {
            sid: [primary_uris[sid]]
            for sid in candidates
            if primary_uris[sid] in candidates[sid]
        }
        stats = self._extract(selected, even_if_empty=True)

        def build_attempt(segment_id: str | None, uri: str) -> Attempt:
            n_files, n_damaged = counts[uri]
            if selected.get(segment_id) == [uri]:
                n_damaged += (
                    stats[segment_id].n_damaged_files if segment_id in stats else 0
                )
                return Attempt(segment_id, uri, None, n_files, n_damaged)
            error = (
                ERROR_NO_SEGMENT_ID
                if segment_id is None
                else ERROR_ALREADY_DONE if n_files else ERROR_NO_RECORDS
            )
            if n_files > n_damaged:
                n_damaged += self.source.count_damaged({segment_id: [uri]})
            return Attempt(segment_id, uri, error, n_files, n_damaged)

        return [
            build_attempt(segment_id, uri)
            for segment_id, uris in wave.items()
            for uri in uris
        ]

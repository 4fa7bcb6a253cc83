"""Parquet tables with a commit log, supporting exactly-once streaming appends.

Each write goes to a new subdirectory and is committed by creating an empty marker file. Readers
therefore never see partial writes, a replayed batch is detected by the idempotency token in its
marker, and stored files are never modified or deleted. Readers and compaction can run concurrently
with a writer. With a second writer, a write that compaction would hide fails and can be retried.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celltide.sources import filesystem

MergeFunction = Callable[[DataFrame], DataFrame]

# A base is a full snapshot that supersedes earlier commits. A delta appends to the table, and a
# bundle is a compacted copy of consecutive deltas that readers scan instead of the originals.
_BASE, _BUNDLE, _DELTA = "base", "bundle", "delta"

# Number of commits a stream accumulates at one compaction level before bundling them.
MAX_OPEN_WRITES = 24
_MARKERS_PER_PAGE = 128


class WriteConflictError(RuntimeError):
    """A write was aborted because a compaction and another write ran concurrently with it."""


class Commit(NamedTuple):
    """A committed write. A delta or bundle covers ``holds`` deltas, starting at index ``first``.

    Commits sort by the number of preceding deltas, so a delta committed during a compaction
    sorts after the new base and stays visible.
    """

    deltas_before: int
    kind: str
    serial: int
    attempt: str
    first: int
    holds: int
    note: str
    token: str

    @classmethod
    def parse(cls, marker: str) -> Commit:
        deltas_before, kind, serial, attempt, first_delta, delta_count, *rest = (
            marker.split("-", 7)
        )
        return cls(
            int(deltas_before),
            kind,
            int(serial),
            attempt,
            int(first_delta),
            int(delta_count),
            *rest,
        )

    @property
    def name(self) -> str:
        return "{:010d}-{}-{:010d}-{}-{}-{}".format(*self)


@dataclass(frozen=True)
class Table:
    """A table at ``path`` with the DDL ``schema``.

    ``merge`` is applied to all stored rows on read (merge-on-read), which makes :meth:`append` an
    upsert whose cost depends only on the batch. Its input includes a ``commit`` column that
    increases with every write. ``sort_by`` sorts the rows within each file to enable data
    skipping, and ``partition_by`` lists the columns to partition the files by.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: MergeFunction | None = None
    sort_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    _pages: dict[str, list[Commit]] = field(
        default_factory=dict, repr=False, compare=False
    )

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def append(self, rows: DataFrame, token: str = "", note: str = "") -> bool:
        """Append ``rows`` unless ``token`` was already committed. Return True if appended.

        ``note`` is stored as commit metadata and may contain letters, digits and dots.
        """
        return self._commit(rows, _DELTA, self.log(), token, note)

    def replace(self, rows: DataFrame, token: str = "") -> bool:
        """Overwrite the table with ``rows``. ``token`` works as in :meth:`append`."""
        return self._commit(rows, _BASE, self.log(), token)

    def compact(self, rewrite: MergeFunction | None = None, beyond: int = 0) -> None:
        """Compact live commits into a base, applying ``rewrite``, if there are over ``beyond``."""
        live_commits = _get_live_commits(log := self.log())
        if len(live_commits) > beyond and (rewrite or log[-1].kind != _BASE):
            current_df = self._content(live_commits)
            self._commit(
                rewrite(current_df) if rewrite else current_df,
                _BASE,
                log,
                folded=live_commits,
            )

    def bundle(self) -> None:
        """Run tiered compaction on recent deltas, then recent bundles, once enough accumulate."""
        for tier_size in (MAX_OPEN_WRITES, MAX_OPEN_WRITES**2):
            newest_first = reversed(_get_live_commits(log := self.log()))
            candidates = list(
                takewhile(
                    lambda c: c.kind != _BASE and c.holds < tier_size, newest_first
                )
            )
            if sum(commit.holds for commit in candidates) >= tier_size:
                self._commit(self._content(candidates), _BUNDLE, log, folded=candidates)

    def read(self, least_note: str = "", exclude_token: str | None = None) -> DataFrame:
        """Return the current contents, skipping commits whose highest note is below ``least_note``.

        The commit with ``exclude_token`` is also skipped, unless it has already been compacted.
        """
        live_commits = _get_live_commits(self.log())
        return self._content(
            [
                c
                for c in live_commits
                if c.note >= least_note and c.token != exclude_token
            ]
        )

    def notes(self) -> dict[str, str]:
        """Return the note of each delta commit, keyed by token, oldest first."""
        return {
            commit.token: commit.note for commit in self.log() if commit.kind == _DELTA
        }

    def written_by(self, *tokens: str) -> DataFrame:
        """Return the rows written by the commits with these tokens."""
        commits = [commit for commit in self.log() if commit.token in tokens]
        return self._scan(commits).select(*self._fields.names)

    def is_new(self) -> bool:
        """Return True if the table has no commits."""
        return not self.log()

    def log(self) -> list[Commit]:
        """Return all commits. Marker pages are cached, and only the last two are listed again."""
        page_names = filesystem.list_names(self.spark, f"{self.path}/_commits")
        for name in {*page_names} - {*sorted(self._pages)[:-2]}:
            markers = filesystem.list_names(self.spark, f"{self.path}/_commits/{name}")
            self._pages[name] = [*map(Commit.parse, markers)]
        return [commit for name in page_names for commit in self._pages[name]]

    def superseded_paths(self) -> list[str]:
        """Return the paths that new reads no longer need, for a retention policy to delete.

        The last batch of each stream is always excluded, because a restart may replay it.
        """
        log = self.log()
        last_batches = {c.token.rpartition("-")[0]: c for c in log if "-" in c.token}
        superseded = [
            commit
            for commit in log[: _last_base_index(log)]
            if commit not in last_batches.values()
        ]
        return [*map(self._folder, superseded), *map(self._marker, superseded)]

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/commit={commit.name}"

    def _marker(self, commit: Commit) -> str:
        page = commit.deltas_before // _MARKERS_PER_PAGE
        return f"{self.path}/_commits/{page:08d}/{commit.name}-{commit.note}-{commit.token}"

    def _commit(
        self,
        rows: DataFrame,
        kind: str,
        log: list[Commit],
        token="",
        note="",
        folded=(),
    ) -> bool:
        if token and any(commit.token == token for commit in log):
            return False
        deltas_before = log[-1].deltas_before + (log[-1].kind == _DELTA) if log else 0
        serial = max((commit.serial + 1 for commit in log), default=0)
        first_delta = min([deltas_before, *(c.first for c in folded)])
        delta_count = sum(c.holds for c in folded) or 1
        note = max([note, *(commit.note for commit in folded)])
        commit = Commit(
            deltas_before,
            kind,
            serial,
            uuid4().hex[:8],
            first_delta,
            delta_count,
            note,
            token,
        )
        rows = rows.to(self._fields)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.sort_by)
        rows.write.partitionBy(*self.partition_by).parquet(self._folder(commit))
        if any(
            _commits_conflict(commit, other) for other in set(self.log()) - set(log)
        ):
            raise WriteConflictError(
                f"{self.path} was compacted or added to meanwhile; run again"
            )
        filesystem.create_marker(self.spark, self._marker(commit))
        return True

    def _scan(self, commits: list[Commit]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, commit STRING")
        if commits:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self._folder, commits))

    def _content(self, commits: list[Commit]) -> DataFrame:
        stored = self._scan(commits)
        return (self.merge(stored) if self.merge else stored).select(
            *self._fields.names
        )


def _commits_conflict(one: Commit, other: Commit) -> bool:
    """Return True if one of two concurrent commits is a base that would hide the other's delta."""
    earlier, later = sorted((one, other))
    return earlier.kind == _DELTA and later.kind == _BASE


def _last_base_index(log: list[Commit]) -> int:
    return max(
        (index for index, commit in enumerate(log) if commit.kind == _BASE), default=0
    )


def _get_live_commits(log: list[Commit]) -> list[Commit]:
    """Return the commits to scan. A bundle is used only if it covers exactly what it replaces."""
    log = log[_last_base_index(log) :]
    live_commits = log[:1]
    for commit in log[1:]:
        if commit.kind == _DELTA:
            live_commits.append(commit)
        elif commit.first >= log[0].deltas_before:
            preceding = [
                c for c in live_commits if c.kind == _BASE or c.first < commit.first
            ]
            if sum(c.holds for c in live_commits[len(preceding) :]) == commit.holds:
                live_commits = [*preceding, commit]
    return live_commits


def last_write_wins(*key: str) -> MergeFunction:
    """Return an upsert merge function that keeps the most recently committed row for each key."""

    def merge(stored: DataFrame) -> DataFrame:
        value_columns = [name for name in stored.columns if name not in key]
        latest = F.max_by(F.struct(*value_columns), "commit").alias("latest")
        return stored.groupBy(*key).agg(latest).select(*key, "latest.*")

    return merge


def distinct_rows(stored: DataFrame) -> DataFrame:
    """Deduplicate rows across commits. Use as the merge function of a table with set semantics."""
    return stored.drop("commit").distinct()

"""Parquet tables with atomic commits."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywharf.scratch import scratch_path
from tallywharf.sources import filesystem

_COMMIT_DIR_PATTERN = re.compile(
    r"(?P<number>\d+)-(?P<mode>append|replace\d*)(?:-(?P<label>[\w.-]+))?", re.ASCII
)


class Commit(NamedTuple):
    """A completed write to a table."""

    number: int
    mode: str
    label: str | None
    folder: str


class Table:
    """A table stored as a directory, with one numbered subdirectory of Parquet files per commit.

    A write is committed once Spark creates its ``_SUCCESS`` marker, so an interrupted write leaves the table unchanged.
    The table consists of its live commits: those not superseded by a later ``replace``. Files are never overwritten or
    deleted, so a job can read the table it is replacing. A commit may have a label, written atomically with its rows;
    jobs use labels as idempotency keys. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._finished: set[Commit] = set()
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def temporary(cls, spark: SparkSession, name: str) -> Table:
        """Return a new table in the shared scratch directory, which lasts until the application ends."""
        return cls(spark, scratch_path(spark, name))

    def companion(self, name: str) -> Table:
        """Return a table nested in this table's directory, such as its load log or its rejected rows."""
        return Table(self.spark, f"{self.path}/{name}")

    def writes(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        pending = [commit for commit in self._started() if commit not in self._finished]
        if pending:
            # Completed commits are cached, so a long-running stream checks only new directories.
            dir_glob = (
                "{" + ",".join(commit.folder for commit in pending) + "}"
                if self._finished
                else "[0-9]*"
            )
            completed = {
                path.split("/")[-2]
                for path in filesystem.glob(
                    self.spark, self.path, f"{dir_glob}/_SUCCESS"
                )
            }
            self._finished.update(
                commit for commit in pending if commit.folder in completed
            )
        return sorted(self._finished)

    def live_writes(self, as_of: str | None = None) -> list[Commit]:
        """Return the commits in the current snapshot, or in the snapshot as of the commit labelled ``as_of``."""
        live_commits: list[Commit] = []
        for commit in self.writes():
            if commit.mode != "append":
                del live_commits[int(commit.mode.removeprefix("replace") or 0) :]
            live_commits.append(commit)
            if as_of is not None and commit.label == as_of:
                return live_commits
        return live_commits if as_of is None else []

    def labels(self) -> list[str]:
        """Return the labels of the completed commits, oldest first."""
        return [commit.label for commit in self.writes() if commit.label]

    def exists(self) -> bool:
        """Return whether the table has any completed commit."""
        return bool(self.writes())

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one as of the commit labelled ``as_of``. Later commits don't affect it."""
        return self._scan(self.live_writes(as_of))

    def rows_of(self, *labels: str) -> DataFrame:
        """Read only the commits with the given labels."""
        return self._scan(
            [commit for commit in self.writes() if commit.label in labels]
        )

    def rows_after(self, kept: int) -> DataFrame:
        """Read all but the oldest ``kept`` live commits: the rows a ``replace`` with the same ``kept`` supersedes."""
        return self._scan(self.live_writes()[kept:])

    def live_sizes(self) -> list[int]:
        """Return the size in bytes of each live commit."""
        locations = (
            filesystem.resolve(self.spark.sparkContext, f"{self.path}/{c.folder}")
            for c in self.live_writes()
        )
        return [fs.getContentSummary(path).getLength() for fs, path in locations]

    def create(self, schema: StructType) -> None:
        """Create an empty table with ``schema``, replacing any existing table."""
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        self.replace(self.spark.range(0, numPartitions=1).select(*columns))

    def replace(self, rows: DataFrame, label: str | None = None, kept: int = 0) -> None:
        """Create or replace the table with ``rows``, retaining its oldest ``kept`` live commits."""
        self._write(rows, f"replace{kept or ''}", label)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows``, creating the table if needed. This is a no-op if ``label`` is already committed."""
        commits = self.writes()
        if label is not None and any(commit.label == label for commit in commits):
            return
        if commits and (columns := self._scan(commits[-1:]).dtypes) != rows.dtypes:
            raise ValueError(
                f"{self.path} has the columns {columns}, not {rows.dtypes}"
            )
        self._write(rows, "append", label)

    def _started(self) -> list[Commit]:
        folders = (
            path.split("/")[-1]
            for path in filesystem.glob(self.spark, self.path, "[0-9]*")
        )
        matches = filter(None, map(_COMMIT_DIR_PATTERN.fullmatch, folders))
        return [
            Commit(int(match["number"]), match["mode"], match["label"], match[0])
            for match in matches
        ]

    def _write(self, rows: DataFrame, mode: str, label: str | None) -> None:
        number = 1 + max((commit.number for commit in self._started()), default=0)
        folder = (
            f"{number:06d}-{mode}" if label is None else f"{number:06d}-{mode}-{label}"
        )
        if not _COMMIT_DIR_PATTERN.fullmatch(folder):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(f"{self.path}/{folder}")
        self._schemas = {folder: rows.schema}

    def _scan(self, commits: list[Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"{self.path} has no such finished write")
        reader = self.spark.read
        if schema := self._schemas.get(commits[-1].folder):
            reader = reader.schema(schema)
        return reader.parquet(
            *(
                f"{filesystem.escape_glob(self.path)}/{commit.folder}"
                for commit in commits
            )
        )


def create_table_as(rows: DataFrame, target: Table) -> DataFrame:
    """Create or replace ``target`` with ``rows`` and return its contents."""
    target.replace(rows)
    return target.read()

"""Versioned output tables that stay readable if a job fails mid-write.

Every write goes to a new ``version=N`` folder and becomes visible only once its ``_COMMIT``
marker exists. Nothing is overwritten or deleted, so a job can read a table and write its next
version in one plan. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from comove.functions.csv_text import has_unclosed_quote
from comove.sources import folders

# Appends and upserts are merged on read; above this many version folders, the table is compacted.
COMPACTION_THRESHOLD = 32

# Standard CSV quoting that preserves leading and trailing whitespace, line breaks and empty strings.
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\0",
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class Commit:
    """A table snapshot, defined by its version folders, oldest first."""

    versions: list[str]
    file_format: str
    schema: dict[str, Any]
    keys: list[str]
    batch: int | None
    properties: dict[str, Any]


@dataclass
class VersionedTable:
    """A folder of Parquet, CSV or JSON files with atomic replace, append and upsert.

    A write may specify a ``batch`` number, such as a micro-batch id. Batches that are already
    committed are skipped, so replaying one after a failure is idempotent. ``file_format``,
    ``partition_by`` and the format's ``options`` apply only to writes.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    options: Mapping[str, Any] = field(default_factory=dict)
    _last_written: int = field(default=0, init=False, repr=False)

    def commit(self, before: int | None = None) -> Commit | None:
        """Return the latest commit, optionally as of the start of batch ``before``, or None if there is none."""
        for version in range(self._highest_version(), 0, -1):
            marker = folders.read_marker(
                self.spark, f"{self.path}/{_version_folder_name(version)}/_COMMIT"
            )
            if marker and (
                before is None or marker["batch"] is None or marker["batch"] < before
            ):
                return Commit(**marker)
        return None

    def folder_of(self, commit: Commit) -> str:
        """Return the folder containing the files added by ``commit``."""
        return f"{self.path}/{commit.versions[-1]}"

    def current_folder(self) -> str:
        return self.folder_of(self._required())

    def read(self) -> DataFrame:
        return self._rows(self._required())

    def read_or(self, default: DataFrame, before: int | None = None) -> DataFrame:
        """Read the table, optionally as of the start of batch ``before``. Return ``default`` if there is no commit."""
        commit = self.commit(before)
        return default if commit is None else self._rows(commit)

    def replace(
        self, rows: DataFrame, batch: int | None = None, **properties: Any
    ) -> None:
        self._write(self.commit(), rows, [], [], batch, properties)

    def replace_files(self, write_fn: Callable[[str], None]) -> None:
        """Replace the table with the files that ``write_fn`` writes to a given folder. They need no common schema."""
        commit = Commit(
            [self._next_version()],
            self.file_format,
            StructType().jsonValue(),
            [],
            None,
            {},
        )
        write_fn(self.folder_of(commit))
        self._publish(commit)

    def append(
        self, rows: DataFrame, batch: int | None = None, **properties: Any
    ) -> None:
        last_commit = self.commit()
        if last_commit and len(last_commit.versions) > COMPACTION_THRESHOLD:
            last_commit = self._merge_recent(last_commit)
        self._write(
            last_commit,
            rows,
            last_commit.versions if last_commit else [],
            [],
            batch,
            properties,
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        batch: int | None = None,
        **properties: Any,
    ) -> None:
        """Insert ``rows``, replacing stored rows with the same non-null ``keys``.

        Only the changed rows are written, so the cost scales with the size of the change rather than the table.
        """
        last_commit = self.commit()
        if last_commit and len(last_commit.versions) > COMPACTION_THRESHOLD:
            last_commit = self.compact()
        self._write(
            last_commit,
            rows,
            last_commit.versions if last_commit else [],
            list(keys),
            batch,
            properties,
        )

    def compact(self) -> Commit:
        """Rewrite the current snapshot as a single version."""
        last_commit = self._required()
        self._write(
            last_commit,
            self._rows(last_commit),
            [],
            last_commit.keys,
            None,
            last_commit.properties,
        )
        return self._required()

    def _merge_recent(self, last_commit: Commit) -> Commit:
        """Compact appended folders.

        To limit write amplification, skip old folders that span more versions than all later ones combined.
        """
        bounds = [0, *map(_parse_version_number, last_commit.versions)]
        start = 0
        while (
            start < len(last_commit.versions) - 2
            and bounds[start + 1] - bounds[start] > bounds[-1] - bounds[start + 1]
        ):
            start += 1
        to_compact = replace(last_commit, versions=last_commit.versions[start:])
        self._write(
            last_commit,
            self._rows(to_compact),
            last_commit.versions[:start],
            [],
            None,
            last_commit.properties,
        )
        return self._required()

    def _highest_version(self) -> int:
        """Return the highest version number, committed or not.

        A writer probes forward from its own last write, so a running stream does not list all earlier folders.
        """

        def version_exists(version: int) -> bool:
            return folders.exists(
                self.spark, f"{self.path}/{_version_folder_name(version)}"
            )

        max_version = self._last_written
        if not max_version or not version_exists(max_version):
            names = folders.list_child_names(self.spark, self.path)
            max_version = max(
                (
                    _parse_version_number(name)
                    for name in names
                    if re.fullmatch(r"version=\d{8}", name)
                ),
                default=0,
            )
        while version_exists(max_version + 1):
            max_version += 1
        return max_version

    def _required(self) -> Commit:
        commit = self.commit()
        if commit is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return commit

    def _write(
        self,
        last_commit: Commit | None,
        rows: DataFrame,
        retained_versions: list[str],
        keys: list[str],
        batch: int | None,
        properties: dict[str, Any],
    ) -> None:
        last_batch = last_commit.batch if last_commit else None
        if batch is None:
            batch = last_batch
        elif last_batch is not None and last_batch >= batch:
            return
        versions = [*retained_versions, self._next_version()]
        commit = Commit(
            versions, self.file_format, rows.schema.jsonValue(), keys, batch, properties
        )
        writer = rows.write.format(self.file_format).options(
            **_WRITE_OPTIONS[self.file_format]
        )
        writer.options(**self.options).partitionBy(*self.partition_by).save(
            self.folder_of(commit)
        )
        self._publish(commit)

    def _next_version(self) -> str:
        """Return the next version folder name, skipping any folders left by interrupted writes."""
        return _version_folder_name(self._highest_version() + 1)

    def _publish(self, commit: Commit) -> None:
        folders.write_marker(
            self.spark, f"{self.folder_of(commit)}/_COMMIT", asdict(commit)
        )
        self._last_written = _parse_version_number(commit.versions[-1])

    def _rows(self, commit: Commit) -> DataFrame:
        columns = [
            "`" + name.replace("`", "``") + "`"
            for name in StructType.fromJson(commit.schema).names
        ]
        if not commit.keys or len(commit.versions) == 1:
            return self._scan(commit, commit.versions).select(columns)
        changes_df = self._scan(commit, commit.versions[1:])
        latest_df = changes_df.groupBy(commit.keys).agg(
            max_by(struct(columns), "version").alias("row")
        )
        unchanged_df = self._scan(commit, commit.versions[:1]).join(
            changes_df, commit.keys, "left_anti"
        )
        return unchanged_df.select(columns).unionByName(latest_df.select("row.*"))

    def _scan(self, commit: Commit, versions: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema).add("version", "integer")
        paths = [f"{self.path}/{version}" for version in versions]
        reader = (
            csv_reader(self.spark, paths)
            if commit.file_format == "csv"
            else self.spark.read
        )
        return reader.load(
            paths, commit.file_format, schema, basePath=self.path, mode="FAILFAST"
        )


def _version_folder_name(version: int) -> str:
    return f"version={version:08d}"


def _parse_version_number(folder_name: str) -> int:
    return int(folder_name.removeprefix("version="))


def csv_reader(spark: SparkSession, paths: str | list[str]) -> DataFrameReader:
    """Return a reader for CSV written by `VersionedTable`. Files stay splittable unless a field spans lines."""
    is_multiline = (
        spark.read.text(paths).filter(has_unclosed_quote(col("value"))).count() > 0
    )
    return spark.read.options(multiLine=is_multiline, **CSV_READ_OPTIONS)


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the current version folder of a replace-only table, or ``path`` itself if it has no commit."""
    table = VersionedTable(spark, path)
    return table.current_folder() if table.commit() else path

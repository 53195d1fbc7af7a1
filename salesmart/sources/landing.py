"""The landing zone: a manifest of landed files and the rows of each feed.

The upstream reporting service delivers each feed as CSV files: one full
snapshot (possibly split over several files) and then increment files per
report date.  The landing zone keeps, per feed, one table holding the rows of
every landed file tagged with `file_name`, and a manifest `feed_files` with
one row per file: its feed, kind (`snapshot` or `increment`), report date,
arrival time and CSV header.  (`csv_landing` reads the CSV files themselves.)
A column missing from a file's header is NULL in
that file's rows; the header is what tells an absent column from a NULL one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import as_date, day_literal
from salesmart.operators.joins import MANIFEST_BROADCAST_ROWS
from salesmart.schemas import ACTIVITY, FEEDS, ORDERS, RESEARCH
from salesmart.session import concurrently, scratch_folder

MANIFEST = "feed_files"
SNAPSHOT = "snapshot"
INCREMENT = "increment"


@dataclass(frozen=True)
class Landing:
    """Landed feed tables plus their manifest, as lazy DataFrames."""

    manifest: DataFrame
    orders: DataFrame | None = None
    activity: DataFrame | None = None
    research: DataFrame | None = None
    folder: str | None = None
    _sizes: dict = field(default_factory=dict, compare=False, repr=False)

    def manifest_rows(self) -> int:
        """Number of landed files, counted once per landing.

        Any subset of the manifest is at most this large, which is what
        decides whether manifest joins may broadcast.
        """
        if "manifest" not in self._sizes:
            self._sizes["manifest"] = self.manifest.count()
        return self._sizes["manifest"]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Landing":
        """Read `<folder>/<table>.parquet` for the manifest and the three feeds."""

        def read(name: str) -> DataFrame:
            return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

        return cls(read(MANIFEST), read(ORDERS), read(ACTIVITY), read(RESEARCH), folder)

    def current(self) -> "Landing":
        """The landing with the files listed by now; a long-running stream sees
        files that landed after it was started."""
        return Landing.open(self.manifest.sparkSession, self.folder) if self.folder else self

    def rows(self, feed: str, files: DataFrame | None = None) -> DataFrame:
        """Landed rows of one feed.  `files`, manifest rows, says which files the
        caller will keep; a landing may read no others but need not filter."""
        return {ORDERS: self.orders, ACTIVITY: self.activity, RESEARCH: self.research}[feed]

    def parsed(self, files: DataFrame) -> "Landing":
        """A landing whose rows of these manifest files can be read again and again."""
        return self

    def by_file(self, files: DataFrame) -> "Landing":
        """A landing of these manifest files alone, with their rows stored by file, so
        that each of many loads reads its own files and not everything landed."""
        spark, bound = self.manifest.sparkSession, self.manifest_rows()
        names = files.select("file_name").distinct()
        names = F.broadcast(names) if bound <= MANIFEST_BROADCAST_ROWS else names
        folder = scratch_folder(spark, "landed-files")

        def store(feed: str) -> Callable[[], DataFrame]:
            rows = self.rows(feed)

            def run() -> DataFrame:
                chosen = rows.join(names, "file_name", "left_semi").hint("rebalance", "file_name")
                chosen.write.partitionBy("file_name").parquet(f"{folder}/{feed}")
                return spark.read.schema(rows.schema).parquet(f"{folder}/{feed}").select(*rows.columns)

            return run

        stored = concurrently({feed: store(feed) for feed in (ORDERS, ACTIVITY, RESEARCH)})
        return StoredByFile(files, *stored.values(), _sizes=self._sizes)

    def files(
        self,
        feed: str | None = None,
        kind: str | None = None,
        report_date: dt.date | str | None = None,
    ) -> DataFrame:
        """Manifest rows, optionally restricted to a feed, a kind and a report date."""
        m = self.manifest
        if feed is not None:
            m = m.where(F.col("feed") == feed)
        if kind is not None:
            m = m.where(F.col("kind") == kind)
        if report_date is not None:
            m = m.where(F.col("report_date") == day_literal(as_date(report_date)))
        return m

    def snapshot_files(self, feed: str) -> DataFrame:
        return self.files(feed, SNAPSHOT)

    def increment_files(self, feed: str, report_date: dt.date | str | None = None) -> DataFrame:
        return self.files(feed, INCREMENT, report_date)


class StoredByFile(Landing):
    """Landed rows in one folder per file (`Landing.by_file`)."""

    def rows(self, feed: str, files: DataFrame | None = None) -> DataFrame:
        """Rows of one feed, read from the folders of `files` only; these are the few
        files of a load."""
        rows = super().rows(feed)
        return rows if files is None else rows.where(F.col("file_name").isin([r.file_name for r in files.select("file_name").collect()]))


__all__ = ["ACTIVITY", "FEEDS", "INCREMENT", "Landing", "MANIFEST", "ORDERS", "RESEARCH", "SNAPSHOT"]

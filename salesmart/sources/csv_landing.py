"""A landing zone read from the CSV files themselves.

The folder holds the manifest `feed_files.parquet` and every file it lists, at
its `file_name`.  A large file may be landed as a folder of that name with parts
that each carry the header, so that several tasks read it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import ACTIVITY, FEEDS, ORDERS, RESEARCH
from salesmart.session import concurrently, scratch_folder
from salesmart.sources.csv_feed import read_feed_csv, split_feed_csv
from salesmart.sources.landing import MANIFEST, Landing


@dataclass(frozen=True)
class CsvLanding(Landing):
    """Landed CSV files plus their manifest.

    Jobs use it like a landing of tables.  A daily load reads the day's files only.
    `multi_line` allows line breaks inside quoted fields; without it Spark can also
    split large files that come in one piece.
    """

    multi_line: bool = True

    @classmethod
    def open(cls, spark: SparkSession, folder: str, multi_line: bool = True) -> "CsvLanding":
        manifest = spark.read.parquet(f"{folder.rstrip('/')}/{MANIFEST}.parquet")
        return cls(manifest, folder=folder.rstrip("/"), multi_line=multi_line)

    def current(self) -> "CsvLanding":
        return CsvLanding.open(self.manifest.sparkSession, self.folder, self.multi_line)

    def rows(self, feed: str, files: DataFrame | None = None) -> DataFrame:
        chosen = self.files(feed) if files is None else files
        return read_feed_csv(
            self.manifest.sparkSession, self.folder, chosen, feed, self.manifest_rows(), multi_line=self.multi_line
        )

    def by_file(self, files: DataFrame) -> "CsvLanding":
        """The landing itself: its files are apart already."""
        return self

    def parsed(self, files: DataFrame) -> Landing:
        """The rows of these files in Parquet tables.  Cleaning goes over them several
        times, and parsing CSV is what takes long."""
        spark = self.manifest.sparkSession
        folder = scratch_folder(spark, "parsed-files")

        def store(feed: str) -> Callable[[], DataFrame]:
            def run() -> DataFrame:
                rows = self.rows(feed, files.where(F.col("feed") == feed))
                rows.write.parquet(f"{folder}/{feed}")
                return spark.read.schema(rows.schema).parquet(f"{folder}/{feed}")

            return run

        stored = concurrently({feed: store(feed) for feed in (ORDERS, ACTIVITY, RESEARCH)})
        return Landing(self.manifest, *stored.values(), _sizes=self._sizes)

    def set_unreadable_aside(self, quarantine: str) -> Landing:
        """Write the unreadable lines of all feeds to the Parquet table `quarantine`,
        with file and reason, and return a landing of the readable ones.  The table
        is written anew, so that a rerun lists no line twice."""
        spark, bound = self.manifest.sparkSession, self.manifest_rows()
        split = {f: split_feed_csv(spark, self.folder, self.files(f), f, bound, multi_line=self.multi_line) for f in FEEDS}
        unreadable = [bad.withColumn("feed", F.lit(feed)) for feed, (_, bad) in split.items()]
        reduce(DataFrame.unionByName, unreadable).write.mode("overwrite").partitionBy("feed").parquet(quarantine)
        return Landing(self.manifest, *[split[f][0] for f in (ORDERS, ACTIVITY, RESEARCH)])

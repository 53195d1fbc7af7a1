"""Repeated loads read their own files only."""

import re

from pyspark.sql import functions as F

from salesmart.jobs import dated_between
from salesmart.schemas import FEEDS
from tests.landing_builder import REPORT_DATE, golden


def test_rows_stored_by_file_are_the_landed_ones(spark):
    landing = golden(spark).build()
    stored = landing.by_file(dated_between(landing, REPORT_DATE, REPORT_DATE))
    for feed in FEEDS:
        day = stored.increment_files(feed, REPORT_DATE)
        got, names = stored.rows(feed, day), [r.file_name for r in day.collect()]
        expected = landing.rows(feed).where(F.col("file_name").isin(names))
        assert got.dtypes == expected.dtypes
        assert got.count() == expected.count() > 0
        assert got.exceptAll(expected).count() == 0
        assert re.search(r"PartitionFilters: \[.*file_name", got._jdf.queryExecution().toString())

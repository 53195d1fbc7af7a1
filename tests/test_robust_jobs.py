"""Cases that long-running clusters meet: dynamic overwrite, empty facts, files
that land while a stream runs, and session time zones with summer time."""

import datetime as dt

import pytest

from salesmart.functions.dates import hour_start
from salesmart.sources.landing import Landing


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_ntz'2023-03-12 02:15:30' as t").select(hour_start("t").cast("string").alias("h"))
        assert df.first().h == str(dt.datetime(2023, 3, 12, 2))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

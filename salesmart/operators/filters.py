"""Row filters and projections used by the daily loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import on_day, timestamp_literal


def filter_report_day(df: DataFrame, ts_col: str, day: dt.date | str, literal: bool = False) -> DataFrame:
    """Rows dated on the report day.

    By default any time of that day counts.  `literal=True` keeps only rows
    stamped exactly at the day's midnight, as an equality test against the
    date does.
    """
    if literal:
        return df.where(F.col(ts_col) == timestamp_literal(day))
    return df.where(on_day(ts_col, day))

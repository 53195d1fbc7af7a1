"""Join helpers whose broadcast decisions rest on a known size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A manifest row is a file name plus a few flags, about 100 bytes, so this
# many files broadcast in roughly 100 MB.  Past it the join is left to the
# planner (a shuffle join, with adaptive execution splitting skewed files).
MANIFEST_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast of `df` only after checking it has at most `max_rows` rows.

    Meant for small metadata tables (the file manifest) whose size grows with
    the number of landed files; the count is one cheap job over that table.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def broadcast_calendar(calendar: DataFrame) -> DataFrame:
    """Broadcast a calendar dimension.

    A calendar holds one row per day (two at most for a day re-added by the
    literal extension), so it is bounded by the time span: 36,525 rows per
    century whatever the data volume.
    """
    return F.broadcast(calendar)

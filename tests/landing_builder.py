"""Small landings built from CSV text written in the tests themselves."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io

from pyspark.sql import SparkSession

from salesmart.schemas import ACTIVITY, ORDERS, RESEARCH, RAW_COLUMNS, raw_schema
from salesmart.sources.landing import Landing

MANIFEST_SCHEMA = (
    "file_name string, feed string, kind string, report_date date, landed_at timestamp_ntz, header array<string>"
)


def _value(text: str, dtype: str):
    if text == "":
        return None
    if dtype == "timestamp_ntz":
        return dt.datetime.fromisoformat(text)
    if dtype.startswith("decimal"):
        return decimal.Decimal(text)
    if dtype in ("int", "bigint"):
        return int(text)
    return text


class LandingBuilder:
    """Collects landed files (feed, kind, report date, CSV text) into a Landing."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.files: list[tuple] = []
        self.rows: dict[str, list[tuple]] = {ORDERS: [], ACTIVITY: [], RESEARCH: []}

    def add(self, feed: str, kind: str, text: str, report_date: str | None = None, name: str | None = None) -> str:
        reader = csv.reader(io.StringIO(text.strip() + "\n"))
        header = next(reader)
        name = name or f"landing/{feed}/{report_date or 'snapshot'}/batch-{len(self.files):03d}.csv"
        day = dt.date.fromisoformat(report_date) if report_date else None
        landed = dt.datetime.combine(day or dt.date(2023, 1, 1), dt.time(1, 0)) + dt.timedelta(days=1, seconds=len(self.files))
        self.files.append((name, feed, kind, day, landed, header))
        for values in reader:
            record = dict(zip(header, values))
            self.rows[feed].append(
                tuple(name if n == "file_name" else _value(record.get(n, ""), t) for n, t in RAW_COLUMNS[feed])
            )
        return name

    def build(self) -> Landing:
        s = self.spark
        manifest = s.createDataFrame(self.files, MANIFEST_SCHEMA)
        tables = [s.createDataFrame(self.rows[f], raw_schema(f)) for f in (ORDERS, ACTIVITY, RESEARCH)]
        return Landing(manifest, *tables)


# The golden run: a snapshot of each feed and one increment for 2023-02-20.
# All names, ids and amounts are made up for the test.
SNAPSHOT_ORDERS = """
id,uniq_id,date_time,city_id,city_name,customer_id,first_name,last_name,item_id,item_name,quantity,payment_amount
1,u01,2023-02-18 00:00:00,3,Cedar,101,Ann,Lee,10,Tea,2,20.00
2,u02,2023-02-18 00:00:00,1,Alder,101,Ann,Lee,10,Tea,1,15.00
3,u03,2023-02-19 00:00:00,2,Birch,102,Bo,Kim,10,Green tea,3,10.00
4,u04,2023-02-19 00:00:00,2,Birch,102,Bo,Park,20,Mug,1,7.50
5,dup,2023-02-19 00:00:00,1,Alder,103,Cy,Ray,30,Pot,1,40.00
6,dup,2023-02-19 00:00:00,1,Alder,103,Cy,Ray,30,Pot,1,40.00
"""

SNAPSHOT_ACTIVITY = """
id,uniq_id,date_time,action_id,customer_id,quantity
1,a01,2023-02-18 00:00:00,1,101,2
2,a02,2023-02-18 00:00:00,1,102,3
3,a03,2023-02-19 00:00:00,2,101,1
4,,2023-02-19 00:00:00,2,102,5
5,,2023-02-19 00:00:00,2,102,7
"""

SNAPSHOT_RESEARCH = """
date_id,category_id,geo_id,sales_qty,sales_amt
2023-02-17 00:00:00,1,1,5,500
"""

INCREMENT_ORDERS = """
id,uniq_id,date_time,city_id,city_name,customer_id,first_name,last_name,item_id,item_name,quantity,payment_amount,status
1,u07,2023-02-20 00:00:00,9,Ivy,101,Ann,Lee,10,Black tea,2,24.00,shipped
2,u08,2023-02-20 00:00:00,9,Ivy,101,Ann,Lee,10,Black tea,1,12.00,refunded
3,u09,2023-02-20 00:00:00,5,Elm,104,Di,Fox,40,Cup,4,10.00,shipped
4,u10,2023-02-20 00:00:00,4,Dune,104,Di,Fox,40,Tea cup,1,3.00,
5,u01,2023-02-20 00:00:00,2,Birch,102,Bo,Kim,20,Mug,1,7.50,shipped
"""

INCREMENT_ACTIVITY = """
id,uniq_id,date_time,action_id,customer_id,quantity
1,a06,2023-02-20 00:00:00,1,104,4
"""

INCREMENT_RESEARCH = """
date_id,category_id,geo_id,sales_qty,sales_amt
2023-02-20 00:00:00,1,1,6,600
"""

REPORT_DATE = "2023-02-20"


def golden(spark: SparkSession, **overrides: str) -> LandingBuilder:
    """The golden run's files; keyword arguments replace a file's CSV text."""
    texts = {
        "snapshot_orders": SNAPSHOT_ORDERS,
        "snapshot_activity": SNAPSHOT_ACTIVITY,
        "snapshot_research": SNAPSHOT_RESEARCH,
        "increment_orders": INCREMENT_ORDERS,
        "increment_activity": INCREMENT_ACTIVITY,
        "increment_research": INCREMENT_RESEARCH,
        **overrides,
    }
    b = LandingBuilder(spark)
    for key, feed in (("orders", ORDERS), ("activity", ACTIVITY), ("research", RESEARCH)):
        if texts[f"snapshot_{key}"] is not None:
            b.add(feed, "snapshot", texts[f"snapshot_{key}"])
        if texts[f"increment_{key}"] is not None:
            b.add(feed, "increment", texts[f"increment_{key}"], REPORT_DATE)
    return b

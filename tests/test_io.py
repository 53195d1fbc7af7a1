"""CSV feed files, JDBC round trips and the file stream, on files the tests write."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from salesmart.jobs import bootstrap, load_day
from salesmart.schemas import ORDERS, RESEARCH
from salesmart.sources.csv_landing import CsvLanding

MANIFEST = "file_name string, feed string, kind string, report_date date, landed_at timestamp_ntz, header array<string>"


def write(root, name, text, landed=None):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    if landed is not None:
        os.utime(path, (landed, landed))


def test_unreadable_lines_are_set_aside_with_file_and_reason(spark, scratch):
    root = tempfile.mkdtemp(prefix="csv-")
    header = ["date_id", "category_id", "geo_id", "sales_qty", "sales_amt"]
    # Made-up research lines: sound, short, empty, and spoiled in several ways.
    good = ["2023-02-18,3,1,2,500", "2023-02-18,4,1,2", "2023-02-18,NA,,7.0,1,,"]
    bad = ["2023-02-18,3,1,2.5,500", "2023-02-18,3,1,2.5,500", "soon,x,1,2,3", "2023-02-18,3,1,2,500,x", "2023-02-18,1,1,99999999999,1"]
    write(root, "r.csv", "\n".join([",".join(header), *good, *bad]) + "\n")
    write(root, "o.csv", 'item_name,quantity\n"Cup,\nblue",1\n"Cup,\nred",one\n')
    manifest = [("r.csv", RESEARCH, "snapshot", None, None, header), ("o.csv", ORDERS, "snapshot", None, None, ["item_name", "quantity"])]
    spark.createDataFrame(manifest, MANIFEST).write.parquet(f"{root}/feed_files.parquet")
    aside = f"{scratch}/unreadable-{uuid.uuid4().hex}"
    for _ in range(2):
        readable = CsvLanding.open(spark, root).set_unreadable_aside(aside)
    rows = sorted(((r.category_id, r.geo_id, r.sales_qty, r.sales_amt) for r in readable.research.collect()), key=str)
    assert rows == [(3, 1, 2, 500), (4, 1, 2, None), (None, None, 7, 1)]
    assert [(r.item_name, r.quantity) for r in readable.orders.collect()] == [("Cup,\nblue", 1)]
    assert readable.activity.count() == 0
    got = sorted((tuple(r) for r in spark.read.parquet(aside).select("file_name", "reason", "column_name", "bad_value", "line").collect()), key=str)
    assert got == sorted(
        [
            ("o.csv", "bad_value", "quantity", "one", '"Cup,\nred",one'),
            ("r.csv", "bad_value", "sales_qty", "2.5", bad[0]),
            ("r.csv", "bad_value", "sales_qty", "2.5", bad[1]),
            ("r.csv", "bad_value", "date_id", "soon", bad[2]),
            ("r.csv", "surplus_field", None, "x", bad[3]),
            ("r.csv", "bad_value", "sales_qty", "99999999999", bad[4]),
        ],
        key=str,
    )

"""Recommendations against brute force, and on held-out days."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from salesmart.plans.recommend import HELD_OUT_DAYS, held_out_hits, item_places, ordered_items, recommend_items
from salesmart.plans.staging import clean_orders
from salesmart.sources.landing import Landing
from tests.compare import data_dir


def best_lists(pairs, length):
    """Per customer the items with most customers that they lack."""
    counts = Counter(item for _, item in pairs)
    ranked = sorted(counts, key=lambda i: (-counts[i], i))
    lists = {}
    for customer in {c for c, _ in pairs}:
        lists[customer] = [i for i in ranked if (customer, i) not in pairs][:length]
    return lists


def test_lists_are_the_best_items_a_customer_lacks(spark):
    # Customer 1 has ordered everything, customer 2 all but a few.
    lines = [(1, i) for i in range(40)] + [(2, i) for i in range(3, 38)] + [(c, (c * k) % 40) for c in range(3, 30) for k in range(c % 5 + 1)]
    rows = [(c, i, dt.datetime(2023, 1, 1)) for c, i in lines + lines[:20]] + [(None, 1, None), (50, None, None), (51, 7, None)]
    orders = spark.createDataFrame(rows, "customer_id long, item_id int, date_time timestamp_ntz")
    ordered = ordered_items(orders)
    got = {}
    for r in sorted(recommend_items(ordered, item_places(ordered)).collect()):
        got.setdefault(r.customer_id, []).append(r.item_id)
        assert r.item_rank == len(got[r.customer_id])
    want = best_lists({(c, i) for c, i in lines} | {(51, 7)}, 10)
    assert got == {c: items for c, items in want.items() if items}
    assert 1 not in got and len(got[2]) == 5
    nothing = ordered.limit(0)
    assert recommend_items(nothing, item_places(nothing)).count() == 0


def test_lists_find_purchases_of_held_out_days(spark):
    orders = clean_orders(Landing.open(spark, data_dir("sf0.01"))).where("customer_id is not null and item_id is not null and date_time is not null")
    rows = orders.select("customer_id", "item_id", F.to_date("date_time").alias("day")).toPandas()
    cut = rows["day"].max() - dt.timedelta(days=HELD_OUT_DAYS)
    old = rows[rows["day"] <= cut]
    before = set(zip(old["customer_id"], old["item_id"]))
    new = set(zip(rows["customer_id"], rows["item_id"])) - before
    by_lines = old["item_id"].value_counts().index.tolist()
    rival = 0
    for customer in {c for c, _ in before}:
        lacking = [i for i in by_lines if (customer, i) not in before][:10]
        rival += sum((customer, i) in new for i in lacking)
    assert held_out_hits(orders) >= 0.8 * rival > 0

"""One test per cleaning, keying and pricing rule, in both modes where there are two."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart.jobs import bootstrap, load_day
from salesmart.operators.keys import key_violations
from salesmart.plans import dimensions, facts
from salesmart.plans.staging import cleaned_increment, cleaned_snapshot, clean_orders
from salesmart.schemas import ORDERS
from tests.landing_builder import (
    INCREMENT_ACTIVITY,
    INCREMENT_ORDERS,
    REPORT_DATE,
    SNAPSHOT_ORDERS,
    LandingBuilder,
    golden,
)

HEADER = "id,uniq_id,date_time,city_id,city_name,customer_id,first_name,last_name,item_id,item_name,quantity,payment_amount"


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repeated_uniq_id_drops_every_copy_and_null_pairs(spark):
    b = LandingBuilder(spark)
    b.add(
        ORDERS,
        "snapshot",
        HEADER
        + """
1,k1,2023-02-18 00:00:00,1,A,1,F,L,10,T,1,1.00
2,k1,2023-02-18 00:00:00,1,A,1,F,L,10,T,1,1.00
3,,2023-02-18 00:00:00,1,A,1,F,L,10,T,1,1.00
4,,2023-02-18 00:00:00,1,A,1,F,L,10,T,1,1.00
5,k2,2023-02-18 00:00:00,1,A,1,F,L,10,T,1,1.00
""",
    )
    b.add(ORDERS, "snapshot", HEADER + "\n6,,2023-02-18 00:00:00,1,A,1,F,L,10,T,1,1.00\n7,k2,2023-02-18 00:00:00,1,A,1,F,L,10,T,1,1.00")
    kept = clean_orders(b.build())
    # k1 twice and the two blanks go in the first file; a lone blank stays
    # in the second, and k2 stays in both files.
    assert kept.count() == 3


def test_missing_status_column_defaults_to_shipped_but_blank_stays_null(spark):
    landing = golden(spark).build()
    statuses = {r.status for r in cleaned_snapshot(landing).orders.collect()}
    assert statuses == {"shipped"}
    inc = {r.status for r in cleaned_increment(landing, REPORT_DATE).orders.collect()}
    assert inc == {"shipped", "refunded", None}


def test_refund_match_is_exact(spark):
    text = INCREMENT_ORDERS.replace("12.00,refunded", "12.00,Refunded")
    landing = golden(spark, increment_orders=text).build()
    staged, calendar = facts.day_after_load(landing, REPORT_DATE)
    out = facts.sales_for_day(staged.orders, calendar, REPORT_DATE)
    assert out.where(F.col("payment_amount") < 0).count() == 0


def test_refunded_snapshot_row_counts_as_positive_shipped_sale(spark):
    text = SNAPSHOT_ORDERS.strip().replace(HEADER, HEADER + ",status").replace("\n", ",refunded\n") + ",refunded"
    landing = golden(spark, snapshot_orders=text).build()
    snap = cleaned_snapshot(landing)
    out = facts.build_daily_sales(snap.orders, dimensions.build_calendar(snap))
    assert {r.status for r in out.collect()} == {"shipped"}
    assert out.where(F.col("payment_amount") < 0).count() == 0


def test_timed_activity_counts_for_the_whole_day_unless_literal(spark):
    text = INCREMENT_ACTIVITY.strip() + "\n2,a07,2023-02-20 09:15:00,1,104,6"
    landing = golden(spark, increment_activity=text).build()
    staged, calendar = facts.day_after_load(landing, REPORT_DATE)
    assert tuples(facts.activity_for_day(staged.activity, calendar, REPORT_DATE)) == [(1, 4, 10)]
    assert tuples(facts.activity_for_day(staged.activity, calendar, REPORT_DATE, literal=True)) == [(1, 4, 4)]


def test_literal_calendar_extension_re_adds_days_with_timed_rows(spark):
    text = INCREMENT_ACTIVITY.strip() + "\n2,a07,2023-02-19 09:15:00,1,104,6"
    landing = golden(spark, increment_activity=text).build()
    snap = cleaned_snapshot(landing)
    calendar = dimensions.build_calendar(snap)
    staged = snap.union(cleaned_increment(landing, REPORT_DATE))
    default = [r.fact_date.date() for r in dimensions.new_calendar_days(staged, calendar).collect()]
    literal = [r.fact_date.date() for r in dimensions.new_calendar_days(staged, calendar, literal=True).collect()]
    assert default == [dt.date(2023, 2, 20)]
    assert sorted(literal) == [dt.date(2023, 2, 19), dt.date(2023, 2, 20)]


def test_stored_null_customer_blocks_new_customers_only_in_literal_mode(spark):
    text = SNAPSHOT_ORDERS.strip() + "\n7,u11,2023-02-19 00:00:00,1,Alder,,Ed,Orr,30,Pot,1,4.00"
    landing = golden(spark, snapshot_orders=text).build()
    d_customer = dimensions.build_customers(cleaned_snapshot(landing).orders)
    inc = cleaned_increment(landing, REPORT_DATE).orders
    assert [r.customer_id for r in dimensions.new_customers(inc, d_customer).collect()] == [104]
    assert dimensions.new_customers(inc, d_customer, literal=True).count() == 0


def test_null_timestamp_adds_a_null_calendar_row_only_in_literal_mode(spark):
    text = "id,uniq_id,date_time,action_id,customer_id,quantity\n1,a01,2023-02-18 00:00:00,1,101,2\n2,a02,,1,101,3"
    landing = golden(spark, snapshot_activity=text).build()
    snap = cleaned_snapshot(landing)
    assert dimensions.build_calendar(snap).where(F.col("fact_date").isNull()).count() == 0
    literal = tuples(dimensions.build_calendar(snap, literal=True))
    assert literal[-1] == (4, None, None, None, None, None)


def test_latest_name_ties_go_to_the_greatest_name(spark):
    text = HEADER + "\n1,u1,2023-02-18 00:00:00,1,A,1,F,L,10,A,1,1.00\n2,u2,2023-02-18 00:00:00,1,A,1,F,L,10,B,1,1.00"
    landing = golden(spark, snapshot_orders=text).build()
    assert tuples(dimensions.build_items(cleaned_snapshot(landing).orders)) == [(10, "B")]


def test_null_timestamp_and_null_name_win_the_latest_name(spark):
    text = HEADER + "\n1,u1,2023-02-18 00:00:00,1,A,1,F,L,10,Z,1,1.00\n2,u2,,1,A,1,F,L,10,,1,1.00"
    landing = golden(spark, snapshot_orders=text).build()
    assert tuples(dimensions.build_items(cleaned_snapshot(landing).orders)) == [(10, None)]


def test_price_is_a_mean_of_ratios_rounded_half_away_from_zero(spark):
    text = HEADER + "\n1,u1,2023-02-18 00:00:00,1,A,1,F,L,10,T,2,0.25\n2,u2,2023-02-19 00:00:00,1,A,1,F,L,10,T,3,10.00"
    landing = golden(spark, snapshot_orders=text).build()
    snap = cleaned_snapshot(landing)
    prices = sorted(r.price for r in facts.build_daily_sales(snap.orders, dimensions.build_calendar(snap)).collect())
    assert prices == [D("0.13"), D("3.33")]


def test_key_violations_finds_orphans_repeats_and_nulls(spark):
    calendar = spark.createDataFrame([(1,), (2,), (2,), (None,)], "date_id int")
    sales = spark.createDataFrame([(1,), (99,), (99,), (None,)], "date_id bigint")
    clicks = spark.createDataFrame([(98,)], "date_id bigint")
    got = tuples(key_violations(calendar, sales, clicks))
    assert got == sorted(
        [
            ("orphan", "f_daily_sales", 99, 2),
            ("orphan", "f_activity", 98, 1),
            ("repeated", "d_calendar", 2, 2),
            ("null", "d_calendar", None, 1),
        ],
        key=repr,
    )


def test_ranks_count_strictly_smaller_values_with_ties(spark):
    from salesmart.operators.ranking import count_below

    values = [5, 1, 3, 3, None, 9, 1, 1]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.below for r in count_below(df, "v", "below", buckets=3).collect()}
    want = {i: (None if v is None else sum(1 for w in values if w is not None and w < v)) for i, v in enumerate(values)}
    assert got == want


def test_integer_division_truncates_each_ratio(spark):
    text = HEADER + "\n1,u1,2023-02-18 00:00:00,1,A,1,F,L,10,T,3,10.00"
    landing = golden(spark, snapshot_orders=text).build()
    snap = cleaned_snapshot(landing)
    calendar = dimensions.build_calendar(snap)
    assert [r.price for r in facts.build_daily_sales(snap.orders, calendar).collect()] == [D("3.33")]
    assert [r.price for r in facts.build_daily_sales(snap.orders, calendar, integer_division=True).collect()] == [D("3.00")]

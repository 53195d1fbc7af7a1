"""Approximate reports against their exact counterparts, within the stated error."""

import math

from pyspark.sql import functions as F
from salesmart.plans import approx, forecast
from salesmart.plans.staging import clean_orders
from salesmart.sources.landing import Landing
from tests.compare import data_dir


def test_unit_price_quantiles_are_item_prices_near_the_exact_rank(spark):
    path = data_dir("odd")
    orders = clean_orders(Landing.open(spark, path))
    prices = (
        orders.where(F.col("item_id").isNotNull() & F.col("payment_amount").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_list(F.col("payment_amount").cast("double") / F.col("quantity"))).alias("p"))
    )
    exact = {r.item_id: r.p for r in prices.collect()}
    for r in approx.run_approx_unit_price_quantiles(spark, path).collect():
        values = exact[r.item_id]
        assert r.lines == len(values)
        slack = max(1, math.floor(0.01 * r.lines))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            rank = math.ceil(q * r.lines)
            window = values[max(0, rank - 1 - slack) : rank + slack]
            assert got in window


def test_heavy_customers_reports_every_key_above_one_percent(spark):
    path = data_dir("odd")
    orders = clean_orders(Landing.open(spark, path))
    n = orders.count()
    exact = {r.customer_id: r["count"] for r in orders.groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.lines for r in approx.run_approx_heavy_customers(spark, path).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(exact[k] - c) <= 0.001 * n for k, c in got.items())
    assert None in got


def test_forecast_beats_a_zero_forecast_on_a_held_out_fortnight(spark):
    orders = clean_orders(Landing.open(spark, data_dir("sf0.01")))
    cut = F.lit("2023-06-15").cast("date")
    predicted = forecast.item_demand_forecast(orders, end_day=cut)
    actual = forecast.daily_item_units(orders).where((F.col("day") > cut)).withColumnRenamed("day", "forecast_date")
    scored = predicted.join(actual, ["item_id", "forecast_date"], "left").fillna(0, ["units"])
    err = scored.agg(
        F.sqrt(F.avg((F.col("units_forecast") - F.col("units")) ** 2)).alias("model"),
        F.sqrt(F.avg(F.col("units") ** 2)).alias("zero"),
        F.sum("units_forecast").alias("f"),
        F.sum("units").alias("a"),
    ).first()
    # At least a tenth less squared error than forecasting no demand.
    assert err.model < 0.9 * err.zero
    assert abs(err.f - err.a) <= 0.25 * err.a
    assert predicted.select("forecast_date").distinct().count() == 14

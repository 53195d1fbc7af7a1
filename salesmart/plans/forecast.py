"""Item demand forecast: daily units per item for the fortnight after the data.

The model is an item's recent level: its mean daily units over the whole
history, empty days counting as zero and a day's weight halving every two weeks
of age.  On held-out fortnights it had less squared error than the plain mean of
all days or of the last four weeks; a weekday profile only added noise.
Each item's history is summed per day first, and the forecast days are
generated per item with `sequence`, not joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import to_day
from salesmart.plans.staging import clean_orders
from salesmart.sources.landing import Landing

HORIZON_DAYS = 14
HALF_LIFE_DAYS = 14


def daily_item_units(orders: DataFrame) -> DataFrame:
    """Units per (item_id, day), refunds included as ordered units."""
    return (
        orders.where(F.col("item_id").isNotNull() & F.col("date_time").isNotNull())
        .groupBy("item_id", to_day("date_time").alias("day"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    )


def item_demand_forecast(
    orders: DataFrame, horizon: int = HORIZON_DAYS, half_life: int = HALF_LIFE_DAYS, end_day: Column | None = None
) -> DataFrame:
    """Forecast daily units per item for `horizon` days after the last order day.

    Every item with history gets a row per forecast day.  `end_day` (a DATE
    column) overrides the last day of history, for back-testing on a cut-off.
    """
    daily = daily_item_units(orders)
    end = daily.select(F.max("day")).scalar() if end_day is None else end_day
    history = daily.where(F.col("day") <= end)
    weight = F.pow(F.lit(0.5), F.date_diff(end, F.col("day")) / half_life)
    # The weights of all days since the first one, as a geometric series.
    span = F.date_diff(end, history.select(F.min("day")).scalar()) + 1
    all_weights = (1 - F.pow(F.lit(0.5), span / half_life)) / (1 - 0.5 ** (1 / half_life))
    level = history.groupBy("item_id").agg((F.sum(F.col("units") * weight) / all_weights).alias("units_forecast"))
    return level.select(
        "item_id",
        F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon))).alias("forecast_date"),
        F.col("units_forecast").cast("double"),
    )


def run_item_demand_forecast(spark: SparkSession, landing_dir: str) -> DataFrame:
    return item_demand_forecast(clean_orders(Landing.open(spark, landing_dir)))

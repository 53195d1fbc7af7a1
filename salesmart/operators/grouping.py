"""Grouping, window and set helpers with the mart's NULL and tie rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import unit_price

PRICE_TYPE = "decimal(14,2)"


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct combinations of `cols`; NULL equals NULL."""
    return df.select(*cols).distinct()


def group_max(df: DataFrame, keys: list[str], col: str, alias: str | None = None) -> DataFrame:
    """Greatest non-NULL `col` per group; NULL keys form groups of their own."""
    return df.groupBy(*keys).agg(F.max(col).alias(alias or col))



def avg_unit_price(amount: str = "payment_amount", quantity: str = "quantity", integer_division: bool = False) -> Column:
    """Unweighted mean of per-row unit prices, rounded half away from zero to cents.

    A mean of ratios: 20.00 for 2 and 15.00 for 1 give 12.50, not 11.67.
    Rows with a NULL amount or quantity are skipped.  `integer_division=True`
    truncates each ratio to a whole number first, as dividing whole-number
    amounts does.
    """
    return F.avg(unit_price(amount, quantity, integer_division)).cast(PRICE_TYPE)


def latest_value(df: DataFrame, key: str, order_desc: list[Column], cols: list[str]) -> DataFrame:
    """One row per `key`: the first row by `order_desc` (give descending orders).

    Planned as a top-1 window, which Spark limits per partition before the
    shuffle, so a key with many rows sends only one row per map task.
    """
    w = Window.partitionBy(key).orderBy(*order_desc)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(key, *cols)



def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Set union by column name: duplicates across and within inputs removed."""
    return reduce(DataFrame.unionByName, dfs).distinct()

"""The physical plans the builders should get, read from `explain`."""

import io
from contextlib import redirect_stdout

from salesmart.plans import dimensions, facts
from salesmart.sources.landing import Landing
from tests.compare import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_daily_sales_runs_jvm_side_with_a_broadcast_calendar(spark):
    text = plan(facts.run_build_daily_sales(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text
    joins = [line for line in text.splitlines() if "Join" in line and "_cal_day" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_day_filter_reaches_the_parquet_scan(spark):
    text = plan(facts.run_sales_for_day(spark, data_dir("sf0.001"), "2023-04-15"))
    assert "PushedFilters: [IsNotNull(date_time), GreaterThanOrEqual(date_time," in text


def test_latest_item_name_is_limited_before_the_shuffle(spark):
    text = plan(dimensions.run_build_items(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_only_rows_that_may_repeat_are_shuffled(spark):
    from salesmart.plans.staging import cleaned_increment

    orders = cleaned_increment(Landing.open(spark, data_dir("sf0.001")), "2023-04-15").orders
    lines = plan(orders).splitlines()
    anti = next(i for i, line in enumerate(lines) if "LeftAnti" in line)
    exchange = next(i for i in range(anti + 1, len(lines)) if "Exchange" in lines[i])
    under = [line for line in lines[exchange + 1 :] if "Project" not in line]
    assert "Filter" in under[0] and "getbit(_bits" in under[0]
    assert "BroadcastHashJoin" in under[1] and "LeftOuter" in under[1]
    # Below the bitmap's join, only the selected files' rows are left.
    assert "BroadcastHashJoin" in under[2] and "Inner" in under[2]


def test_new_customers_are_aggregated_before_the_dimension_join(spark):
    text = plan(dimensions.run_new_customers(spark, data_dir("sf0.001"), "2023-04-15"))
    lines = text.splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line and "customer_id" in line)
    below = next(line for line in lines[join + 1 :] if "Sort" not in line and "Exchange" not in line)
    assert "HashAggregate" in below and "max(city_id" in below

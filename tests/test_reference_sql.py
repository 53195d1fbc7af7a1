"""Every query with reference SQL, compared with DuckDB over the same tables."""

import pytest

from salesmart import jobs
from salesmart.plans import facts, research
from salesmart.sql import fill
from tests.compare import assert_same_rows, data_dir

DAY = {"report_date": "2023-04-15"}


def test_backfill_and_republished_day_match_reference_sql(spark):
    path = data_dir("sf0.001")
    window = {"start": "2023-04-01", "end": "2023-04-05"}
    assert_same_rows(jobs.run_backfill_days(spark, path, **window), path, fill(jobs.BACKFILL_DAYS_SQL, **window))
    params = {"day": "2023-04-03", **window}
    assert_same_rows(jobs.run_publish_day(spark, path, **params), path, fill(jobs.PUBLISH_DAY_SQL, **params))
    assert jobs.run_key_violations(spark, path, **window).count() == 0

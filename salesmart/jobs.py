"""The warehouse jobs: bootstrap, daily load, backfill and day republishing.

bootstrap   resets the warehouse, stages the cleaned snapshot of the three
            feeds and builds the five mart tables from it.
load_day    stages one report date's cleaned increment files (replacing any
            earlier load of them), extends the dimensions, then replaces that
            day's rows in both facts from the snapshot and the report dates up
            to it.  A rerun, even after later days were loaded, or a run resumed
            after a failure leaves the tables as one successful run does.  Each
            finished load adds a row to `audit.daily_loads`.
backfill    bootstrap, then one daily load per report date in order, stopping
            at the first date whose delivery is incomplete.  The files of all
            these dates are staged together with the snapshot, and what each
            load adds is worked out together too, ahead of the loads.
publish_facts recomputes both facts of one day from everything staged, so
            late rows and failed or repeated loads leave a correct day.

Every job checks its inputs before touching the mart.  Facts are computed
and checkpointed first, then written, so a failing fact leaves both facts of
the day unchanged.  With `quarantine`, order rows the stage schema would
reject go to `stage.order_rejects` instead of failing the load.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import as_date, day_literal
from salesmart.operators.keys import key_violations
from salesmart.plans.dimensions import (
    BUILD_CALENDAR_SQL,
    BUILD_CUSTOMERS_SQL,
    BUILD_ITEMS_SQL,
    NEW_CALENDAR_DAYS_SQL,
    NEW_CUSTOMERS_SQL,
    NEW_ITEMS_SQL,
    build_calendar,
    build_customers,
    build_items,
    new_calendar_days,
    new_calendar_days_by_load,
    new_customers,
    new_customers_by_load,
    new_items,
    new_items_by_load,
)
from salesmart.plans.facts import (
    ACTIVITY_FOR_DAY_SQL,
    BUILD_ACTIVITY_SQL,
    BUILD_DAILY_SALES_SQL,
    PRICE_SQL,
    SALES_FOR_DAY_SQL,
    activity_fact,
    activity_for_day,
    build_activity,
    build_daily_sales,
    sales_fact,
    sales_for_day,
)
from salesmart.plans.staging import (
    CLEANED_ACTIVITY_ROWS_SQL,
    CLEANED_ORDER_ROWS_SQL,
    CLEANED_RESEARCH_ROWS_SQL,
    Feeds,
    clean_feed,
    cleaned_snapshot,
)
from salesmart.plans.quality import accepted_orders, staging_rejects
from salesmart.schemas import FEEDS, ORDERS, RAW_COLUMNS, ROW_ID_COLUMNS
from salesmart.operators.joins import MANIFEST_BROADCAST_ROWS
from salesmart.session import concurrently, scratch_folder, written_in_pieces
from salesmart.sources.landing import INCREMENT, SNAPSHOT, Landing
from salesmart.warehouse import BATCH, MART, SNAPSHOT_BATCH, STAGE, Warehouse

log = logging.getLogger(__name__)

STAGE_TABLES = [f"{STAGE}.{f}" for f in FEEDS]
REJECTS = f"{STAGE}.order_rejects"
ALL_FILES_BATCH = "all-files"
DIMENSIONS = [f"{MART}.d_calendar", f"{MART}.d_customer", f"{MART}.d_item"]
FACTS = [f"{MART}.f_activity", f"{MART}.f_daily_sales"]
SALES_KEY = ["date_id", "item_id", "customer_id", "status"]
CLICKS_KEY = ["date_id", "action_id"]


class IncompleteDelivery(RuntimeError):
    """A feed delivered no file for the batch a job was asked to load."""


def require_declared(feed: str, header: set[str]) -> None:
    """Fail on header columns that the feed does not declare; any feed may carry row ids."""
    unknown = sorted(header - {n for n, _ in RAW_COLUMNS[feed]} - set(ROW_ID_COLUMNS))
    if unknown:
        raise ValueError(f"{feed}: header columns not in the declared schema: {unknown}")


def require_declared_headers(files: DataFrame) -> None:
    """`require_declared` for the header columns of all manifest rows given."""
    pairs = files.select("feed", F.explode_outer("header").alias("c")).distinct().collect()
    for feed in FEEDS:
        require_declared(feed, {r.c for r in pairs if r.feed == feed and r.c is not None})


def require_delivery(landing: Landing, kind: str, report_date: dt.date | None = None) -> None:
    """Check a batch before loading it: every feed delivered at least one file,
    and no file's header has a column its feed does not declare.

    Reads only the distinct (feed, header column) pairs of the batch's files.
    """
    files = landing.files(None, kind, report_date)
    pairs = files.select("feed", F.explode_outer("header").alias("c")).distinct().collect()
    missing = [f for f in FEEDS if f not in {r.feed for r in pairs}]
    if missing:
        what = kind if report_date is None else f"{kind} {report_date}"
        raise IncompleteDelivery(f"no {what} file for {', '.join(missing)}")
    for feed in FEEDS:
        require_declared(feed, {r.c for r in pairs if r.feed == feed and r.c is not None})


def counts_frame(spark: SparkSession, counts: dict[str, int], value: str) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), f"table_name string, {value} bigint")


def quarantined(wh: Warehouse, feed: str, batch: str, rows: DataFrame, quarantine: bool) -> DataFrame:
    """With `quarantine`, move order rows the stage schema or the price rule
    would reject into `stage.order_rejects` for the batch and return the rest;
    otherwise return the rows unchanged (a bad row then fails the load)."""
    if not quarantine or feed != ORDERS:
        return rows
    wh.replace_partition(REJECTS, batch, staging_rejects(rows))
    return accepted_orders(rows)


def stage_snapshot(landing: Landing, wh: Warehouse, quarantine: bool = False) -> None:
    """Reset the warehouse and stage the cleaned snapshot files."""
    require_delivery(landing, SNAPSHOT)
    wh.create()
    snap = cleaned_snapshot(landing.parsed(landing.files(None, SNAPSHOT)))

    def stage(feed: str) -> Callable[[], int]:
        rows = quarantined(wh, feed, SNAPSHOT_BATCH, snap.of(feed), quarantine)
        return lambda: wh.replace(f"{STAGE}.{feed}", rows.withColumn(BATCH, F.lit(SNAPSHOT_BATCH)))

    with written_in_pieces(wh.spark):
        concurrently({feed: stage(feed) for feed in FEEDS})


def cleaned_batches(landing: Landing, feed: str, files: DataFrame) -> DataFrame:
    """Cleaned rows of some files of a feed, each with the `batch` that it is staged in."""
    name = F.when(F.col("kind") == SNAPSHOT, SNAPSHOT_BATCH).otherwise(F.col("report_date").cast("string"))
    batch = files.select("file_name", name.alias(BATCH))
    small = landing.manifest_rows() <= MANIFEST_BROADCAST_ROWS
    return clean_feed(landing, feed, files).join(F.broadcast(batch) if small else batch, "file_name")


def stage_with_dates(landing: Landing, wh: Warehouse, report_dates: list[dt.date]) -> None:
    """`stage_snapshot` and `stage_dates` in one pass over the landed rows."""
    require_delivery(landing, SNAPSHOT)
    wh.create()
    dated = (F.col("kind") == INCREMENT) & F.col("report_date").isin(report_dates)
    files = landing.files().where((F.col("kind") == SNAPSHOT) | dated)
    landing = landing.parsed(files)

    def stage(feed: str) -> Callable[[], int]:
        return lambda: wh.replace(f"{STAGE}.{feed}", cleaned_batches(landing, feed, files.where(F.col("feed") == feed)))

    with written_in_pieces(wh.spark):
        concurrently({feed: stage(feed) for feed in FEEDS})


def bootstrap(landing: Landing, wh: Warehouse, quarantine: bool = False) -> DataFrame:
    """Reset the warehouse and build it from the snapshot files.

    Returns one row per table with the rows it holds afterwards.
    """
    stage_snapshot(landing, wh, quarantine)
    return build_mart(wh)


def build_mart(wh: Warehouse) -> DataFrame:
    """Build the five mart tables from the staged snapshot; rows per table."""
    staged = wh.staged([SNAPSHOT_BATCH])
    wh.replace(f"{MART}.d_calendar", build_calendar(staged))
    calendar = wh.read(f"{MART}.d_calendar")
    concurrently(
        {
            "d_customer": lambda: wh.replace(f"{MART}.d_customer", build_customers(staged.orders)),
            "d_item": lambda: wh.replace(f"{MART}.d_item", build_items(staged.orders)),
            "f_activity": lambda: wh.replace(f"{MART}.f_activity", build_activity(staged.activity, calendar)),
            "f_daily_sales": lambda: wh.replace(f"{MART}.f_daily_sales", build_daily_sales(staged.orders, calendar)),
        }
    )
    return wh.row_counts(STAGE_TABLES + DIMENSIONS + FACTS)


def stage_batch(landing: Landing, wh: Warehouse, report_date: dt.date | str, quarantine: bool = False) -> dict[str, int]:
    """Stage every increment file of one report date, replacing that batch.

    Returns the rows staged per stage table.
    """
    day = as_date(report_date)
    landing = landing.parsed(landing.files(None, INCREMENT, day))

    def stage(feed: str) -> Callable[[], int]:
        def run() -> int:
            files = landing.increment_files(feed, day)
            rows = quarantined(wh, feed, day.isoformat(), clean_feed(landing, feed, files), quarantine)
            return wh.replace_partition(f"{STAGE}.{feed}", day.isoformat(), rows)

        return run

    return concurrently({f"{STAGE}.{feed}": stage(feed) for feed in FEEDS})


def stage_dates(landing: Landing, wh: Warehouse, report_dates: list[dt.date]) -> None:
    """Stage the increment files of several report dates, replacing their batches.

    One pass over the landed rows cleans and writes all of them, so its time depends
    on the rows and not on the number of dates.
    """
    if not report_dates:
        return
    batches = [day.isoformat() for day in report_dates]

    def stage(feed: str) -> Callable[[], int]:
        files = landing.increment_files(feed).where(F.col("report_date").isin(report_dates))
        return lambda: wh.replace_each(f"{STAGE}.{feed}", batches, cleaned_batches(landing, feed, files))

    with written_in_pieces(wh.spark):
        concurrently({feed: stage(feed) for feed in FEEDS})


def unstage_dates(wh: Warehouse, report_dates: list[dt.date]) -> None:
    """Take the increments of some report dates out of the stage tables again."""
    batches = [day.isoformat() for day in report_dates]
    for feed in FEEDS if batches else []:
        table = f"{STAGE}.{feed}"
        wh.replace_each(table, batches, wh.read(table).where("false"))


def extend_calendar(wh: Warehouse, batch: Feeds) -> int:
    """Add the calendar days of newly staged rows."""
    return wh.append(f"{MART}.d_calendar", new_calendar_days(batch, wh.read(f"{MART}.d_calendar")))


def member_steps(wh: Warehouse, batch: Feeds) -> dict[str, Callable[[], int]]:
    """The steps that add the customers and items of newly staged rows."""
    return {
        f"{MART}.d_customer": lambda: wh.append(f"{MART}.d_customer", new_customers(batch.orders, wh.read(f"{MART}.d_customer"))),
        f"{MART}.d_item": lambda: wh.append(f"{MART}.d_item", new_items(batch.orders, wh.read(f"{MART}.d_item"))),
    }


def dimension_steps(wh: Warehouse, batch: Feeds) -> dict[str, Callable[[], int]]:
    return {f"{MART}.d_calendar": lambda: extend_calendar(wh, batch), **member_steps(wh, batch)}


def extend_dimensions(wh: Warehouse, batch: Feeds) -> dict[str, int]:
    """Add the calendar days, customers and items of newly staged rows."""
    return concurrently(dimension_steps(wh, batch))


def members_by_date(wh: Warehouse, report_dates: list[dt.date]) -> dict[str, DataFrame]:
    """The rows that the loads of staged report dates, run in order, add to each
    dimension, with the `batch` of their load."""
    staged = wh.staged([day.isoformat() for day in report_dates], keep_batch=True)
    return {
        f"{MART}.d_calendar": new_calendar_days_by_load(staged, wh.read(f"{MART}.d_calendar"), BATCH),
        f"{MART}.d_customer": new_customers_by_load(staged.orders, wh.read(f"{MART}.d_customer"), BATCH),
        f"{MART}.d_item": new_items_by_load(staged.orders, wh.read(f"{MART}.d_item"), BATCH),
    }


def extend_by_dates(wh: Warehouse, report_dates: list[dt.date]) -> None:
    """Add the calendar days, customers and items of staged report dates, as their loads
    in order would."""
    concurrently({t: partial(wh.append, t, rows.drop(BATCH)) for t, rows in members_by_date(wh, report_dates).items()})


def require_sound_facts(fact: DataFrame, key: list[str], date_ids: list[int]) -> None:
    """Check a recomputed fact before it replaces the stored one: every row belongs
    to the day, and no key repeats."""
    outside = fact.where(F.col("date_id").isNull() | ~F.col("date_id").isin(date_ids)).select(*key)
    repeated = fact.groupBy(*key).count().where("count > 1").select(*key)
    bad = outside.unionByName(repeated).limit(5).collect()
    if bad:
        raise ValueError(f"fact rows outside their day or with a repeated key: {bad}")


def checked_facts(wh: Warehouse, day: dt.date, loaded_by: dt.date | None = None) -> dict[int, dict[str, DataFrame]]:
    """Both facts of a day, recomputed over all staged rows, checkpointed and checked,
    by calendar id.  A day the calendar lacks has none."""
    calendar = wh.read(f"{MART}.d_calendar")
    keys = [r.date_id for r in calendar.where(F.to_date("fact_date") == day_literal(day)).select("date_id").collect()]
    if not keys:
        return {}
    staged = wh.staged(loaded_by=loaded_by, days=[day])

    def checked_fact(fact: DataFrame, key: list[str]) -> Callable[[], DataFrame]:
        def run() -> DataFrame:
            rows = fact.checkpoint(eager=True)
            require_sound_facts(rows, key, keys)
            return rows

        return run

    checked = concurrently(
        {
            f"{MART}.f_activity": checked_fact(activity_for_day(staged.activity, calendar, day), CLICKS_KEY),
            f"{MART}.f_daily_sales": checked_fact(sales_for_day(staged.orders, calendar, day), SALES_KEY),
        }
    )
    return {key: {table: rows.where(F.col("date_id") == key) for table, rows in checked.items()} for key in keys}


def replace_facts(wh: Warehouse, facts: dict[int, dict[str, DataFrame]]) -> dict[str, int]:
    """Replace the rows of these calendar ids in both facts; returns the rows written."""
    written = {t: 0 for t in FACTS}
    with written_in_pieces(wh.spark, "4m"):
        for key, tables in facts.items():
            for table, n in concurrently({t: partial(wh.replace_partition, t, key, rows) for t, rows in tables.items()}).items():
                written[table] += n
    return written


def publish_facts(wh: Warehouse, day: dt.date | str, loaded_by: dt.date | None = None) -> dict[str, int]:
    """Recompute both facts of `day` over all staged rows and replace its partitions.

    `loaded_by` leaves out batches of later report dates.  Both facts are
    computed, checkpointed and checked before either is written, so a failure
    (a zero quantity, say) changes neither.  A day the calendar lacks has nothing
    to write.
    """
    return replace_facts(wh, checked_facts(wh, as_date(day), loaded_by))


@dataclass(frozen=True)
class PreparedLoads:
    """What the loads of staged report dates write to the mart: each table's rows, stored
    by `batch`, the calendar ids of each date and the rows staged per file."""

    rows: dict[str, DataFrame]
    date_ids: dict[str, list[int]]
    files: list[Row]

    def share(self, table: str, day: dt.date) -> DataFrame:
        return self.rows[table].where(F.col(BATCH) == day.isoformat()).drop(BATCH)

    def facts(self, day: dt.date) -> dict[int, dict[str, DataFrame]]:
        """As `checked_facts`."""
        ids = self.date_ids.get(day.isoformat(), [])
        return {key: {t: self.share(t, day).where(F.col("date_id") == key) for t in FACTS} for key in ids}


def prepare_loads(landing: Landing, wh: Warehouse, report_dates: list[dt.date]) -> PreparedLoads:
    """Work out together what the loads of staged report dates, run in order, add.

    The staged rows are read once for all dates, not once a date.  A date's facts take
    the snapshot and the batches up to that date into account, as its own load does.
    """
    batches = [day.isoformat() for day in report_dates]
    folder = scratch_folder(wh.spark, "loads")

    def stored(table: str, rows: DataFrame) -> DataFrame:
        rows.hint("rebalance", BATCH).write.partitionBy(BATCH).parquet(f"{folder}/{table}")
        return wh.spark.read.schema(rows.schema).parquet(f"{folder}/{table}")

    members = members_by_date(wh, report_dates)
    days = stored(f"{MART}.d_calendar", members.pop(f"{MART}.d_calendar"))
    calendar = wh.read(f"{MART}.d_calendar").unionByName(days.drop(BATCH))
    dated = calendar.select(F.col("date_id").cast("bigint"), F.to_date("fact_date").cast("string").alias(BATCH)).where(F.col(BATCH).isin(batches))
    date_ids: dict[str, list[int]] = {}
    for key, batch in dated.collect():
        date_ids.setdefault(batch, []).append(key)
    staged = wh.staged(days=report_dates, keep_batch=True)

    def known(rows: DataFrame) -> DataFrame:
        day = F.to_date("date_time").cast("string")
        return rows.where(day.isin(batches) & ((F.col(BATCH) == SNAPSHOT_BATCH) | (F.col(BATCH) <= day)))

    def checked_fact(table: str, fact: DataFrame, key: list[str]) -> Callable[[], DataFrame]:
        def run() -> DataFrame:
            rows = stored(table, fact.join(F.broadcast(dated), "date_id", "left"))
            require_sound_facts(rows, key, sum(date_ids.values(), []))
            return rows

        return run

    steps = concurrently(
        {
            "files": lambda: sorted(staged_per_file(landing, wh, report_dates).collect()),
            f"{MART}.f_activity": checked_fact(f"{MART}.f_activity", activity_fact(known(staged.activity), calendar), CLICKS_KEY),
            f"{MART}.f_daily_sales": checked_fact(f"{MART}.f_daily_sales", sales_fact(known(staged.orders), calendar), SALES_KEY),
            **{t: partial(stored, t, rows) for t, rows in members.items()},
        }
    )
    files = steps.pop("files")
    return PreparedLoads({f"{MART}.d_calendar": days, **steps}, date_ids, files)


def yesterday() -> dt.date:
    return dt.date.today() - dt.timedelta(days=1)


def load_day(
    landing: Landing,
    wh: Warehouse,
    report_date: dt.date | str | None = None,
    quarantine: bool = False,
    checked: bool = False,
    staged: bool = False,
    prepared: PreparedLoads | None = None,
) -> DataFrame:
    """The daily increment for one report date (yesterday by default); returns
    rows added per table.

    With `quarantine`, order rows the stage schema would reject are set aside
    in `stage.order_rejects` instead of failing the load.  `checked` skips the
    delivery check when the caller has already made it, and `staged` the staging
    when the date's files are in the stage tables (`stage_dates`).  `prepared` holds
    what the load adds if that was worked out before (`prepare_loads`).
    """
    day = as_date(report_date) if report_date is not None else yesterday()
    if not checked:
        require_delivery(landing, INCREMENT, day)
    added = {f"{STAGE}.{feed}": 0 for feed in FEEDS} if staged else stage_batch(landing, wh, day, quarantine)
    if prepared:
        files, facts = [r for r in prepared.files if r.report_date == day], prepared.facts(day)
        steps = concurrently({t: partial(wh.append, t, prepared.share(t, day)) for t in DIMENSIONS})
    else:
        batch = wh.staged([day.isoformat()])
        added[f"{MART}.d_calendar"] = extend_calendar(wh, batch)
        # The facts need the calendar only, so they are computed beside the other
        # dimensions, and written after them.
        steps = concurrently(
            {
                "files": lambda: sorted(staged_per_file(landing, wh, [day]).collect()),
                "facts": lambda: checked_facts(wh, day, loaded_by=day),
                **member_steps(wh, batch),
            }
        )
        files, facts = steps.pop("files"), steps.pop("facts")
    for r in files:
        log.info("staged %s rows of %s", r.rows_staged, r.file_name)
        if staged:
            added[f"{STAGE}.{r.feed}"] += r.rows_staged
    added.update(steps)
    added.update(replace_facts(wh, facts))
    audit = {
        "report_date": day,
        "files": [{"file_name": r.file_name, "rows_staged": r.rows_staged} for r in files],
        "calendar_added": added[f"{MART}.d_calendar"],
        "customers_added": added[f"{MART}.d_customer"],
        "items_added": added[f"{MART}.d_item"],
        "activity_rows": added[f"{MART}.f_activity"],
        "sales_rows": added[f"{MART}.f_daily_sales"],
    }
    wh.record_load(audit)
    return counts_frame(wh.spark, added, "rows_added")


def report_dates(start: dt.date | str, end: dt.date | str) -> list[dt.date]:
    lo, hi = as_date(start), as_date(end)
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def dated_between(landing: Landing, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Manifest rows of the increment files with a report date in the range."""
    return landing.files(None, INCREMENT).where(F.col("report_date").between(day_literal(as_date(start)), day_literal(as_date(end))))


def delivery_problems(landing: Landing, start: dt.date | str, end: dt.date | str) -> dict[dt.date, Exception]:
    """For each report date in the range that cannot be loaded, the error its
    load would raise: a missing feed or an undeclared header column.  One
    query over the manifest; the result has at most one row per date."""
    pairs = dated_between(landing, start, end).select("report_date", "feed", F.explode_outer("header").alias("c")).distinct().collect()
    problems: dict[dt.date, Exception] = {}
    for day in report_dates(start, end):
        rows = [r for r in pairs if r.report_date == day]
        missing = [f for f in FEEDS if f not in {r.feed for r in rows}]
        if missing:
            problems[day] = IncompleteDelivery(f"no increment {day} file for {', '.join(missing)}")
            continue
        try:
            for feed in FEEDS:
                require_declared(feed, {r.c for r in rows if r.feed == feed and r.c is not None})
        except ValueError as undeclared:
            problems[day] = undeclared
    return problems


def backfill(landing: Landing, wh: Warehouse, start: dt.date | str, end: dt.date | str) -> None:
    """Bootstrap, then load every report date from `start` to `end` in order.

    Stops at the first date that cannot be loaded (`IncompleteDelivery` for a
    missing feed file); the warehouse then holds every earlier date, and
    rerunning the range rebuilds the same state.  All dates are checked in
    one query up front.  The files of those that can be loaded are staged in one pass
    with the snapshot, and what each load adds is worked out in another; a load takes
    only the batches up to its own date into account.  Where that fails for the rows of
    some date, each load does these steps for itself, so that the dates before it are
    loaded.
    """
    problems = delivery_problems(landing, start, end)
    require_delivery(landing, SNAPSHOT)
    days = list(takewhile(lambda day: day not in problems, report_dates(start, end)))
    ahead, prepared = True, None
    try:
        stage_with_dates(landing, wh, days)
    except Exception as failure:
        log.warning("staging %s to %s date by date, as together it failed: %s", start, end, failure)
        stage_snapshot(landing, wh)
        landing, ahead = landing.by_file(dated_between(landing, start, end)), False
    with written_in_pieces(wh.spark):
        build_mart(wh)
    if ahead and days:
        try:
            with written_in_pieces(wh.spark):
                prepared = prepare_loads(landing, wh, days)
        except Exception as failure:
            log.warning("working out %s to %s date by date, as together it failed: %s", start, end, failure)
    for i, day in enumerate(days):
        try:
            load_day(landing, wh, day, checked=True, staged=ahead, prepared=prepared)
        except Exception:
            if ahead:
                unstage_dates(wh, days[i + 1 :])
            raise
    if problems:
        raise problems[min(problems)]


def daily_sales_by_date(wh: Warehouse) -> DataFrame:
    """The sales fact with each row's calendar date in place of its key."""
    calendar = wh.read(f"{MART}.d_calendar").select("date_id", F.to_date("fact_date").alias("fact_date"))
    sales = wh.read(f"{MART}.f_daily_sales")
    return sales.join(F.broadcast(calendar), sales["date_id"] == calendar["date_id"], "left").select(
        "fact_date", "item_id", "customer_id", "price", "quantity", "payment_amount", "status"
    )


def named_sales(wh: Warehouse) -> DataFrame:
    """The sales fact by date with each item's name, the greatest one where the
    dimension holds several, so that every fact row appears once."""
    names = wh.read(f"{MART}.d_item").groupBy("item_id").agg(F.max("item_name").alias("item_name"))
    sales = daily_sales_by_date(wh)
    return sales.join(names, "item_id", "left").select(*sales.columns, "item_name")


def staged_per_file(landing: Landing, wh: Warehouse, report_dates: list[dt.date]) -> DataFrame:
    """Rows staged per increment file of some report dates (0 for header-only files)."""
    parts = []
    batch = wh.staged([day.isoformat() for day in report_dates])
    for feed in FEEDS:
        per_file = batch.of(feed).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_staged"))
        files = landing.increment_files(feed).where(F.col("report_date").isin(report_dates)).select("file_name", "feed", "report_date")
        parts.append(files.join(per_file, "file_name", "left"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("file_name", "feed", F.coalesce("rows_staged", F.lit(0)).cast("bigint").alias("rows_staged"), "report_date")


def stage_increment(landing: Landing, wh: Warehouse, report_date: dt.date | str) -> DataFrame:
    """Stage one report date's increment files; rows staged per file.

    Feeds without a file that day stage nothing; a header with an undeclared
    column fails before anything is written.
    """
    day = as_date(report_date)
    require_declared_headers(landing.files(None, INCREMENT, day))
    stage_batch(landing, wh, day)
    return staged_per_file(landing, wh, [day]).drop("report_date")


def stage_increments(landing: Landing, wh: Warehouse, report_dates: list[dt.date]) -> None:
    """Stage the increment files of several report dates together, by the same rules."""
    require_declared_headers(landing.files(None, INCREMENT).where(F.col("report_date").isin(report_dates)))
    stage_dates(landing, wh, report_dates)


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """A fresh warehouse in the shared checkpoint folder."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def run_bootstrap(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bootstrap a fresh warehouse; rows per table."""
    return bootstrap(Landing.open(spark, landing_dir), scratch_warehouse(spark))


def run_load_day(spark: SparkSession, landing_dir: str, report_date: dt.date | str) -> DataFrame:
    """Bootstrap a fresh warehouse, then load one report date; rows added per table."""
    landing, wh = Landing.open(spark, landing_dir), scratch_warehouse(spark)
    bootstrap(landing, wh)
    return load_day(landing, wh, report_date)


def backfilled_warehouse(landing: Landing, start: dt.date | str, end: dt.date | str) -> Warehouse:
    """A fresh warehouse backfilled over a range, or up to the first date with an
    incomplete delivery, which is logged as an error."""
    wh = scratch_warehouse(landing.manifest.sparkSession)
    try:
        backfill(landing, wh, start, end)
    except IncompleteDelivery as stopped:
        log.error("backfill stopped: %s", stopped)
    return wh


def run_backfill_days(spark: SparkSession, landing_dir: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Backfill a fresh warehouse over a range; the resulting sales fact by date."""
    return daily_sales_by_date(backfilled_warehouse(Landing.open(spark, landing_dir), start, end))


def run_key_violations(spark: SparkSession, landing_dir: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Key violations of the mart a backfill over the range leaves."""
    wh = backfilled_warehouse(Landing.open(spark, landing_dir), start, end)
    return key_violations(wh.read(f"{MART}.d_calendar"), wh.read(f"{MART}.f_daily_sales"), wh.read(f"{MART}.f_activity"))


def run_publish_day(
    spark: SparkSession, landing_dir: str, day: dt.date | str, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Stage a range of report dates after bootstrap, then republish one day.

    Returns that day's sales fact rows after republishing.
    """
    landing, wh = Landing.open(spark, landing_dir), scratch_warehouse(spark)
    days = report_dates(start, end)
    stage_with_dates(landing, wh, days)
    build_mart(wh)
    extend_by_dates(wh, days)
    publish_facts(wh, day)
    calendar = wh.read(f"{MART}.d_calendar").where(F.to_date("fact_date") == day_literal(as_date(day)))
    sales = wh.read(f"{MART}.f_daily_sales")
    return sales.join(calendar.select("date_id"), "date_id", "left_semi")


def run_staging_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stage the order rows of every landed file in a fresh warehouse, with the rows
    that the stage schema or the price rule rejects set aside; the quarantine table."""
    landing, wh = Landing.open(spark, landing_dir), scratch_warehouse(spark)
    wh.create()
    accepted = quarantined(wh, ORDERS, ALL_FILES_BATCH, clean_feed(landing, ORDERS), quarantine=True)
    wh.replace_partition(f"{STAGE}.{ORDERS}", ALL_FILES_BATCH, accepted)
    return wh.read(REJECTS).drop(BATCH)


def run_stage_increment(spark: SparkSession, landing_dir: str, report_date: dt.date | str) -> DataFrame:
    """Stage one report date's increment files into a fresh warehouse."""
    landing, wh = Landing.open(spark, landing_dir), scratch_warehouse(spark)
    wh.create()
    return stage_increment(landing, wh, report_date)


# Reference SQL (DuckDB) for testing the jobs.
def _count(table: str, sql: str) -> str:
    return f"SELECT '{table}' AS table_name, count(*) AS n FROM ({sql}) q"


BOOTSTRAP_SQL = " UNION ALL ".join(
    [
        _count("stage.user_order_log", f"SELECT * FROM ({CLEANED_ORDER_ROWS_SQL}) o WHERE kind = 'snapshot'"),
        _count("stage.user_activity_log", f"SELECT * FROM ({CLEANED_ACTIVITY_ROWS_SQL}) a WHERE kind = 'snapshot'"),
        _count("stage.customer_research", f"SELECT * FROM ({CLEANED_RESEARCH_ROWS_SQL}) r WHERE kind = 'snapshot'"),
        _count("mart.d_calendar", BUILD_CALENDAR_SQL),
        _count("mart.d_customer", BUILD_CUSTOMERS_SQL),
        _count("mart.d_item", BUILD_ITEMS_SQL),
        _count("mart.f_activity", BUILD_ACTIVITY_SQL),
        _count("mart.f_daily_sales", BUILD_DAILY_SALES_SQL),
    ]
).replace("count(*) AS n", "count(*) AS row_count")

LOAD_DAY_SQL = " UNION ALL ".join(
    [
        _count("stage.user_order_log", f"SELECT * FROM ({CLEANED_ORDER_ROWS_SQL}) o WHERE report_date = DATE '{{report_date}}'"),
        _count("stage.user_activity_log", f"SELECT * FROM ({CLEANED_ACTIVITY_ROWS_SQL}) a WHERE report_date = DATE '{{report_date}}'"),
        _count("stage.customer_research", f"SELECT * FROM ({CLEANED_RESEARCH_ROWS_SQL}) r WHERE report_date = DATE '{{report_date}}'"),
        _count("mart.d_calendar", NEW_CALENDAR_DAYS_SQL),
        _count("mart.d_customer", NEW_CUSTOMERS_SQL),
        _count("mart.d_item", NEW_ITEMS_SQL),
        _count("mart.f_activity", ACTIVITY_FOR_DAY_SQL),
        _count("mart.f_daily_sales", SALES_FOR_DAY_SQL),
    ]
).replace("count(*) AS n", "count(*) AS rows_added")

STAGE_INCREMENT_SQL = f"""
WITH c AS (
  SELECT file_name FROM ({CLEANED_ORDER_ROWS_SQL}) o
  UNION ALL SELECT file_name FROM ({CLEANED_ACTIVITY_ROWS_SQL}) a
  UNION ALL SELECT file_name FROM ({CLEANED_RESEARCH_ROWS_SQL}) r)
SELECT f.file_name, f.feed, count(c.file_name) AS rows_staged
FROM feed_files f LEFT JOIN c USING (file_name)
WHERE f.kind = 'increment' AND f.report_date = DATE '{{report_date}}'
GROUP BY 1, 2
"""

# After a backfill, a day of the range holds the sales of the rows dated that
# day among the snapshot and the batches loaded up to it; other days keep
# their bootstrap facts.
BACKFILL_DAYS_SQL = f"""
WITH o AS ({CLEANED_ORDER_ROWS_SQL}),
daily AS (
  SELECT CAST(date_time AS DATE) AS fact_date, CAST(item_id AS BIGINT) AS item_id, customer_id,
         CAST({PRICE_SQL} AS DECIMAL(14,2)) AS price, CAST(sum(quantity) AS BIGINT) AS quantity,
         CAST(CASE WHEN status = 'refunded' THEN -sum(payment_amount) ELSE sum(payment_amount) END AS DECIMAL(14,2)) AS payment_amount,
         status
  FROM o
  WHERE CAST(date_time AS DATE) BETWEEN DATE '{{start}}' AND DATE '{{end}}'
    AND (kind = 'snapshot' OR (report_date BETWEEN DATE '{{start}}' AND DATE '{{end}}' AND report_date <= CAST(date_time AS DATE)))
  GROUP BY CAST(date_time AS DATE), item_id, customer_id, status),
boot AS (
  SELECT CAST(date_time AS DATE) AS fact_date, CAST(item_id AS BIGINT) AS item_id, customer_id,
         CAST({PRICE_SQL} AS DECIMAL(14,2)) AS price, CAST(sum(quantity) AS BIGINT) AS quantity,
         CAST(sum(payment_amount) AS DECIMAL(14,2)) AS payment_amount, 'shipped' AS status
  FROM o WHERE kind = 'snapshot'
  GROUP BY CAST(date_time AS DATE), item_id, customer_id)
SELECT * FROM daily
UNION ALL SELECT * FROM boot
WHERE fact_date IS NULL OR fact_date NOT BETWEEN DATE '{{start}}' AND DATE '{{end}}'
"""

# The republished day: sales over every staged row dated that day, keyed by
# the calendar id its first load gave it.
PUBLISH_DAY_SQL = f"""
WITH o AS ({CLEANED_ORDER_ROWS_SQL}),
staged_stamps AS (
  SELECT date_time AS ts, kind, report_date FROM o
  UNION ALL SELECT date_time, kind, report_date FROM ({CLEANED_ACTIVITY_ROWS_SQL}) a
  UNION ALL SELECT date_id, kind, report_date FROM ({CLEANED_RESEARCH_ROWS_SQL}) r),
boot AS ({BUILD_CALENDAR_SQL}),
firsts AS (
  SELECT CAST(ts AS DATE) AS d, min(report_date) AS first_load FROM staged_stamps
  WHERE ts IS NOT NULL AND kind = 'increment' AND report_date BETWEEN DATE '{{start}}' AND DATE '{{end}}'
    AND CAST(ts AS DATE) NOT IN (SELECT CAST(fact_date AS DATE) FROM boot)
  GROUP BY 1),
cal AS (
  SELECT date_id, CAST(fact_date AS DATE) AS d FROM boot
  UNION ALL SELECT (SELECT max(date_id) FROM boot) + row_number() OVER (ORDER BY first_load, d), d FROM firsts)
SELECT CAST((SELECT date_id FROM cal WHERE d = DATE '{{day}}') AS BIGINT) AS date_id,
       CAST(item_id AS BIGINT) AS item_id, customer_id, CAST({PRICE_SQL} AS DECIMAL(14,2)) AS price,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(CASE WHEN status = 'refunded' THEN -sum(payment_amount) ELSE sum(payment_amount) END AS DECIMAL(14,2)) AS payment_amount,
       status
FROM o
WHERE CAST(date_time AS DATE) = DATE '{{day}}'
  AND (kind = 'snapshot' OR report_date BETWEEN DATE '{{start}}' AND DATE '{{end}}')
GROUP BY item_id, customer_id, status
"""


def run_jdbc_table_io(spark: SparkSession, landing_dir: str, url: str, properties: dict | None = None) -> DataFrame:
    """Write the snapshot's item dimension to a database over JDBC (replacing
    the table) and read it back in parallel partitions on `item_id`."""
    from salesmart.plans.dimensions import run_build_items
    from salesmart.sources.jdbc import round_trip

    return round_trip(run_build_items(spark, landing_dir), url, "D_ITEM", "item_id", properties)

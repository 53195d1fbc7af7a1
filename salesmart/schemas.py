"""Declared schemas of the landed feeds, the stage layer and the mart layer.

The stage layer holds cleaned feed rows, one table per feed.  The mart layer
is a star schema: three dimensions and two facts.  Every column is nullable
except the calendar key; `varchar(n)` columns are strings whose length is
checked when rows are written (see `conform`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDERS = "user_order_log"
ACTIVITY = "user_activity_log"
RESEARCH = "customer_research"
FEEDS = (ORDERS, ACTIVITY, RESEARCH)

# The timestamp column that dates a row of each feed.
TIME_COLUMN = {ORDERS: "date_time", ACTIVITY: "date_time", RESEARCH: "date_id"}

# Row-id columns a landed file may carry; they never reach staging.
ROW_ID_COLUMNS = ("id", "uniq_id")

# Status given to order rows of files whose header has no status column.
DEFAULT_STATUS = "shipped"


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def spark_type(name: str) -> T.DataType:
    """Spark type of a declared type name such as `int` or `decimal(14,2)`."""
    if name.startswith("decimal("):
        precision, scale = name[len("decimal(") : -1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def struct_type(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in fields])


STAGE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    ORDERS: [
        ("date_time", "timestamp_ntz"),
        ("city_id", "int"),
        ("city_name", "string"),
        ("customer_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("item_id", "int"),
        ("item_name", "string"),
        ("quantity", "int"),
        ("payment_amount", "decimal(14,2)"),
        ("status", "string"),
    ],
    ACTIVITY: [
        ("date_time", "timestamp_ntz"),
        ("action_id", "int"),
        ("customer_id", "bigint"),
        ("quantity", "bigint"),
    ],
    RESEARCH: [
        ("date_id", "timestamp_ntz"),
        ("category_id", "bigint"),
        ("geo_id", "int"),
        ("sales_qty", "int"),
        ("sales_amt", "bigint"),
    ],
}

# Columns of a landed file, as a raw feed row: file, row ids, staged columns.
RAW_COLUMNS: dict[str, list[tuple[str, str]]] = {
    ORDERS: [("file_name", "string"), ("id", "string"), ("uniq_id", "string")] + STAGE_COLUMNS[ORDERS],
    ACTIVITY: [("file_name", "string"), ("id", "string"), ("uniq_id", "string")] + STAGE_COLUMNS[ACTIVITY],
    RESEARCH: [("file_name", "string")] + STAGE_COLUMNS[RESEARCH],
}

MART_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "d_calendar": [
        ("date_id", "int"),
        ("fact_date", "timestamp_ntz"),
        ("day_num", "int"),
        ("month_num", "int"),
        ("month_name", "string"),
        ("year_num", "int"),
    ],
    "d_customer": [
        ("customer_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("city_id", "bigint"),
    ],
    "d_item": [("item_id", "bigint"), ("item_name", "string")],
    "f_daily_sales": [
        ("date_id", "bigint"),
        ("item_id", "bigint"),
        ("customer_id", "bigint"),
        ("price", "decimal(14,2)"),
        ("quantity", "bigint"),
        ("payment_amount", "decimal(14,2)"),
        ("status", "string"),
    ],
    "f_activity": [("action_id", "bigint"), ("date_id", "bigint"), ("click_number", "bigint")],
}

# Declared varchar lengths, checked on write.
VARCHAR_LENGTHS: dict[str, dict[str, int]] = {
    ORDERS: {"city_name": 100, "first_name": 100, "last_name": 100, "item_name": 150, "status": 50},
    "d_calendar": {"month_name": 100},
    "d_customer": {"first_name": 100, "last_name": 100},
    "d_item": {"item_name": 150},
    "f_daily_sales": {"status": 50},
}


def stage_schema(feed: str) -> T.StructType:
    """Schema of a cleaned feed row: the source file name plus the staged columns."""
    return struct_type([("file_name", "string")] + STAGE_COLUMNS[feed])


def raw_schema(feed: str) -> T.StructType:
    return struct_type(RAW_COLUMNS[feed])


def mart_schema(table: str) -> T.StructType:
    return struct_type(MART_COLUMNS[table])


def column_names(fields: list[tuple[str, str]]) -> list[str]:
    return [n for n, _ in fields]


def _checked_length(col: Column, name: str, table: str, limit: int) -> Column:
    return F.when(
        F.length(col) > limit,
        F.raise_error(F.lit(f"value too long for {table}.{name} varchar({limit})")),
    ).otherwise(col)


def conform(df: DataFrame, table: str, fields: list[tuple[str, str]], extra: tuple[str, ...] = ()) -> DataFrame:
    """Coerce `df` to a table's declared columns, as an insert into that table would.

    Columns are matched by name, not position.  A declared column that `df`
    lacks becomes NULL; a column of `df` that is neither declared nor listed
    in `extra` fails.  Values are cast to the declared types (under ANSI mode
    an overflow fails, decimals round half away from zero) and strings longer
    than their declared varchar length fail.
    """
    declared = column_names(fields)
    unknown = [c for c in df.columns if c not in declared and c not in extra]
    if unknown:
        raise ValueError(f"{table}: columns not in the declared schema: {unknown}")
    lengths = VARCHAR_LENGTHS.get(table, {})
    cols = []
    for name, dtype in fields:
        col = F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)
        if name in lengths:
            col = _checked_length(col, name, table, lengths[name])
        cols.append(col.alias(name))
    return df.select(*cols, *[F.col(c) for c in extra if c in df.columns])

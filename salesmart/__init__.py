"""salesmart: a retail sales data mart built on Spark DataFrames.

Landed CSV feeds (orders, user activity, market research) are cleaned and
staged, then turned into a star schema of calendar, customer and item
dimensions with daily sales and activity facts, either from a full snapshot
(bootstrap) or one report date at a time (daily load).  Reports over the
cleaned feeds answer revenue, customer, activity and data-quality questions.

Modules:
    schemas     declared column types of the stage and mart tables
    sources     landed tables, header-aware CSV reader, JDBC table I/O
    functions   column expressions: days, month names, refunds, unit prices
    operators   cleaning rules, key lookups, surrogate keys, grouping helpers
    plans       dimension and fact builders, reports
    warehouse   Parquet stage and mart tables with idempotent partition writes
    jobs        bootstrap, daily load, backfill and day republishing
    streaming   landed increment files processed as a stream
"""

__version__ = "0.1.0"

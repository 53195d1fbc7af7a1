"""Files delivered again under another name."""

from salesmart.plans.deliveries import REPEATED_DELIVERIES_SQL, repeated_deliveries, run_repeated_deliveries
from tests.compare import assert_same_rows, data_dir
from tests.landing_builder import INCREMENT_ORDERS, SNAPSHOT_RESEARCH, golden


def test_a_shuffled_renumbered_copy_is_told_from_a_changed_one(spark):
    builder = golden(spark)
    first = next(f[0] for f in builder.files if f[1] == "user_order_log" and f[2] == "increment")
    header, *lines = INCREMENT_ORDERS.strip().splitlines()
    again = [f"{k}9,{line.split(',', 1)[1]}" for k, line in enumerate(reversed(lines))]
    add = lambda name, rows: builder.add("user_order_log", "increment", "\n".join([header, *rows]), "2023-02-21", name)
    add("copy.csv", again)
    add("changed.csv", [again[0].replace("Mug", "Cup"), *again[1:]])
    add("doubled.csv", again[:1] * 3)
    add("empty.csv", [])
    builder.add("customer_research", "increment", SNAPSHOT_RESEARCH, "2023-02-21", "research.csv")
    found = {r.file_name: tuple(r)[1:] for r in repeated_deliveries(builder.build()).collect()}
    assert found["copy.csv"] == (5, 5, first, 5, True)
    assert found["changed.csv"] == (5, 4, first, 4, False)
    assert found["doubled.csv"] == (3, 3, first, 1, False)
    assert found["empty.csv"] == (0, 0, None, 0, False)
    assert found["research.csv"][:2] == (1, 1) and found["research.csv"][-1]
    assert found[first] == (5, 0, None, 0, False)


def test_reports_match_reference_sql(spark):
    assert_same_rows(run_repeated_deliveries(spark, data_dir("odd")), data_dir("odd"), REPEATED_DELIVERIES_SQL)

"""Randomised checks of the cleaning and session rules against brute force."""

import datetime as dt
from collections import Counter
from unittest import mock

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.operators import clean

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"])), st.booleans()),
    max_size=40,
)


@SETTINGS
@given(rows=rows_strategy, partitions=st.integers(min_value=1, max_value=5), words=st.sampled_from([1, clean.BITMAP_WORDS]))
def test_repeated_keys_match_brute_force(spark, rows, partitions, words):
    data = [(i, f, k, applies) for i, (f, k, applies) in enumerate(rows)]
    # A file either has the key column or not: take the first row's flag.
    has_key = {}
    for _, f, _, applies in data:
        has_key.setdefault(f, applies)
    data = [(i, f, k if has_key[f] else None, has_key[f]) for i, f, k, _ in data]
    df = spark.createDataFrame(data, "id int, file_name string, uniq_id string, has_key boolean").repartition(partitions)
    with mock.patch.object(clean, "BITMAP_WORDS", words):  # with one word, other keys share the bits
        got = sorted(r.id for r in clean.drop_repeated_keys(df, applies=F.col("has_key")).collect())
    counts = Counter((f, k) for _, f, k, applies in data if applies)
    want = sorted(i for i, f, k, applies in data if not applies or counts[(f, k)] == 1)
    assert got == want


stamps_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2]), st.integers(min_value=0, max_value=6 * 60), st.sampled_from([0, 30])),
    min_size=1,
    max_size=40,
)


def brute_sessions(events, gap=dt.timedelta(minutes=30)):
    out = []
    for customer in sorted({c for c, _, _ in events}):
        times = sorted((t, q) for c, t, q in events if c == customer)
        current = None
        for t, q in times:
            if current is None or t - current[1] > gap:
                if current:
                    out.append((customer, *current))
                current = [t, t, 0, 0]
            current[1] = t
            current[2] += 1
            current[3] += q
        out.append((customer, *current))
    return sorted(tuple(x) for x in out)

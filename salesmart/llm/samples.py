"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANCES = 1 << 30


def bounded_sample(df: DataFrame, label_col: str, per_label: int, *keys: str) -> DataFrame:
    """About `per_label` rows of each label, and never over twice that in all,
    chosen by a hash of `keys`; a label with fewer rows gives all of them.  It
    needs a count by label and a filter, but no shuffle of the rows."""
    counts = {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}
    if not counts:
        return df
    share = reduce(lambda made, label: made.when(F.col(label_col) == label, int(min(1.0, per_label / counts[label]) * CHANCES)), counts, F.when(F.lit(False), 0))
    return df.where(F.pmod(F.xxhash64(*keys), F.lit(CHANCES)) < share).limit(2 * per_label * len(counts))

"""Whitening of embedding vectors: uncorrelated components of unit variance.

Entries are put on an integer grid, so that repeated vectors are recognised and
sums are exact.  The model is fitted to each distinct vector once.  Every task
reduces its centred vectors, block by block, to a triangular matrix by QR; those
are merged a few at a time until one is left, whose size depends on the number of
dimensions alone.  The driver finds its leading singular values and directions
(`bidiagonal`), and tasks project all rows on them.

Rows whose vector is null or holds a null or non-finite entry are left out, as are
vectors of another length than most.  Components without variance are left out
too, so equal vectors, or a single one, have none.  Repeated rows each count as
output rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.bidiagonal import leading_directions

COMPONENTS = 16
GRID = 64  # steps to a unit
ORIGIN = 1_000_000
LARGEST = 2.0**45  # entries beyond it stand on the edge of the grid
FAN_IN = 16  # triangular matrices merged by one task
LONG = 2.0**62


def on_grid(vector: Column) -> Column:
    """The vector as integers."""
    step = lambda c: F.floor(F.least(F.greatest(c.cast("double"), F.lit(-LARGEST)), F.lit(LARGEST)) * GRID) + ORIGIN
    return F.transform(vector, step)


def sound(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & (F.size(vector) > 0), F.lit(False))


def matrix_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Whitening:
    n: int  # distinct vectors fitted to
    sums: np.ndarray  # of each dimension over them, exact
    directions: np.ndarray  # a column for each component, divided by its deviation
    explained: np.ndarray  # share of the whole variance
    identity_error: float = 0.0

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exact; beyond 64 bits as Python integers."""
        fits = np.abs(x).max(initial=0) * float(self.n) < LONG
        return (x if fits else x.astype(object)) * self.n - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.offsets(x).astype(float) / self.n

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Squared length of the offsets; null where 64 bits can't hold it."""
        offsets = self.offsets(x)
        fits = (offsets.astype(float) ** 2).sum(axis=1) < LONG
        exact = np.where(fits[:, None], offsets, 0).astype(np.int64)
        return pa.array((exact**2).sum(axis=1), mask=~fits)


def sum_by_place(x: DataFrame, values, kind: str) -> np.ndarray:
    """Sums over all vectors of what `values` makes of a block of them, by place."""

    def run(batches):
        for batch in batches:
            if len(batch):
                made = values(matrix_of(batch.column("x")))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(made)), pa.int32()), pa.array(made)], ["place", "value"])

    sums = x.mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.toArrow().sort_by("place").column("value").to_numpy()


def triangle(x: DataFrame, model: Whitening) -> np.ndarray:
    """R of the QR factorisation of all centred vectors."""
    size = len(model.sums)

    def stacked(blocks):
        r = np.zeros((0, size))
        for block in blocks:
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
        return r

    def reduce_part(batches):
        r = stacked(model.centred(matrix_of(b.column("x"))) for b in batches if len(b))
        yield pa.RecordBatch.from_pydict({"r": pa.array([r.ravel()], pa.list_(pa.float64()))})

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        r = stacked(part.values.to_numpy().reshape(-1, size) for part in table.column("r"))
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "r": pa.array([r.ravel()], pa.list_(pa.float64()))})

    parts, left = x.mapInArrow(reduce_part, "r array<double>").select(F.spark_partition_id().alias("part"), "r"), x.rdd.getNumPartitions()
    while left > 1:
        left = -(-left // FAN_IN)
        parts = parts.select(F.pmod("part", F.lit(left)).alias("part"), "r").groupBy("part").applyInArrow(merge, "part int, r array<double>")
    return np.array(parts.first()["r"]).reshape(-1, size)


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit to the distinct sound vectors; None if there are none."""
    x = vectors.where(sound(F.col(vector_col))).select(on_grid(F.col(vector_col)).alias("x")).distinct().checkpoint()
    lengths = x.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return None
    x = x.where(F.size("x") == lengths["size"])
    sums = sum_by_place(x, lambda block: block.sum(axis=0), "long")
    model = Whitening(lengths["count"], sums, np.empty((len(sums), 0)), np.empty(0))
    r = triangle(x, model)
    square = np.vstack([r, np.zeros((max(0, len(sums) - len(r)), len(sums)))])
    values, directions = leading_directions(square, components)
    model = Whitening(model.n, sums, directions / np.sqrt(values / model.n), values / max((r**2).sum(), np.finfo(float).tiny))
    if len(values):
        products = lambda block: (lambda w: (w.T @ w).ravel())(model.centred(block) @ model.directions)
        covariance = sum_by_place(x, products, "double").reshape(len(values), -1) / model.n
        model.identity_error = float(np.abs(covariance - np.eye(len(values))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per sound vector: vec_id, deviation (squared distance from the mean
    on the grid, times the square of the number of vectors fitted to) and whitened,
    the list of its components."""
    kind = dict(vectors.select(F.col(id_col).alias("vec_id")).dtypes)["vec_id"]
    schema = f"vec_id {kind}, deviation long, whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches):
        for batch in batches:
            if len(batch):
                x = matrix_of(batch.column("x"))
                whitened = model.centred(x) @ model.directions
                ends = pa.array(np.arange(len(x) + 1) * whitened.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), model.deviations(x), pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))], ["vec_id", "deviation", "whitened"])

    rows = vectors.where(sound(F.col(vector_col)) & (F.size(vector_col) == len(model.sums)))
    return rows.select(F.col(id_col).alias("vec_id"), on_grid(F.col(vector_col)).alias("x")).mapInArrow(run, schema)


def run_whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading components of every embedding, one row each, with the variance
    that each explains and the largest error of their covariance."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    model = fit_whitening(vectors)
    shares = F.array(*[F.lit(float(s)) for s in model.explained]) if model is not None else F.array().cast("array<double>")
    found = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(shares, F.col("place") + 1).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )

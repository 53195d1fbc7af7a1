"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of one bit over the hashes
of all word shingles of a text.  Documents whose fingerprints differ in few bits
are linked, and linked documents form groups.

All links are found with vantage-point trees.  A tree fitted to a bounded sample
of fingerprints cuts the space into shards: each node holds a vantage
fingerprint and a radius, near ones go left and far ones right.  By the triangle
inequality two linked fingerprints can only be parted if the near one lies
within the link distance of the radius, so those are sent to both sides and no
link is lost.  Inside a shard the same cuts go on until blocks are small enough
to compare directly.  Equal fingerprints are merged first, and a block passes on
one link per member instead of all pairs, so large groups of copies stay cheap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.batches import id_and_text, map_texts, split_words
from salesmart.llm.components import connected_components

SEED = 42
SAMPLE = 20_000  # fingerprints that the sharding tree is fitted to
SHARD_SIZE = 200_000  # fingerprints a shard should hold at most
BLOCK = 512  # fingerprints that are compared directly


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of each text as a signed 64-bit integer.  A text with
    fewer words than a shingle counts as one shingle; one without words has
    fingerprint 0."""
    words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    sizes = (pc.binary_length(words.vocabulary).to_numpy(zero_copy_only=False)[words.id] + 1).astype(np.int64)
    joined = b" ".join(words.vocabulary.cast(pa.binary()).take(pa.array(words.id)).to_pylist())
    starts = np.cumsum(sizes) - sizes
    ends = starts + sizes - 1
    rows = np.flatnonzero(words.counts)
    first = (np.cumsum(words.counts) - words.counts)[rows]
    length = np.minimum(words.counts[rows], shingle)
    n = words.counts[rows] - length + 1
    offset = np.cumsum(n) - n
    begin = np.arange(n.sum()) + np.repeat(first - offset, n)
    stop = begin + np.repeat(length, n) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[begin].tolist(), ends[stop].tolist())])
    out = np.zeros(len(words.counts), np.int64)
    if len(rows):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        votes = np.add.reduceat(bits, offset, axis=0, dtype=np.int32)
        out[rows] = np.packbits(2 * votes > n[:, None], axis=1).view(">i8")[:, 0]
    return out


def distance(points: np.ndarray, vantage: int) -> np.ndarray:
    return np.bitwise_count(points ^ np.uint64(vantage)).astype(np.int64)


def cut(points: np.ndarray, reach: int, rng: np.random.Generator) -> tuple[int, int, float] | None:
    """A vantage fingerprint and radius that leave the larger side, copies at
    the boundary included, smallest; none if no cut makes both sides smaller."""
    best = None
    for vantage in rng.choice(points, min(8, len(points)), replace=False).tolist():
        count = np.bincount(distance(points, vantage), minlength=65)
        near = np.cumsum(count)
        for radius in np.flatnonzero(count)[:-1].tolist():
            copied = near[radius] - (near[radius - reach] if radius >= reach else 0)
            larger = max(near[radius], len(points) - near[radius] + copied)
            cost = (larger + copied) / len(points)
            if larger < 0.95 * len(points) and (best is None or cost < best[2]):
                best = (vantage, radius, cost)
    return best


def parts(points: np.ndarray, vantage: int, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the points inside the radius, and of those outside or so close
    to the boundary that a link may cross it."""
    d = distance(points, vantage)
    return d <= radius, d > radius - reach


def fit_shards(sample: np.ndarray, total: int, reach: int, shard_size: int) -> list:
    """A tree of [vantage, radius, near, far] nodes with shard numbers as
    leaves, deep enough for `total` fingerprints like the sample."""
    rng, leaves = np.random.default_rng(SEED), iter(range(1 << 62))

    def grow(points):
        if len(points) * total <= shard_size * len(sample) or len(points) < 32 or not (best := cut(points, reach, rng)):
            return next(leaves)
        near, far = parts(points, *best[:2], reach)
        return [*best[:2], grow(points[near]), grow(points[far])]

    return grow(sample)


def place(tree, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the points and the shards that each must visit."""
    index, shard, todo = [], [], [(tree, np.arange(len(points)))]
    while todo:
        node, at = todo.pop()
        if isinstance(node, int):
            index.append(at)
            shard.append(np.full(len(at), node))
        elif len(at):
            near, far = parts(points[at], node[0], node[1], reach)
            todo += [(node[2], at[near]), (node[3], at[far])]
    return np.concatenate(index), np.concatenate(shard)


def settle(label: np.ndarray, spread) -> np.ndarray:
    """Repeat a step that lowers labels along links until none changes."""
    while True:
        lower = spread(label)
        if (lower == label).all():
            return label
        label = lower


def block_groups(points: np.ndarray, reach: int) -> np.ndarray:
    """For each point of a block, the smallest index in its linked group."""
    linked = np.bitwise_count(points[:, None] ^ points[None, :]) <= reach
    return settle(np.arange(len(points)), lambda label: np.where(linked, label[None, :], len(points)).min(axis=1))


def dense_groups(points: np.ndarray, reach: int) -> np.ndarray:
    """As `block_groups`, for many points so close together that no cut parts
    them: looks up every fingerprint within reach instead of comparing pairs."""
    order = np.argsort(points)
    ordered = points[order]
    masks, fresh = [np.uint64(0)], [np.uint64(0)]
    for _ in range(reach):
        fresh = list({m ^ np.uint64(1 << b) for m in fresh for b in range(64)} - set(masks))
        masks += fresh

    def spread(label):
        lower = label.copy()
        for mask in masks:
            at = np.minimum(np.searchsorted(ordered, ordered ^ mask), len(ordered) - 1)
            hit = ordered[at] == ordered ^ mask
            lower[hit] = np.minimum(lower[hit], lower[at[hit]])
        return lower

    label = settle(np.arange(len(points)), spread)
    out = np.empty(len(points), np.int64)
    out[order] = order[label]
    return out


def shard_links(points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as indices) that join all linked points of one shard."""
    rng, todo, left, right = np.random.default_rng(SEED), [np.arange(len(points))], [], []
    while todo:
        at = todo.pop()
        best = cut(points[at], reach, rng) if len(at) > BLOCK else None
        if best:
            todo += [at[side] for side in parts(points[at], *best[:2], reach)]
            continue
        group = block_groups(points[at], reach) if len(at) <= 8 * BLOCK else dense_groups(points[at], reach)
        other = group != np.arange(len(at))
        left.append(at[other])
        right.append(at[group[other]])
    return np.concatenate(left), np.concatenate(right)


def add_groups(distinct: DataFrame, max_bits: int, shard_size: int) -> DataFrame:
    """Add to distinct fingerprints, in the column `print`, the `group` that each
    is linked to, directly or through others."""
    distinct = distinct.checkpoint()
    total = distinct.count()
    sample = distinct.select("print").orderBy(F.xxhash64("print")).limit(SAMPLE).toPandas()["print"].to_numpy(np.int64)
    tree = fit_shards(sample.view(np.uint64), total, max_bits, shard_size) if total else 0

    def route(batches):
        for b in batches:
            at, shard = place(tree, b.column("print").to_numpy().view(np.uint64), max_bits)
            yield pa.RecordBatch.from_pydict({"shard": shard, "print": b.column("print").take(pa.array(at))})

    def link(shard: pa.Table) -> pa.Table:
        points = shard.column("print").to_numpy()
        a, b = shard_links(points.view(np.uint64), max_bits)
        return pa.table({"a": points[a], "b": points[b]})

    links = distinct.select("print").mapInArrow(route, "shard long, print long").groupBy("shard").applyInArrow(link, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "print")
    return distinct.join(groups, "print", "left").select(distinct["*"], F.coalesce("component", "print").alias("group"))


def print_texts(docs: DataFrame, shingle: int, *more: str) -> DataFrame:
    """(doc_id, text) rows to doc_id and `print`, the fingerprint, with further
    integer columns as they are."""

    def prepare():
        def work(b):
            kept = {c: b.column(c) for c in more}
            return pa.RecordBatch.from_pydict({"doc_id": b.column("doc_id").cast("int64"), "print": fingerprints(b.column("text"), shingle)} | kept)

        return work

    return map_texts(docs, prepare, ", ".join(f"{c} long" for c in ("doc_id", "print", *more))).checkpoint()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest id of all documents it is linked to, directly or
    through others.  Ids are integers.  Empty and null texts share fingerprint 0
    and are linked like any other; rows with a null id get a group but never
    name it unless the whole group has none."""
    prints = print_texts(id_and_text(docs, id_col, text_col), shingle)
    named = add_groups(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), max_bits, shard_size)
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return (
        prints.join(named.join(smallest, "group").select("print", "component_id"), "print")
        .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
    )


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Exactly one row of each group of near copies, with all its columns: the
    one with the smallest id, null ids last.

    Rows are told apart by two hashes of their whole content, so ids may repeat
    or be missing.  Rows equal in every column are one row.
    """
    content = [*docs.columns, *[F.col(c).isNull() for c in docs.columns]]  # hashes skip nulls
    hashes = {"row_hash": F.xxhash64(*content), "row_check": F.xxhash64(F.lit(SEED), *content)}
    keyed = docs.select(F.struct("*").alias("row"), *[h.alias(name) for name, h in hashes.items()])
    prints = print_texts(id_and_text(docs, id_col, text_col, *[h.alias(name) for name, h in hashes.items()]), shingle, *hashes)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *hashes)
    named = add_groups(prints.groupBy("print").agg(F.min(order).alias("first")), max_bits, shard_size)
    chosen = named.groupBy("group").agg(F.min("first").alias("first")).select(*[f"first.{name}" for name in hashes])
    return keyed.dropDuplicates([*hashes]).join(chosen, [*hashes], "left_semi").select("row.*")


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

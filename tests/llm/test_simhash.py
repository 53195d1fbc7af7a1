"""SimHash groups against fingerprints and links computed one by one."""

import random

import numpy as np
import xxhash

from salesmart.llm import simhash
from salesmart.llm.components import connected_components


def fingerprint(text, shingle=3):
    words = bytes(text or "", "utf-8").lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, reach):
    """The smallest index linked to each fingerprint, by comparing all pairs."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a in range(len(prints)):
            for b in range(len(prints)):
                if (prints[a] ^ prints[b]).bit_count() <= reach and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_documents_equal_brute_force(docs):
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    prints = [fingerprint(r.text) for r in rows]
    want = sorted((r.doc_id, f"{p:016x}", rows[g].doc_id) for r, p, g in zip(rows, prints, groups(prints, 2)))
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect())) == want


def clustered(rng, n):
    """Fingerprints at random and in tight and loose clusters."""
    centres = [rng.getrandbits(64) for _ in range(n // 20)]
    near = [c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(10)]
    return np.array(list({*centres, *near, *(rng.getrandbits(64) for _ in range(n // 2))}), np.uint64)


def joined(n, pairs):
    label = np.arange(n)
    while True:
        before = label.copy()
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
        if (label == before).all():
            return label


def test_shards_and_blocks_lose_no_link(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    points = clustered(random.Random(3), 900)
    tree = simhash.fit_shards(points[::3], len(points), 2, 100)
    at, shard = simhash.place(tree, points, 2)
    assert len(set(shard.tolist())) > 4
    pairs = []
    for s in set(shard.tolist()):
        own = at[shard == s]
        a, b = simhash.shard_links(points[own], 2)
        pairs += zip(own[a].tolist(), own[b].tolist())
    close = np.argwhere(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2, 1))
    assert (joined(len(points), pairs) == joined(len(points), close.tolist())).all()


def test_fingerprints_too_close_to_part():
    rng = random.Random(4)
    points = np.array(list({(1 << rng.randrange(64)) | (1 << rng.randrange(64)) | 1 << 63 for _ in range(200)} | {5, 4}), np.uint64)
    assert (simhash.dense_groups(points, 2) >= 0).all()
    pairs = [(k, int(g)) for k, g in enumerate(simhash.dense_groups(points, 2))]
    close = np.argwhere(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2, 1))
    assert (joined(len(points), pairs) == joined(len(points), close.tolist())).all()


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (300, 200), (200, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(2, 41)} | {k: 100 for k in range(101, 160)} | {300: 200}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(6)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(5))
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (2, a, "x"), (2, b, "x"), (None, c, "x"), (None, c, "x"), (None, d, "x"), (3, d, "x"), (4, e, None), (4, e, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    kept = simhash.keep_one_of_each(df)
    assert kept.columns == df.columns
    found = kept.collect()
    assert sorted((r.text, r.doc_id or 0) for r in found) == sorted([(a, 1), (b, 2), (c, 0), (d, 3), (e, 4)])


def test_empty_table(no_docs):
    assert simhash.keep_one_of_each(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0

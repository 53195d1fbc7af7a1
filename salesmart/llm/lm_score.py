"""Language-model scores of documents.

The model gives the probability of a text as a sequence of lower-cased words and an
end, each predicted from the word before it.  A word's probability after a context
mixes how often it followed there with its probability after the shorter context; the
less often a context was seen, the more the shorter one counts.  Single words have their
relative frequency, and all unknown words form one class, which is as likely as words
seen once are together.  Probabilities of all words and the unknown class sum to one.
Beside the score stands a baseline from word counts with add-one smoothing.

All n-grams of the texts to learn from are kept, however rare and however many.  Texts
are coded once, in slices of bounded size.  For each length of n-gram, every slice sends
its distinct n-grams to the shard of their context.  There they are counted over all
slices, become a level of the trie (`trie`), and are looked up for each slice.  The
number of shards follows the number of words.  Contexts so frequent that they would
fill a shard are spread over several by the word that follows.

A null text is empty and has one token, its end.  Repeated rows are each scored.  Words
are told apart by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.batches import fold_of, id_and_text, map_texts, mix, split_words
from salesmart.llm.trie import STEP, Level

ORDER = 2  # words in the longest n-grams
WEIGHT = {2: 100.0, 3: 20.0}  # of the shorter context, in occurrences
SLICE = 16 << 20  # bytes of text coded together
SHARD = 2_000_000  # tokens whose n-grams one task holds
UNKNOWN = -1  # the id of n-grams that no text to learn from holds
NONE = 65535  # in place of a stored log-probability: no such n-gram
KINDS = {"context": np.int64, "word": np.int64, "n": np.int32, "seen": np.int64}
END = "\n"  # stands for the end of a text, and before its first word; no word holds a line break

PIECE = "shard long, slice long, place binary, context binary, word binary, n binary, seen binary"
ANSWER = "slice long, gram int, shard long, place binary, id binary, n binary, log_p binary, tokens long, distinct long, once long"


def pack(array: np.ndarray) -> bytes:
    """An array as bytes, compressed plane by plane: most high bytes are equal."""
    planes = np.ascontiguousarray(array.view(np.uint8).reshape(len(array), -1).T) if len(array) else np.empty(0, np.uint8)
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=size, codec="zstd", asbytes=True), np.uint8) if size else np.empty(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def code_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text, learn) rows to one row per slice: its documents, which of them to
    learn from, how many tokens each has, the tokens, and the hash of each distinct word,
    the end last."""

    def prepare():
        def work(batch):
            words, rows = split_words(pc.ascii_lower(pc.fill_null(batch.column("text"), ""))), len(batch)
            order = np.argsort(np.concatenate([words.row, np.arange(rows)]), kind="stable")
            token = np.concatenate([words.id, np.full(rows, len(words.vocabulary))])[order].astype(np.int32)
            hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in [*words.vocabulary.cast(pa.binary()).to_pylist(), END.encode()]], np.uint64)
            ids = batch.column("doc_id")
            one = lambda value: pa.array([value], pa.binary())
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, rows], pa.int32()), ids), one(pack(learn)), one(pack(words.counts + 1)), one(pack(token)), one(pack(hashes.view(np.int64)))],
                ["doc_ids", "learn", "sizes", "tokens", "hashes"],
            )

        return work

    schema = f"doc_ids array<{dict(docs.dtypes)['doc_id']}>, learn binary, sizes binary, tokens binary, hashes binary"
    return map_texts(docs, prepare, schema, max_bytes=SLICE).withColumn("slice", F.monotonically_increasing_id())


@dataclass(frozen=True)
class Split:
    """How n-grams are dealt to shards, and the totals over the texts to learn from."""

    shards: int
    spread: int  # successors of a context seen more often go to several shards
    tokens: int = 0
    distinct: int = 0
    once: int = 0

    def shard_of(self, context: np.ndarray, word: np.ndarray, seen: np.ndarray) -> np.ndarray:
        part = mix(word) % (seen // self.spread + 1).astype(np.uint64)
        return (mix(mix(context) + part) % np.uint64(self.shards)).astype(np.int64)


class Slice:
    """The tokens of some documents and what is known of their n-grams."""

    def __init__(self, row: dict, answers: pa.Table, split: Split):
        self.sizes, self.token = unpack(row["sizes"], np.int64), unpack(row["tokens"], np.int32).astype(np.int64)
        self.learn = np.repeat(unpack(row["learn"], np.bool_), self.sizes)
        self.first = np.zeros(len(self.token), bool)
        self.first[np.cumsum(self.sizes) - self.sizes] = True
        self.answers, self.split, self.order = answers, split, 1
        # Of the n-grams of the present order: which one ends at each token (-1: none),
        # and for each distinct one its context, last word and the context's count.
        size = int(self.token[-1]) + 1  # the last token is an end, the last of the words
        self.gram, self.context, self.seen = self.token, np.zeros(size, np.int64), np.ones(size, np.int64)
        self.word = unpack(row["hashes"], np.int64) if "hashes" in row else np.empty(size)
        self.log_p = None  # of each token

    def asked(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct n-grams whose context and words are known, and their shards."""
        place = np.flatnonzero((self.seen > 0) & (self.word != UNKNOWN))
        if self.order == 1:
            return place, self.split.shard_of(self.word, self.context, self.seen)
        return place, self.split.shard_of(self.context[place], self.word[place], self.seen[place])

    def pieces(self) -> pa.Table:
        """What every shard gets: its n-grams, and how often the texts to learn from hold them."""
        place, shard = self.asked()
        held = self.gram >= 0
        n = np.bincount(self.gram[held], weights=self.learn[held], minlength=len(self.word)).astype(np.int64)
        names, parts = grouped(place, shard)
        columns = {"context": self.context, "word": self.word, "n": n, "seen": self.seen}
        # Later orders find the places again; single words would need their hashes for it.
        places = [pack(at.astype(np.int32)) if self.order == 1 else None for at in parts]
        return pa.table({"shard": pa.array(names, pa.int64()), "place": pa.array(places, pa.binary())} | {name: pa.array([pack(a[at].astype(KINDS[name])) for at in parts], pa.binary()) for name, a in columns.items()})

    def learn_answers(self) -> None:
        """Take in what the shards said of the present n-grams."""
        self.id, self.n, own = np.full(len(self.word), UNKNOWN), np.zeros(len(self.word), np.int64), np.zeros(len(self.word))
        places = dict(zip(*grouped(*self.asked()))) if self.order > 1 else {}
        for row in self.answers.filter(pc.equal(self.answers.column("gram"), self.order)).to_pylist():
            at = places[row["shard"]] if self.order > 1 else unpack(row["place"], np.int32)
            log_p = unpack(row["log_p"], np.uint16)
            own[at] = np.where(log_p == NONE, 0, 10 ** (-STEP * log_p))
            if row["id"]:
                self.id[at], self.n[at] = unpack(row["id"], np.int64), unpack(row["n"], np.int64)
        if self.order == 1:
            once = max(self.split.once, 1)
            self.word_id, self.word_n = self.id, self.n
            self.log_p = np.log10(np.where(self.n > 0, self.n, once) / (self.split.tokens + once))[self.token]
        else:
            held = self.gram >= 0
            gram, weight = self.gram[held], WEIGHT[self.order]
            self.log_p[held] = np.log10(own[gram] + weight / (self.seen[gram] + weight) * 10 ** self.log_p[held])

    def grow(self) -> None:
        """Go on to n-grams of one word more.  A text's first words have none."""
        self.learn_answers()
        self.order += 1
        before = np.concatenate([[-1], self.gram[:-1]])
        before[self.first] = len(self.word_id) - 1 if self.order == 2 else -1
        held, size = np.flatnonzero(before >= 0), len(self.word_id)
        codes, gram = np.unique(before[held] * size + self.token[held], return_inverse=True)
        self.context, self.seen, self.word = self.id[codes // size], self.n[codes // size], self.word_id[codes % size]
        self.gram = np.full(len(self.token), -1)
        self.gram[held] = gram


def grouped(place: np.ndarray, shard: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """The places of each shard, in order."""
    order = np.argsort(shard, kind="stable")
    names, begin = np.unique(shard[order], return_index=True)
    return names.tolist(), np.split(place[order], begin[1:]) if len(names) else []


def send(coded: DataFrame, answers: DataFrame | None, order: int, split: Split) -> DataFrame:
    """Each slice's n-grams of one order, by the shard that counts them."""

    def pieces(row: dict, known: pa.Table) -> pa.Table:
        part = Slice(row, known, split)
        for _ in range(1, order):
            part.grow()
        table = part.pieces()
        return table.add_column(1, "slice", pa.array([row["slice"]] * len(table), pa.int64()))

    return by_slice(coded, answers, pieces, PIECE)


def by_slice(coded: DataFrame, answers: DataFrame | None, work, schema: str) -> DataFrame:
    """Apply a function to every slice and the answers it has got so far."""
    if answers is None:
        none = pa.table({"gram": pa.array([], pa.int32())})

        def run(batches):
            for batch in batches:
                for k in range(len(batch)):
                    yield from work(batch.slice(k, 1).to_pylist()[0], none).to_batches()

        return coded.mapInArrow(run, schema)
    return coded.drop("hashes").groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(lambda own, known: work(own.to_pylist()[0], known), schema)


def answer(sent: DataFrame, order: int) -> DataFrame:
    """Count the n-grams of every shard over all slices, build its level of the trie and
    look up what each slice sent.  N-grams that no text to learn from holds have no
    answer.  One more row a shard, without a slice, has its totals."""

    last, weight = order == ORDER, WEIGHT.get(order, 0.0)

    def run(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        rows = {name: [unpack(v.as_py(), kind) for v in table.column(name)] for name, kind in KINDS.items()}
        asked = list(zip(table.column("slice").to_pylist(), rows["context"], rows["word"]))
        context, word, n, seen = (np.concatenate(rows[name]) for name in ("context", "word", "n", "seen"))
        sort = np.lexsort((word, context))
        context, word, seen = context[sort], word[sort], seen[sort]
        new = np.flatnonzero(np.concatenate([[True], (context[1:] != context[:-1]) | (word[1:] != word[:-1])]))
        n = np.add.reduceat(n[sort].astype(np.int64), new)
        kept, n = new[n > 0], n[n > 0]
        level = Level(context[kept], word[kept], np.log10(n / (seen[kept] + weight)) if order > 1 else np.zeros(len(n)))
        out = {"place": table.column("place").to_pylist()} | {name: [] for name in ("slice", "id", "n", "log_p")}
        for name, contexts, words in asked:
            found = level.find(contexts, words)
            known = found >= 0
            out["slice"].append(name)
            out["log_p"].append(pack(np.where(known, level.log_p[found], NONE).astype(np.uint16)) if len(level.log_p) else pack(np.full(len(found), NONE, np.uint16)))
            # Nothing that needs ids and counts follows the last order.
            out["id"].append(None if last else pack(np.where(known, found + (shard << 36), UNKNOWN)))
            out["n"].append(None if last else pack(np.where(known, n[found], 0) if len(n) else np.zeros(len(found), np.int64)))
        totals = {"tokens": int(n.sum()), "distinct": len(n), "once": int((n == 1).sum())}
        for column in out.values():
            column.append(None)
        size = len(out["slice"])
        columns = out | {"gram": [order] * size, "shard": [shard] * size} | {name: [None] * (size - 1) + [total] for name, total in totals.items()}
        kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
        return pa.table({name: pa.array(columns[name], kinds[kind]) for name, kind in (field.split() for field in ANSWER.split(", "))})

    return sent.groupBy("shard").applyInArrow(run, ANSWER)


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where `learn` holds and score all: doc_id, n_tokens,
    n_known (tokens seen in learning), train_tokens, base_score and score, both
    decimal log-probabilities of the whole text."""
    coded = code_texts(id_and_text(docs, id_col, text_col, F.coalesce(learn, F.lit(False)).alias("learn"))).checkpoint()
    size = coded.agg(F.sum(F.octet_length("tokens") + F.octet_length("sizes"))).first()[0] or 0
    split = Split(int(size // SHARD) + 1, max(SHARD // 8, 1))  # a packed token takes one to two bytes
    answers: list[DataFrame] = []
    for order in range(1, ORDER + 1):
        found = answer(send(coded, reduce(DataFrame.union, answers) if answers else None, order, split), order).checkpoint()
        answers.append(found.where(F.col("slice").isNotNull()))
        if order == 1:
            split = replace(split, **{k: v or 0 for k, v in found.agg(*[F.sum(c).alias(c) for c in ("tokens", "distinct", "once")]).first().asDict().items()})

    def finish(row: dict, known: pa.Table) -> pa.Table:
        part = Slice(row, known, split)
        for _ in range(1, ORDER):
            part.grow()
        part.learn_answers()
        n, begin = part.word_n[part.token], np.cumsum(part.sizes) - part.sizes
        base = np.add.reduceat(np.log10(n + 1.0), begin) - part.sizes * np.log10(split.tokens + split.distinct + 1)
        columns = {"n_tokens": part.sizes, "n_known": np.add.reduceat((n > 0).astype(np.int64), begin), "base_score": base, "score": np.add.reduceat(part.log_p, begin)}
        return pa.table({"doc_id": pa.array(row["doc_ids"], id_type)} | columns)

    id_type = docs.select(F.col(id_col)).limit(0).toArrow().schema.field(0).type
    schema = f"doc_id {dict(docs.select(F.col(id_col).alias('doc_id')).dtypes)['doc_id']}, n_tokens long, n_known long, base_score double, score double"
    scored = by_slice(coded, reduce(DataFrame.union, answers), finish, schema)
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(split.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def run_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every document.  A seventh of the documents, chosen by id, is
    held out from learning to compare models on."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold_of("doc_id", 7) == 2
    return score_texts(docs, ~held_out).withColumn("held_out", held_out).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")

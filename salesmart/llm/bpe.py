"""Byte-pair encoding and decoding with a given vocabulary.

A piece of text starts as a doubly linked list of single bytes.  A priority
queue holds the mergeable neighbours by rank; the best pair is merged, its new
neighbours are queued, and entries whose symbols have changed since are skipped
when they surface.  Decoding concatenates the vocabulary's strings.

Texts are cut at single spaces first, where no token can span, so each distinct
word is encoded once and then looked up.  A null text is encoded like an empty
one.  Vocabularies are `tokenizers` JSON files with byte-level pieces.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.batches import id_and_text, map_texts

# How a byte-level vocabulary cuts text into pieces.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE = re.compile(r" (?<=\S )")
# White space before a space; a text without it can be cut at every space.
BLANKS = [c + " " for c in map(chr, range(0x3001)) if c.isspace()]
PUNCTUATION = ".,;:!?)*#$%&|"
REMEMBERED = 500_000  # strings of a kind whose ids a task keeps
LONG = 64  # characters from which a word is not worth keeping


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file:
    itself where printable, else the next letter from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Remembered(dict):
    """Ids, as bytes, of the strings seen so far; computes those of a new one."""

    def __init__(self, encode: Callable[[str], bytes], lead: str = ""):
        self.encode, self.lead = encode, lead

    def __missing__(self, string: str) -> bytes:
        ids = self.encode(self.lead + string)
        if len(string) < LONG:
            if len(self) >= REMEMBERED:
                self.clear()
            self[string] = ids
        return ids


class WordwiseEncoder:
    """Encodes texts word by word with a function for the pieces of a word."""

    def __init__(self, encode_piece: Callable[[str], list[int]], special: dict[str, int]):
        self.special = {s: np.int32(i).tobytes() for s, i in special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.pieces = Remembered(lambda piece: np.array(encode_piece(piece), np.int32).tobytes())
        self.first, self.rest = Remembered(self.encode_word), Remembered(self.encode_word, " ")

    def encode_word(self, word: str) -> bytes:
        """Ids of text that no text around it can change."""
        if self.cut and self.cut.search(word):
            parts = self.cut.split(word)
            return b"".join(self.special[p] if p in self.special else self.encode_word(p) for p in parts)
        # Most words are letters with punctuation after them, which needs no pattern.
        core = word.rstrip(PUNCTUATION)
        if core.removeprefix(" ").isalpha():
            return self.pieces[core] + (self.pieces[word[len(core) :]] if len(core) < len(word) else b"")
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(word)))

    def __call__(self, text: str) -> np.ndarray:
        words = SPACE.split(text) if any(b in text for b in BLANKS) else text.split(" ")
        return np.frombuffer(self.first[words[0]] + b"".join(map(self.rest.__getitem__, words[1:])), np.int32)


class BytePairEncoder:
    """A vocabulary with its merge ranks."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: bytes(letters[c] for c in token) for token, i in ids.items() if i not in self.special.values()}
        self.strings |= {i: s.encode() for s, i in self.special.items()}
        self.of_byte = [ids[c] for c, _ in sorted(letters.items(), key=lambda pair: pair[1])]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.encode = WordwiseEncoder(self.merge, self.special)

    def merge(self, piece: str) -> list[int]:
        merges, symbol = self.merges, [self.of_byte[b] for b in piece.encode()]
        n = len(symbol)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        # Entries: rank, place, merged id, and the pair as it was when queued.
        queue = [(found[0], k, found[1], *pair) for k, pair in enumerate(zip(symbol, symbol[1:])) if (found := merges.get(pair))]
        heapq.heapify(queue)
        while queue:
            _, k, merged, a, b = heapq.heappop(queue)
            right = after[k]
            if symbol[k] != a or right < 0 or symbol[right] != b:
                continue
            symbol[k], symbol[right] = merged, -1
            after[k] = right = after[right]
            if right >= 0:
                before[right] = k
                if found := merges.get((merged, symbol[right])):
                    heapq.heappush(queue, (found[0], k, found[1], merged, symbol[right]))
            left = before[k]
            if left >= 0 and (found := merges.get((symbol[left], merged))):
                heapq.heappush(queue, (found[0], left, found[1], symbol[left], merged))
        return [s for s in symbol if s >= 0]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> BytePairEncoder:
    """One encoder per Python worker, kept with its words between tasks."""
    return BytePairEncoder(vocabulary)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and ids, the token ids of its whole text."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def prepare():
        encode = encoder(vocabulary.value).encode
        return lambda b: pa.RecordBatch.from_arrays(
            [b.column("doc_id"), pa.array([encode(t or "") for t in b.column("text").to_pylist()], pa.list_(pa.int32()))], ["doc_id", "ids"]
        )

    return map_texts(id_and_text(docs, id_col, text_col), prepare, f"doc_id {dict(docs.dtypes)[id_col]}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per document: doc_id and text, from its token ids (null: empty)."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches):
        decode = encoder(vocabulary.value).decode
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([decode(i or []) for i in b.column(1).to_pylist()], pa.string())], ["doc_id", "text"])

    return encoded.select(id_col, ids_col).mapInArrow(run, f"doc_id {dict(encoded.dtypes)[id_col]}, text string")


def round_trips(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text and return digests instead of the tokens:
    doc_id, n_tokens, ids_sha256 (of the decimal ids, comma-joined) and
    decoded_sha256 (of the decoded text)."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def prepare():
        bpe = encoder(vocabulary.value)
        decimal = {i: str(i) for i in bpe.strings}
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

        def work(batch):
            n, coded, decoded = [], [], []
            for text in batch.column("text"):
                ids = bpe.encode(text.as_py() or "").tolist()
                n.append(len(ids))
                coded.append(sha(",".join(map(decimal.__getitem__, ids))))
                decoded.append(sha(bpe.decode(ids)))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(coded), pa.array(decoded)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

        return work

    schema = f"doc_id {dict(docs.dtypes)[id_col]}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(id_and_text(docs, id_col, text_col), prepare, schema)


def run_bpe_round_trip(spark: SparkSession, folder: str, vocabulary_path: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return round_trips(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_path)

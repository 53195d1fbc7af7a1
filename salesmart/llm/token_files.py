"""Documents as token ids in Arrow files of equal-length sequences.

Documents are sorted by id across files.  Each file is an Arrow stream whose
batches hold fixed-size lists: `ids`, the tokens of consecutive documents cut
into sequences of equal length, and `mask`, true where a token is real and false
in the padding at the end of a file.  Ids take 16 bits where the vocabulary
allows.  A sequence is found by its number alone, and a memory-mapped file gives
it without a copy.  An index lists every document's file, place and length.

A task writes its file under a name of its own attempt and reports it; only
reported files enter the index, so a repeated task leaves no double content.
Paths are URIs or local paths that all executors reach.
"""

from __future__ import annotations

import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.batches import id_and_text, slices
from salesmart.llm.bpe import WordwiseEncoder, byte_letters, read_vocabulary
from salesmart.llm.store import create_file, open_store
from salesmart.session import scratch_folder

SEQUENCE = 2048  # tokens in a sequence
BATCH = 256  # sequences in an Arrow batch
END_ID = 0  # ends each document


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> WordwiseEncoder:
    tokenizer = Tokenizer.from_str(vocabulary)
    letters = str.maketrans({chr(byte): letter for letter, byte in byte_letters().items()})
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    return WordwiseEncoder(lambda piece: [t.id for t in tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(letters))], special)


def id_type(vocabulary: str) -> pa.DataType:
    return pa.uint16() if Tokenizer.from_str(vocabulary).get_vocab_size() <= 1 << 16 else pa.uint32()


class SequenceWriter:
    """Appends tokens to one Arrow stream file in fixed-size batches."""

    def __init__(self, path: str, sequence: int, kind: pa.DataType):
        self.sequence, self.rest, self.count = sequence, np.zeros(0, kind.to_pandas_dtype()), 0
        fields = [("ids", pa.list_(kind, sequence)), ("mask", pa.list_(pa.bool_(), sequence))]
        self.schema = pa.schema(fields, metadata={"sequence": str(sequence)})
        self.sink = create_file(path)
        self.stream = pa.ipc.new_stream(self.sink, self.schema)

    def put(self, ids: np.ndarray, mask: np.ndarray) -> None:
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(a), self.sequence) for a in (ids, mask)]
        self.stream.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def append(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        ids, step = np.concatenate([self.rest, ids.astype(self.rest.dtype)]), self.sequence * BATCH
        whole = len(ids) // step * step
        for at in range(0, whole, step):
            self.put(ids[at : at + step], np.ones(step, bool))
        self.rest = ids[whole:]

    def close(self) -> None:
        if len(self.rest):
            padding = -len(self.rest) % self.sequence
            self.put(np.pad(self.rest, (0, padding)), np.pad(np.ones(len(self.rest), bool), (0, padding)))
        self.stream.close()
        self.sink.close()


def write_token_files(docs: DataFrame, path: str, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", sequence: int = SEQUENCE) -> DataFrame:
    """Write all documents (null text: empty) in ascending order of id, each
    ended by id 0, and return the index: doc_id, file, part (the files' order),
    offset (ids before it in the file) and n_tokens."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    kind = id_type(vocabulary.value)
    schema = f"doc_id {dict(docs.dtypes)[id_col]}, file string, part int, offset long, n_tokens long"

    def write(batches):
        encode, writer, context = encoder(vocabulary.value), None, TaskContext.get()
        file = f"{path}/tokens-{context.partitionId():05d}-{context.taskAttemptId()}-{uuid.uuid4().hex[:8]}.arrows"
        for batch in batches:
            for part in slices(batch, "text"):
                writer = writer or SequenceWriter(file, sequence, kind)
                ids = [np.append(encode(t or ""), END_ID) for t in part.column("text").to_pylist()]
                lengths = np.array([len(i) for i in ids], np.int64)
                offsets = writer.count + np.cumsum(lengths) - lengths
                writer.append(np.concatenate(ids))
                n = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([file] * n), pa.array([context.partitionId()] * n, pa.int32()), pa.array(offsets), pa.array(lengths)],
                    ["doc_id", "file", "part", "offset", "n_tokens"],
                )
        if writer:
            writer.close()

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, schema).checkpoint()


def read_ids(path: str) -> np.ndarray:
    """All real tokens of one file, in order; local files are memory-mapped."""
    store, at = open_store(path)
    source = pa.memory_map(at) if isinstance(store, pafs.LocalFileSystem) else store.open_input_file(at)
    with source, pa.ipc.open_stream(source) as stream:
        return np.concatenate([b.column("ids").flatten().to_numpy()[: pc.sum(b.column("mask").flatten()).as_py()] for b in stream])


def read_documents(index: DataFrame) -> DataFrame:
    """Read the files back by their index: doc_id, start (ids of all documents
    before it), n_tokens and ids_crc32 (of its ids as little-endian 32-bit
    integers)."""
    files = index.groupBy("file", "part").agg(F.sum("n_tokens").alias("n"))
    starts = files.select("file", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))

    def check(file: pa.Table) -> pa.Table:
        ids = read_ids(file.column("file")[0].as_py())
        offsets, lengths = file.column("offset").to_numpy(), file.column("n_tokens").to_numpy()
        sums = [zlib.crc32(ids[a : a + n].astype("<u4").tobytes()) for a, n in zip(offsets.tolist(), lengths.tolist())]
        return pa.table({"doc_id": file.column("doc_id"), "file": file.column("file"), "offset": offsets, "n_tokens": lengths, "ids_crc32": pa.array(sums, pa.int64())})

    types = dict(index.dtypes)
    read = index.groupBy("file").applyInArrow(check, f"doc_id {types['doc_id']}, file string, offset long, n_tokens long, ids_crc32 long")
    return read.join(F.broadcast(starts), "file").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, folder: str, vocabulary_path: str) -> DataFrame:
    """Write every document's tokens to files on shared storage and return what
    the files hold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_documents(write_token_files(docs, scratch_folder(spark, "token-files"), vocabulary_path))

"""Token ids and token files against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from salesmart.llm import bpe, token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = [" ", "  ", "\n", " \n", "\t", "\x1c", "\x85", "\xa0", "a", "the", "Shard", "'s", "'ll", "é", "1", "²", "½", "_", "-", "!!", "日本", "🙂", "<|endoftext|>", "x́", "\x00"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_ids_equal_the_library_on_random_texts(library):
    encoder, rng = bpe.BytePairEncoder(bpe.read_vocabulary(VOCABULARY)), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12)))
        ids = encoder.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_documents_round_trip(docs, library):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    encoded = bpe.encode_texts(docs, VOCABULARY)
    assert encoded.count() == docs.count()
    for r in encoded.collect():
        assert r.ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids
    assert all(r.text == texts[r.doc_id] for r in bpe.decode_ids(encoded, VOCABULARY).collect())


def test_files_hold_all_documents_in_order(spark, docs, library, tmp_path):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    index = token_files.write_token_files(docs, str(tmp_path / "out"), VOCABULARY, sequence=64)
    start = 0
    for r in sorted(token_files.read_documents(index).collect(), key=lambda r: r.start):
        ids = np.array([*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    order = [r.doc_id for r in sorted(token_files.read_documents(index).collect(), key=lambda r: r.start)]
    assert order == sorted(r.doc_id for r in docs.collect())


def test_sequences_have_equal_length(docs, tmp_path):
    index = token_files.write_token_files(docs, str(tmp_path / "out"), VOCABULARY, sequence=64)
    for file in {r.file for r in index.collect()}:
        with pa.memory_map(file) as source, pa.ipc.open_stream(source) as stream:
            assert all(b.schema.field("ids").type.list_size == 64 for b in stream)


def test_empty_tables(no_docs, tmp_path):
    assert bpe.encode_texts(no_docs, VOCABULARY).count() == 0
    assert token_files.read_documents(token_files.write_token_files(no_docs, str(tmp_path / "out"), VOCABULARY)).count() == 0

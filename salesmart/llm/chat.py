r"""Conversations as training text, with the spans that count for the loss.

Each turn becomes `<|im_start|>role<|im_sep|>text<|im_end|>`.  Control strings of
this and other common templates inside a role or text are escaped by a backslash
after their first character (one more if they have some already), so a text can
never open or close a turn, and reading back removes exactly that backslash.

A batch of conversations is assembled column by column: lengths of all segments,
their cumulative offsets, and one scatter each for headers and contents into one
preallocated Arrow buffer.

Turns are ordered by turn number, then role and text where numbers repeat; null
roles and texts are empty strings.  Repeated rows are turns of their own.  The
text of assistant turns, and nothing else, lies under the loss mask.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import SLICE_BYTES

START, SEPARATOR, END = b"<|im_start|>", b"<|im_sep|>", b"<|im_end|>"
# Control strings that common chat templates and vocabularies use.
CONTROLS = (START, SEPARATOR, END, b"<|endoftext|>", b"<s>", b"</s>", b"[INST]", b"[/INST]", b"<<SYS>>", b"<</SYS>>")
TO_ESCAPE = re.compile(b"|".join(re.escape(c[:1]) + rb"(?=\\*" + re.escape(c[1:]) + b")" for c in CONTROLS))
TO_RESTORE = re.compile(b"(" + b"|".join(re.escape(c[:1]) + rb"(?=\\+" + re.escape(c[1:]) + b")" for c in CONTROLS) + rb")\\")
TURN = re.compile(re.escape(START) + b"(.*?)" + re.escape(SEPARATOR) + b"(.*?)" + re.escape(END), re.DOTALL)


def string_parts(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string array without nulls."""
    strings = pa.concat_arrays([strings.cast(pa.large_binary()), pa.array([], pa.large_binary())])
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1]
    return offsets - offsets[0], np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]


def escape(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes with control strings escaped, string by string."""
    raw, places = data.tobytes(), []
    if any(c[1:] in raw for c in CONTROLS):
        for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
            places += [m.end() + a for m in TO_ESCAPE.finditer(raw[a:b])]
    places = np.array(places, np.int64)
    return offsets + np.searchsorted(places, offsets, side="left"), np.insert(data, places, ord("\\"))


def restore(escaped: bytes) -> bytes:
    return TO_RESTORE.sub(rb"\1", escaped)


def assemble(turns: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """Formatted conversations, and for each the byte ranges of its loss mask."""
    flat = turns.flatten()
    roles, texts = (pc.fill_null(flat.field(f), "") for f in ("role", "text"))
    contents = [escape(*string_parts(roles)), escape(*string_parts(texts))]
    n = len(flat)
    lengths = np.empty((n, 5), np.int64)
    lengths[:, 0::2] = [len(START), len(SEPARATOR), len(END)]
    for column, (offsets, _) in zip((1, 3), contents):
        lengths[:, column] = np.diff(offsets)
    ends = np.cumsum(lengths).reshape(n, 5)
    starts = ends - lengths
    total = int(lengths.sum())
    buffer = pa.allocate_buffer(total)
    out = np.frombuffer(buffer, np.uint8)
    for column, marker in zip((0, 2, 4), (START, SEPARATOR, END)):
        out[starts[:, column, None] + np.arange(len(marker))] = np.frombuffer(marker, np.uint8)
    for column, (offsets, data) in zip((1, 3), contents):
        out[np.repeat(starts[:, column] - offsets[:-1], lengths[:, column]) + np.arange(len(data))] = data
    size = pc.fill_null(pc.list_value_length(turns), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    last = np.cumsum(size)
    bounds = np.concatenate([[0], ends[:, 4]])[np.concatenate([[0], last])]
    formatted = pa.LargeStringArray.from_buffers(len(turns), pa.py_buffer(bounds), buffer)
    spoken = np.flatnonzero(pc.equal(roles, "assistant").to_numpy(zero_copy_only=False))
    conversation = np.searchsorted(last, spoken, side="right")
    spans = np.stack([starts[spoken, 3], ends[spoken, 3]], axis=1) - bounds[conversation, None]
    cuts = np.searchsorted(conversation, np.arange(len(turns) + 1)) * 2
    return formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(spans.ravel(), pa.int64()))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) to one row per conversation: conv_id,
    formatted, and loss_spans, the start and end bytes of each assistant text
    in turn.  Rows with a null conv_id form one conversation."""
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def run(batches):
        for batch in batches:
            column = batch.column("turns")
            step = max(1, len(batch) * SLICE_BYTES // max(column.nbytes, 1))
            for at in range(0, len(batch), step):
                formatted, spans = assemble(column.slice(at, step))
                yield pa.RecordBatch.from_arrays([batch.column("conv_id").slice(at, step), formatted, spans], ["conv_id", "formatted", "loss_spans"])

    return turns.mapInArrow(run, f"conv_id {dict(rows.dtypes)['conv_id']}, formatted string, loss_spans array<long>")


def read_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """The roles and texts of a formatted conversation."""
    return [(restore(role), restore(text)) for role, text in TURN.findall(formatted)]


def loss_text(formatted: bytes, spans: list[int]) -> bytes:
    """All text under the loss mask, as it was before formatting."""
    return b"".join(restore(formatted[a:b]) for a, b in zip(spans[::2], spans[1::2]))


def describe_formatted(conversations: DataFrame) -> DataFrame:
    """Read formatted conversations back: conv_id, n_turns, turns_sha256 (of
    role, line break, text, line break for each turn), loss_chars and
    loss_sha256 (of all text under the loss mask), formatted_chars."""

    def run(batches):
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").cast(pa.binary()).to_pylist(), batch.column("loss_spans").to_pylist()):
                turns, loss = read_turns(text), loss_text(text, spans)
                rows.append((len(turns), sha(b"".join(r + b"\n" + t + b"\n" for r, t in turns)), len(loss.decode()), sha(loss), len(text.decode())))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, zip(*rows))], ["conv_id", *names])

    schema = f"conv_id {dict(conversations.dtypes)['conv_id']}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return conversations.mapInArrow(run, schema)

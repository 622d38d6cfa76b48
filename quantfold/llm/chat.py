"""Chat turns as token ids with a loss mask, assembled from separately encoded segments."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.llm.packing import encoding

# Ids after those of the vocabulary mark where a turn, its text and its end stand.
TURN, TEXT, END = 50257, 50258, 50259
MARKS = {TURN: "<|turn|>", TEXT: "<|text|>", END: "<|end|>"}
_TURNS = "conv_id long, turn long, offset long, ids binary, mask binary"
_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Put a backslash into every `<|`, so that no text can spell a mark."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def assemble(bpe, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of one turn, and 1 for each id that counts for the loss: those of an assistant's text."""
    role_ids, text_ids = (bpe.encode_ordinary(escape(part)) for part in (role, text))
    ids = np.array([TURN, *role_ids, TEXT, *text_ids, END], "<u4")
    change = np.zeros(len(ids), np.int8)
    if role == "assistant":
        change[len(role_ids) + 2] += 1
        change[-1] -= 1
    return ids, np.cumsum(change).astype(np.uint8)


def _formatted(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, last, offset = encoding(path), (), 0
        for batch in batches:
            rows = []
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (conv_id,) != last:
                    last, offset = (conv_id,), 0
                ids, mask = assemble(bpe, role or "", text or "")
                rows.append((conv_id, turn, offset, ids.tobytes(), mask.tobytes()))
                offset += len(ids)
            kinds = [pa.int64()] * 3 + [pa.binary()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)], names=["conv_id", "turn", "offset", "ids", "mask"])

    return run


def formatted_turns(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """Format every row of `conversations` (conv_id, turn, role, text) for training.

    Returns conv_id, turn, the turn's offset in its conversation, its ids as little-endian
    32-bit integers and one mask byte for each id. The rows of a conversation follow one
    another by turn (rows of the same turn by role and text), so that they can be read as
    a stream; no conversation is held in memory. Null roles and texts count as empty.
    Rows without a conv_id form one conversation.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_formatted(vocabulary), _TURNS)


class _Digest:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, bpe, ids: np.ndarray, mask: np.ndarray) -> None:
        middle = int(np.flatnonzero(ids == TEXT)[0])
        role, text = (bpe.decode(part.tolist()) for part in (ids[1:middle], ids[middle + 1 : -1]))
        counted = unescape(bpe.decode(ids[mask == 1].tolist()))
        self.turns += 1
        self.all.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        self.loss.update(counted.encode())
        self.loss_chars += len(counted)
        self.chars += len(role) + len(text) + sum(map(len, MARKS.values()))

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Read formatted turns back: per conversation its turns, and the text that counts for the loss, as digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, current = encoding(vocabulary), None
        names = [field.split()[0] for field in _DIGESTS.split(", ")]
        for batch in batches:
            rows = []
            for conv_id, ids, mask in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ids", "mask"))):
                if current is None or current.conv_id != conv_id:
                    rows += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(bpe, np.frombuffer(ids, "<u4"), np.frombuffer(mask, np.uint8))
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], _SCHEMA)
        if current:
            yield pa.RecordBatch.from_pylist([dict(zip(names, current.row()))], _SCHEMA)

    return turns.mapInArrow(run, _DIGESTS)


_SCHEMA = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in _DIGESTS.split(", ")])

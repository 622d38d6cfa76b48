"""Benchmark passages in documents: shared q-grams per diagonal band, then banded alignment.

A passage of m characters that occurs with at most k edits shares at least
m - q + 1 - k q of its q-grams with the text, on diagonals no more than k apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quantfold.llm.words import slices

Q = 8  # bytes in a 64-bit integer, so that a q-gram is compared as one number
_TABLE = 22


def _plain(text: str | None) -> bytes:
    """Lower case, and one space for each run of white space."""
    return " ".join((text or "").lower().split()).encode()


def _qgrams(data: bytes) -> np.ndarray:
    """The q-gram that begins at each byte."""
    n = max(0, len(data) - Q + 1)
    grams = np.empty(n, np.uint64)
    for i in range(min(Q, n)):
        grams[i::Q] = np.frombuffer(data, "<u8", (n - i + Q - 1) // Q, i)
    return grams


def _place(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE)).astype(np.int32)


def edit_distance_within(passage: bytes, text: bytes, start: int, band: int) -> int:
    """Fewest edits that turn `passage` into a part of `text` on the `band` diagonals from `start` on."""
    p = np.frombuffer(passage, np.uint8)
    t = np.full(len(p) + band, 0, np.uint8)
    a, b = max(0, start), min(len(text), start + len(t))
    if b > a:
        t[a - start : b - start] = np.frombuffer(text, np.uint8, b - a, a)
    steps, far = np.arange(band), 1 << 20
    row = np.zeros(band, np.int64)  # by diagonal: the match may begin anywhere in the band
    for i, c in enumerate(p):
        down = np.append(row[1:], far) + 1
        row = np.minimum(row + (t[i : i + band] != c), down)
        row = np.minimum.accumulate(row - steps) + steps
    return int(row.min())


class Passages:
    """The q-grams of a block of passages, ready to be looked up in texts."""

    def __init__(self, items: list[tuple[int, str]], error: float):
        texts = [(i, p) for i, p in ((i, _plain(t)) for i, t in items) if len(p) >= Q]
        self.ids = [i for i, _ in texts]
        self.texts = [p for _, p in texts]
        size = np.array([len(p) for p in self.texts], np.int64)
        self.edits = np.minimum((size * error).astype(np.int64), (size - Q) // Q)
        self.least = size - Q + 1 - self.edits * Q
        grams = [_qgrams(p) for p in self.texts]
        gram = np.concatenate([np.zeros(0, np.uint64), *grams])
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])
        order = np.argsort(gram, kind="stable")
        self.grams, self.items, self.places = gram[order], item[order], place[order]
        self.table = np.zeros(1 << _TABLE, bool)
        self.table[_place(self.grams)] = True

    def find(self, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(text, passage id, edits) for every passage that a text contains."""
        data = b"\n".join(texts) + b"\n"
        grams = _qgrams(data)
        at = np.flatnonzero(self.table[_place(grams)])
        first, last = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        count = last - first
        at, row = np.repeat(at, count), np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, diagonal = self.items[row], at - self.places[row] + (1 << 20)
        width = self.edits[item] + 1
        band = diagonal // width
        # Bands are two widths wide and overlap by one, so that one holds the whole match.
        key = np.concatenate([(item << 40) | band, (item << 40) | (band - 1)])
        key, shared = np.unique(key, return_counts=True)
        item = key >> 40
        key, item = (x[shared >= self.least[item]] for x in (key, item))
        bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
        best: dict[tuple[int, int], int] = {}
        for i, b in zip(item.tolist(), (key & ((1 << 40) - 1)).tolist()):
            width, passage = int(self.edits[i]) + 1, self.texts[i]
            start = b * width - (1 << 20)
            middle = min(max(0, start + width + len(passage) // 2), len(data) - 1)
            text = int(np.searchsorted(bounds, middle, "right")) - 1
            if best.get((text, i)) != 0:
                edits = edit_distance_within(passage, texts[text], start - int(bounds[text]), 2 * width)
                if edits <= self.edits[i]:
                    best[text, i] = min(edits, best.get((text, i), edits))
        for (text, i), edits in sorted(best.items()):
            yield text, self.ids[i], edits


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, error: float = 0.08, block: int = 20_000) -> DataFrame:
    """Add to each row of `docs` (text, ...) the benchmark passages (item_id, text) that its text contains.

    `leaks` lists (item_id, edits) for every passage found whole with at most `error`
    edits per character, case and white space aside; it is empty where there is none.
    Null texts count as empty. Passages under eight bytes say too little and are never
    found. A column of that name in `docs` is replaced. Passages are sent to the tasks
    in blocks of `block` rows, each of which costs one pass over the texts.
    """
    leak = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("edits", T.LongType())]))
    docs = docs.drop("leaks")
    names = [*docs.columns, "leaks"]
    schema = T.StructType([*docs.schema.fields, T.StructField("leaks", leak)])
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int64())]))

    def search(passages, add: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [_plain(t) for t in batch.column("text").to_pylist()]
                found = batch.column("leaks").to_pylist() if add else [[] for _ in texts]
                for a, b in slices(texts, 1 << 20):
                    for text, item_id, edits in passages.value.find(texts[a:b]):
                        found[a + text].append({"item_id": item_id, "edits": edits})
                columns = batch.columns[:-1] if add else batch.columns
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, kind)], names=names)

        return run

    send = docs.sparkSession.sparkContext.broadcast
    rows = benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator()
    out, add, items = docs, False, []
    for row in rows:
        items.append((row["item_id"], row["text"]))
        if len(items) == block:
            out, add, items = out.mapInArrow(search(send(Passages(items, error)), add), schema), True, []
    if items or not add:
        out = out.mapInArrow(search(send(Passages(items, error)), add), schema)
    return out

"""Repeated lines and sentences across documents: the earliest one stays, the others are cut out."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.llm.store import HashFilter, may_be_in, saved
from quantfold.llm.words import slices

# A line, or a sentence of it: up to marks with white space behind them.
_UNIT = re.compile(r"[^\n.!?]*+(?:[.!?]++(?=\S)[^\n.!?]*+)*+[.!?]*+")
_KINDS = {"doc_id": pa.int64(), "text_key": pa.int32(), "start": pa.int32(), "length": pa.int32(), "digest": pa.binary()}
_PASSAGES = "doc_id long, text_key int, start int, length int, digest binary"


def _around_short(bounds: list[int], least_words: int) -> set[tuple[int, int]]:
    """(first, last) unit of the shortest passages of enough words that begin or end with a unit of too few.

    Unit i holds the words from bounds[i] to bounds[i + 1].
    """
    found = set()
    for i in range(len(bounds) - 1):
        if bounds[i + 1] - bounds[i] < least_words:
            last = bisect_left(bounds, bounds[i] + least_words) - 1
            first = bisect_right(bounds, bounds[i + 1] - least_words) - 1
            if last < len(bounds) - 1:
                found.add((i, last))
            if first >= 0:
                found.add((first, i))
    return found


def text_passages(text: str, least_words: int) -> Iterator[tuple[int, int, bytes]]:
    """(start, length, digest) of what is compared of a text; case and white space don't count.

    That is each sentence or line of enough words, and for those of fewer the short
    passages of whole units around them.
    """
    spans, digests, bounds = [], [], [0]
    for unit in _UNIT.finditer(text):
        if own := unit.group().lower().split():
            spans.append(unit.span())
            digests.append(xxhash.xxh3_128_digest(" ".join(own)))
            bounds.append(bounds[-1] + len(own))
            if len(own) >= least_words:
                yield unit.start(), unit.end() - unit.start(), digests[-1]
    for first, last in _around_short(bounds, least_words):
        start, end = spans[first][0], spans[last][1]
        yield start, end - start, xxhash.xxh3_128_digest(b"".join(digests[first : last + 1]))


def _hashed(digests: list[bytes]) -> np.ndarray:
    """The first 8 bytes of each digest."""
    return np.frombuffer(b"".join(digests), np.uint64)[::2]


def _digests(least_words: int):
    """Hashes of all passages; of those that a batch holds more than once, two are enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts, 1 << 20):
                found, counts = np.unique(_hashed([p[2] for text in texts[a:b] for p in text_passages(text, least_words)]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"h": np.repeat(found, np.minimum(counts, 2)).view(np.int64)})

    return run


def _passages(least_words: int, wanted):
    """The passages whose hash may be in `wanted`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, texts = (batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text"))
            for a, b in slices(texts, 1 << 20):
                rows = [(doc_id, key, *passage) for doc_id, key, text in zip(ids[a:b], keys[a:b], texts[a:b]) for passage in text_passages(text, least_words)]
                keep = wanted.value.holds(_hashed([r[4] for r in rows])).tolist()
                columns = list(zip(*(row for row, kept in zip(rows, keep) if kept))) or [[]] * len(_KINDS)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _KINDS.values())], names=list(_KINDS))

    return run


def repeated_passages(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """Places in `docs` (doc_id, text) that repeat a passage of a document of smaller doc_id, or an earlier one of their own.

    Returns doc_id, text_key (a hash of the text), start and length in characters of the
    original text, and kept_doc_id, the earliest document that holds the passage; places may
    overlap. A passage is a sentence or line of at least `least_words` words, or several
    whole ones that have as many together; a text of fewer words stays. So do texts that
    are null and rows without a doc_id. Rows that share a doc_id count as versions of one
    document: a passage at the same place in them stays in each. Passages that occur once are
    found first, by a small hash of each, and go no further.
    """
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_key"), "text")
    again = rows.select("text").mapInArrow(_digests(least_words), "h long").groupBy("h").count().where("count > 1").select("h")
    wanted = docs.sparkSession.sparkContext.broadcast(HashFilter(again))
    passages = saved(rows.mapInArrow(_passages(least_words, wanted), _PASSAGES), "passages")
    place = F.struct("doc_id", "start")
    first = passages.groupBy("digest").agg(F.min(F.struct("doc_id", "start", "length")).alias("first"), F.max(place).alias("last"))
    # Written, so that the join may split a digest that very many documents share.
    first = saved(first.where(F.struct("first.doc_id", "first.start") < F.col("last")).select("digest", "first"), "first-passages")
    # A passage that overlaps its own first place is no second copy of it.
    later = (F.col("doc_id") > F.col("first.doc_id")) | (F.col("start") >= F.col("first.start") + F.col("first.length"))
    found = passages.join(first, "digest").where(later)
    return found.select("doc_id", "text_key", "start", "length", F.col("first.doc_id").alias("kept_doc_id"))


def _without(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
    """Join places that overlap, and take them out."""
    rows = []
    for text, found in zip(texts, places):
        removed, kept, at = [], [], 0
        for place in sorted(found, key=lambda p: p["start"]):
            end = place["start"] + place["length"]
            if removed and place["start"] < at:
                removed[-1]["kept_doc_id"] = min(removed[-1]["kept_doc_id"], place["kept_doc_id"])
            else:
                kept.append(text[at : place["start"]])
                removed.append(dict(place))
            at = max(at, end)
            removed[-1]["length"] = at - removed[-1]["start"]
        rows.append((removed, "".join([*kept, text[at:]])))
    return pd.DataFrame(rows, columns=["removed", "text"])


def without_repeated_units(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """The documents that hold repeated units: doc_id, the `removed` spans in the original text, and the text without them."""
    cut = repeated_passages(docs, least_words).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "length", "kept_doc_id")).alias("places"))
    cut = saved(cut, "repeated-places")
    # Only texts that may lose something travel to meet their places.
    touched = may_be_in(cut.select(F.xxhash64("doc_id")))
    texts = docs.where("text IS NOT NULL").select("doc_id", F.hash("text").alias("text_key"), "text").where(touched(F.xxhash64("doc_id")))
    without = F.pandas_udf(_without, "removed array<struct<start: int, length: int, kept_doc_id: long>>, text string")
    return texts.join(cut, ["doc_id", "text_key"]).select("doc_id", without("text", "places").alias("cut")).select("doc_id", "cut.removed", "cut.text")

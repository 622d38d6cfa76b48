"""Byte strings that repeat across documents, by prefix-free parsing.

A rolling hash over 24 bytes picks triggers: of every 50-byte string the place with the
smallest hash. The strings that share a trigger form a phrase, and as the trigger depends
only on the string, equal strings always lie in phrases of the same trigger. So the corpus
falls into ranges of triggers. For each, the distinct phrases are the dictionary, and the
numbers of the phrases with their places are the parse. The dictionary's suffixes are sorted
by their first 50 bytes; with the places of each phrase from the parse, that gives the order
of all suffixes of the texts, and in each run of equal ones the smallest document is the
origin of the others. Phrases whose trigger occurs once, nearly all in ordinary text, are
never sent anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.llm.leaks import _qgrams
from quantfold.llm.store import HashFilter, saved
from quantfold.llm.words import mix, slices

LENGTH, _TRIGGER = 50, 24
_SENT = 1 << 22  # bytes of text whose phrases are sorted and sent together
_FACTORS = mix(np.arange(101, 109, dtype=np.uint64)) | np.uint64(1)
_PHRASES = pa.schema([("phrase", pa.binary()), ("doc_id", pa.int64()), ("text_key", pa.int32()), ("start", pa.int32())])
_COVERED = "doc_id long, text_key int, first int, last int"


def _hashes(grams: np.ndarray, places: tuple[int, ...], count: int) -> np.ndarray:
    """A hash of the eight-byte strings at the given places after each of `count` positions."""
    total = np.zeros(count, np.uint64)
    for factor, place in zip(_FACTORS, places):
        total += grams[place : place + count] * factor
    return mix(total)


def phrases(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(trigger hash, text, first and last start of a 50-byte string) of every phrase of the texts."""
    data = b"\n".join(texts)
    count = len(data) - LENGTH + 1
    if count <= 0:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3)
    least = _hashes(_qgrams(data), (0, 8, 16), len(data) - _TRIGGER + 1)
    for step in (1, 2, 4, 8, 11):  # the minimum over 2, 4, 8, 16 and then 27 places
        least = np.minimum(least[:-step], least[step:])
    ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[:count]
    inside = np.arange(count) + LENGTH < ends[owner]
    first = np.ones(count, bool)
    first[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(first)
    last = np.append(first[1:], count) - 1
    keep = inside[first]
    first, last = first[keep], last[keep]
    begin = (ends - [len(t) + 1 for t in texts])[owner[first]]
    return least[first], owner[first], first - begin, last - begin


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """40 bits of each trigger of a batch, sorted, in 256 ranges; those that occur again are sent twice."""
    for batch in batches:
        texts = _texts(batch)
        found = np.concatenate([np.zeros(0, np.uint64), *(phrases(texts[a:b])[0] >> np.uint64(24) for a, b in slices(texts))])
        found, counts = np.unique(found, return_counts=True)
        found = np.repeat(found, np.minimum(counts, 2))
        parts = np.split(found.astype("<u4"), np.searchsorted(found >> np.uint64(32), np.arange(1, 256)))
        yield pa.RecordBatch.from_pydict({"range": pa.array(range(256), pa.int32()), "hashes": pa.array([p.tobytes() for p in parts], pa.binary())})


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: dict[int, list[bytes]] = {}
    for batch in batches:
        for number, hashes in zip(*(c.to_pylist() for c in batch.columns)):
            parts.setdefault(number, []).append(hashes)
    for number, blobs in parts.items():
        found = np.sort(np.frombuffer(b"".join(blobs), "<u4"))
        yield pa.RecordBatch.from_pydict({"trigger": np.unique(found[1:][found[1:] == found[:-1]]).astype(np.int64) | (number << 32)})


def _sent(wanted, ranges: int):
    """The phrases with triggers that occur again, as a compressed table for each range of triggers.

    A table is sorted by trigger, so that copies of a phrase stand together and take little space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            all_texts = _texts(batch)
            for begin, end in slices(all_texts, _SENT):
                texts, ids, keys = all_texts[begin:end], *(batch.column(c).to_numpy()[begin:end] for c in ("doc_id", "text_key"))
                found, cut = [(np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 2)], []
                for a, b in slices(texts):
                    trigger, owner, first, last = phrases(texts[a:b])
                    keep = wanted.value.holds(trigger >> np.uint64(24))
                    trigger, owner, first, last = trigger[keep], owner[keep] + a, first[keep], last[keep]
                    cut += [texts[t][i : j + LENGTH] for t, i, j in zip(owner.tolist(), first.tolist(), last.tolist())]
                    found.append((trigger, owner, first))
                trigger, owner, first = (np.concatenate(x) for x in zip(*found))
                number = (trigger >> np.uint64(32)) % np.uint64(ranges)
                order = np.lexsort((trigger, number))
                table = pa.record_batch([pa.array(cut, pa.binary()), pa.array(ids[owner]), pa.array(keys[owner]), pa.array(first.astype(np.int32))], schema=_PHRASES).take(pa.array(order))
                numbers, starts = np.unique(number[order], return_index=True)
                for n, a, b in zip(numbers.tolist(), starts, np.append(starts[1:], len(order))):
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, _PHRASES, options=options) as out:
                        out.write_batch(pa.concat_batches([table.slice(a, b - a)]))
                    yield pa.RecordBatch.from_pydict({"range": pa.array([n], pa.int32()), "phrases": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    return run


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of phrases whose 50-byte strings also start in a smaller document, range by range."""
    parts: dict[int, list[bytes]] = {}
    for batch in batches:
        for number, sent in zip(*(c.to_pylist() for c in batch.columns)):
            parts.setdefault(number, []).append(sent)
    while parts:
        _, sent = parts.popitem()
        yield from _again(pa.concat_tables([pa.ipc.open_stream(part).read_all() for part in sent]))


def suffix_ranks(data: bytes) -> np.ndarray:
    """For each place of `data` the rank of the suffix there, by its first 50 bytes only; equal ones share a rank.

    Suffixes are sorted by 8 bytes, then by twice as many from the ranks so far; those
    that stand alone already are left out of later rounds.
    """
    grams = _qgrams(data + bytes(LENGTH)).byteswap()[: len(data) + 1]
    order = np.argsort(grams)
    head = np.append(True, grams[order][1:] != grams[order][:-1])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.flatnonzero(head)[np.cumsum(head) - 1]
    for step in (8, 16, LENGTH - 32):
        order = order[~(head & np.append(head[1:], True))]
        key = rank[order] << 32 | rank[np.minimum(order + step, len(data))]
        sort = np.argsort(key)
        order, key = order[sort], key[sort]
        head, group = np.append(True, key[1:] != key[:-1])[: len(key)], key >> 32
        first = np.flatnonzero(head)
        start = np.searchsorted(group, group[first])  # where the group of the round before begins
        rank[order] = np.repeat(group[first] + first - start, np.diff(np.append(first, len(key))))
    return rank[:-1]


def _again(table: pa.Table, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The parts of each place of the parse that an earlier document holds too, about `most` bytes of phrases at a time."""
    parse = table["phrase"].combine_chunks().dictionary_encode()
    number, phrases = parse.indices.to_numpy(), parse.dictionary.to_pylist()
    doc, key, start = (table[c].to_numpy() for c in ("doc_id", "text_key", "start"))
    size = np.array([len(p) for p in phrases])
    begin, count = np.cumsum(size) - size, size - LENGTH + 1
    earliest = np.full(len(size), np.iinfo(np.int64).max)
    np.minimum.at(earliest, number, doc)
    rank = suffix_ranks(b"".join(phrases))
    del phrases, parse
    origin = np.full(len(rank), np.iinfo(np.int64).max)
    suffix = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
    np.minimum.at(origin, rank[suffix], np.repeat(earliest, count))
    cuts = np.flatnonzero(np.diff(np.cumsum(count[number]) // most)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(number)]):
        n = count[number[a:b]]
        row = np.repeat(np.arange(a, b), n)
        place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        again = doc[row] > origin[rank[begin[number[row]] + place]]
        begins = again & np.append(True, ~again[:-1] | (place[1:] == 0))
        ends = again & np.append(~again[1:] | (place[1:] == 0), True)
        at = row[begins]
        columns = [doc[at], key[at], start[at] + place[begins], start[at] + place[ends] + LENGTH]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64 if i < 1 else np.int32)) for i, c in enumerate(columns)], names=["doc_id", "text_key", "first", "last"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the covered places of each text, and take them out."""
    kinds = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "removed": pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])), "kept": pa.binary()}
    for batch in batches:
        rows = []
        for doc_id, text, places in zip(batch.column("doc_id").to_pylist(), _texts(batch), batch.column("places").to_pylist()):
            removed, kept, at = [], [], 0
            for place in sorted(places or [], key=lambda p: p["first"]):
                if removed and place["first"] <= at:
                    at = max(at, place["last"])
                    removed[-1]["length"] = at - removed[-1]["start"]
                else:
                    kept.append(text[at : place["first"]])
                    removed.append({"start": place["first"], "length": place["last"] - place["first"]})
                    at = place["last"]
            rows.append((doc_id, len(text), removed, b"".join([*kept, text[at:]])))
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def without_repeated_strings(docs: DataFrame, bits: int = 26, range_bytes: int = 1 << 21) -> DataFrame:
    """Cut from each text every 50-byte string that also starts in a document with a smaller doc_id.

    Returns a row for each row of `docs` (doc_id, text): doc_id, n_bytes of the text in
    UTF-8, the `removed` spans (start and length in bytes) and the `kept` bytes. Strings
    are judged on the whole input, overlaps count, and no string spans two documents.
    Null texts count as empty. Rows without a doc_id keep everything and cut nothing
    elsewhere; rows that share one cut nothing from each other. The set of repeated
    triggers is sent to tasks as a bitmap of 2**bits bits; if a corpus outgrows it, more
    phrases are compared than need be, with the same result. There is a range of triggers
    for every `range_bytes` of text; a task works on one range at a time.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.hash("text").alias("text_key"))
    known = docs.where("doc_id IS NOT NULL")
    triggers = known.select("text").mapInArrow(_triggers, "range int, hashes binary").repartition("range").mapInArrow(_repeated, "trigger long")
    wanted = docs.sparkSession.sparkContext.broadcast(HashFilter(triggers, bits))
    ranges = 1 + (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // range_bytes
    covered = known.mapInArrow(_sent(wanted, ranges), "range int, phrases binary").repartition("range").mapInArrow(_covered, _COVERED)
    places = saved(covered.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("places")), "places")
    touched = docs.sparkSession.sparkContext.broadcast(HashFilter(places.select(F.col("doc_id"))))

    @F.pandas_udf("boolean")
    def may_be_cut(ids: pd.Series) -> pd.Series:
        return pd.Series(touched.value.holds(ids.fillna(-1).to_numpy(np.int64).view(np.uint64)))

    # Only texts with something to cut travel to meet their places.
    docs = docs.withColumn("cut", may_be_cut("doc_id"))
    cut = docs.where("cut").join(places, ["doc_id", "text_key"], "left").select("doc_id", "text", "places")
    whole = docs.where("NOT cut").select("doc_id", "text", F.lit(None).cast(places.schema["places"].dataType).alias("places"))
    return cut.unionByName(whole).mapInArrow(_cut, "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary")

"""Exact duplicates by Grace hashing: partition by hash until a bucket's distinct texts fit in a table."""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FAN_OUT = 16
_GROUPS = "content binary, keep_id long, group_size long"


class ContentTable:
    """Open-addressing table from complete contents to (smallest id, number of rows)."""

    def __init__(self):
        self.slots: list[list | None] = [None] * 64
        self.used = self.size = 0

    def add(self, content: bytes, keep_id: int | None, count: int) -> None:
        place = self._find(content)
        entry = self.slots[place]
        if entry is None:
            self.slots[place] = [content, keep_id, count]
            self.used += 1
            self.size += len(content) + 200
            if 2 * self.used > len(self.slots):
                old, self.slots = self.slots, [None] * (2 * len(self.slots))
                for kept in filter(None, old):
                    self.slots[self._find(kept[0])] = kept
        else:
            entry[1] = min((i for i in (entry[1], keep_id) if i is not None), default=None)
            entry[2] += count

    def _find(self, content: bytes) -> int:
        place = xxhash.xxh3_64_intdigest(content) & (len(self.slots) - 1)
        while (entry := self.slots[place]) is not None and entry[0] != content:
            place = (place + 1) & (len(self.slots) - 1)
        return place

    def rows(self) -> Iterator[tuple]:
        return (tuple(entry) for entry in self.slots if entry is not None)


def grouped(records: Iterable[tuple], budget: int, level: int = 0) -> Iterator[tuple]:
    """One (content, smallest id, count) for each distinct content of the records.

    Records are (content, id, count). When the distinct contents outgrow `budget` bytes,
    the table and all further records go to spill files by another hash for each level,
    and each file is grouped by itself. The files are private to the task and vanish
    when they are closed.
    """
    table, records = ContentTable(), iter(records)
    for record in records:
        table.add(*record)
        if table.size > budget and table.used > 1:
            break
    else:
        yield from table.rows()
        return
    files = [tempfile.TemporaryFile() for _ in range(_FAN_OUT)]
    for part in (table.rows(), records):
        for record in part:
            pickle.dump(record, files[xxhash.xxh3_64_intdigest(record[0], seed=level + 1) % _FAN_OUT])
    del table
    for file in files:
        file.seek(0)
        yield from grouped(_read(file), budget, level + 1)
        file.close()


def _read(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_batches(rows: Iterable[tuple], most: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row[0])
        if size > most or len(part) >= 10_000:
            yield _batch(part)
            part, size = [], 0
    if part:
        yield _batch(part)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    content, keep, count = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(content, pa.binary()), pa.array(keep, pa.int64()), pa.array(count, pa.int64())], names=["content", "keep_id", "group_size"])


def _local(budget: int):
    """Combine equal contents within a scan task, so that a very frequent text is sent once for each table and not for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable()
        for record in _records(batches):
            table.add(*record)
            if table.size > budget:
                yield from _to_batches(table.rows())
                table = ContentTable()
        yield from _to_batches(table.rows())

    return run


def _global(budget: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _to_batches(grouped(_records(batches), budget))

    return run


def exact_groups(docs: DataFrame, budget: int = 64 << 20) -> DataFrame:
    """Group documents (doc_id, text) whose texts are equal but for the length and kind of white space.

    Returns a row for each row of `docs`, with all its columns except those named here:
    keep_id (the smallest doc_id of the equal texts), group_size, kept (whether this row
    stays) and text_sha256 of the text with every run of ASCII white space as one space.
    A null text counts as empty. Of rows with the same text and doc_id all are marked as
    kept; a null doc_id stays only where no equal text has a doc_id. `budget` bounds the
    bytes of distinct texts that a task holds in memory.
    """
    names = ("keep_id", "group_size", "kept", "text_sha256")
    docs = docs.drop(*names)
    content = F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " ")
    sent = docs.select(content.cast("binary").alias("content"), F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    groups = sent.mapInArrow(_local(budget), _GROUPS).repartition(F.xxhash64("content")).mapInArrow(_global(budget), _GROUPS)
    groups = groups.select(F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    marked = docs.withColumn("text_sha256", F.sha2(content.cast("binary"), 256)).join(groups, "text_sha256")
    return marked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))).select(*docs.columns, *names)


# The same result for the columns doc_id, keep_id, group_size, kept and text_sha256, where doc_id is unique.
EXACT_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY content)
"""

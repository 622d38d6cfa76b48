"""Draw documents that resemble a target corpus: importance resampling on hashed word runs.

Each document's weight compares how common its word runs are in the target and in the
corpus. A Gumbel draw is added to it, so that taking the highest scores is sampling
without replacement in proportion to the weights. The lowest score still drawn is found by
a distributed quickselect; only the drawn rows are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantfold.llm.store import saved
from quantfold.llm.words import slices
from quantfold.operators.ordering import numbered

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_IN_WORD = np.arange(256) >= 128
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1)]] = True
# What one byte does to a CRC-32 register of zeros.
_STEP = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)
_LONG = 64


class _ByLength:
    """Words of a byte array, the longest first, so that byte k of all words that have one is a slice."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        size = ends - starts
        self.data, self.order = data, np.argsort(-size, kind="stable")
        self.starts, self.ends = starts[self.order], ends[self.order]
        self.reach = len(size) - np.searchsorted(np.sort(size), np.arange(min(size.max(initial=0), _LONG) + 1), side="right")

    def append_to(self, crcs: np.ndarray) -> np.ndarray:
        """The CRC-32 of each string after a word has been appended to it."""
        state = ~crcs[self.order]
        for k, n in enumerate(self.reach[:_LONG]):
            state[:n] = _STEP[state[:n].astype(np.uint8) ^ self.data[self.starts[:n] + k]] ^ (state[:n] >> np.uint32(8))
        crc = ~state
        if len(self.reach) > _LONG:
            for i in range(self.reach[_LONG]):
                crc[i] = zlib.crc32(self.data[self.starts[i] + _LONG : self.ends[i]], int(crc[i]))
        found = np.empty_like(crc)
        found[self.order] = crc
        return found


def run_hashes(texts: list[bytes], longest: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 and text of every run of 1 to `longest` consecutive words, joined by one space, and each text's number of words."""
    data = _LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    n_words = np.bincount(owner, minlength=len(texts))
    place = np.arange(len(starts)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    words, crcs = _ByLength(data, starts, ends), np.zeros(len(starts), np.uint32)
    hashes, owners = [], []
    for n in range(longest):
        if n:  # continue the run that ended one word earlier
            crcs = np.roll(crcs, 1)
            crcs = ~(_STEP[~crcs.astype(np.uint8) ^ np.uint8(32)] ^ (~crcs >> np.uint32(8)))
        crcs = words.append_to(crcs)
        hashes.append(crcs[place >= n])
        owners.append(owner[place >= n])
    return np.concatenate(hashes), np.concatenate(owners), n_words


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket. The driver receives one number for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            texts = _texts(batch)
            for a, b in slices(texts):
                total += np.bincount(run_hashes(texts[a:b])[0] % buckets, minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    sums = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus, rounded down."""
    size = len(corpus)
    return np.floor(1000 * np.log((target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))))


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight (the sum of its runs' gains) of each row of `docs`."""
    sent = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = _texts(batch), [np.zeros((3, 0), np.int64)]
            for a, b in slices(texts):
                hashes, owner, n_words = run_hashes(texts[a:b])
                weight = np.bincount(owner, weights=sent.value[hashes % len(sent.value)], minlength=b - a)
                found.append(np.stack([n_words, np.bincount(owner, minlength=b - a), weight.astype(np.int64)]))
            columns = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def kth_key(rows: DataFrame, columns: list[str], k: int, pivots: int = 16) -> tuple[int, ...]:
    """The k-th smallest (from 1) of the keys made up of `columns`, which hold integers and no nulls.

    Quickselect over the cluster: each round takes random keys as pivots and counts the
    rows below and at each of them, which leaves only the keys between two pivots. Only
    pivots and counts reach the driver. Keys that many rows share are counted, not moved.
    """
    key = F.struct(*columns)

    def literal(values: tuple[int, ...]) -> Column:
        return F.struct(*(F.lit(v).cast("long").alias(c) for c, v in zip(columns, values)))

    salt = 0
    while True:
        picks = rows.agg(*(F.min_by(key, F.xxhash64(*columns, F.lit(salt + i))).alias(f"p{i}") for i in range(pivots))).first()
        tried, salt = sorted({tuple(p) for p in picks}), salt + pivots
        counts = rows.agg(*(F.count_if(test).alias(f"n{i}{side}") for i, p in enumerate(tried) for side, test in enumerate((key < literal(p), key <= literal(p))))).first()
        below, upto = counts[0::2], counts[1::2]
        for pivot, least, most in zip(tried, below, upto):
            if least < k <= most:
                return pivot
        i = sum(n < k for n in upto)  # the key lies between pivot i - 1 and pivot i
        if i < len(tried):
            rows = rows.where(key < literal(tried[i]))
        if i:
            rows, k = rows.where(key > literal(tried[i - 1])), k - upto[i - 1]


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Score each row of `docs` (doc_id, text) by its likeness to the texts of `target`, and rank those drawn.

    Returns doc_id, n_features, weight, score and rank. `percent` of the documents with at
    least `least_words` words are drawn (rounded down); their ranks are 1, 2, 3 ... by
    falling score, then rising doc_id, and the others have none. Null texts count as empty.
    Rows that share a doc_id draw the same chance but are ranked one by one; a missing
    doc_id comes after all others. The chance hangs on `seed` and doc_id alone, so a second
    run draws the same documents.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    chance = F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296)))
    rows = document_weights(docs, gains).withColumn("score", F.col("weight") + chance)
    rows = saved(rows.withColumns({"falling": -F.col("score"), "id": F.coalesce("doc_id", F.lit((1 << 63) - 1))}), "weights")
    able = rows.where(F.col("n_words") >= least_words)
    most = able.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not most:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = F.struct(*(F.lit(v).cast("long").alias(c) for c, v in zip(("falling", "id"), kth_key(able, ["falling", "id"], most))))
    drawn = (F.col("n_words") >= least_words) & (F.struct("falling", "id") <= last)
    # Rows that repeat the last key may be more than are wanted; the place settles which of them count.
    ranked = numbered(rows.where(drawn), ["falling", "id", "weight"], "rank").withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    return ranked.select(*columns, "rank").unionByName(rows.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of `docs` drawn by `importance_ranks`, whose options it takes; rows without a doc_id are never drawn."""
    drawn = importance_ranks(docs, target, **options).where("rank IS NOT NULL").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi")

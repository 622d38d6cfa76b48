"""Token sequences of one length: first-fit decreasing with a tournament tree, in randomised groups."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE splits a text into the parts that it encodes one by one.
_PARTS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
_END = {"<|endoftext|>": 50256}
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file, loaded once in each process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens=_END)


def encode(bpe: tiktoken.Encoding, text: str) -> bytes:
    """Ids of a text as little-endian 32-bit integers; the end mark, where a text has it, gives its own id."""
    ids = bpe.encode(text, allowed_special="all") if "<|endoftext|>" in text else bpe.encode_ordinary(text)
    return np.array(ids, "<u4").tobytes()


class Bins:
    """A tournament tree over the free space of bins: each inner node holds the most that a bin below it has left."""

    def __init__(self, count: int, space: int):
        self.leaves = 1 << max(0, count - 1).bit_length()
        self.most = [space] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take `size` from the first bin that has so much left, and return its number."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        found = node - self.leaves
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def pack(sizes: list[int], length: int, least_gap: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, size) pieces for documents of the given sizes.

    Documents are cut at every `length` ids, and what is left of each is placed by
    first-fit decreasing. Then the emptiest sequences are cut up to fill the gaps of at
    least `least_gap` ids in the others.
    """
    full = [[(d, start, length)] for d, size in enumerate(sizes) for start in range(0, size - length + 1, length)]
    rests = sorted(((size % length, d) for d, size in enumerate(sizes) if size % length), key=lambda r: (-r[0], r[1]))
    bins, mixed = Bins(len(rests), length), {}
    for size, d in rests:
        mixed.setdefault(bins.place(size), []).append((d, sizes[d] - size, size))
    gapped = sorted(mixed.values(), key=lambda pieces: -sum(p[2] for p in pieces))
    first, last = 0, len(gapped) - 1
    while first < last:
        gap = length - sum(p[2] for p in gapped[first])
        if gap < least_gap:
            first += 1
            continue
        d, start, size = gapped[last].pop()
        taken = min(gap, size)
        gapped[first].append((d, start + size - taken, taken))
        if taken < size:
            gapped[last].append((d, start, size - taken))
        if not gapped[last]:
            last -= 1
    return full + [pieces for pieces in gapped if pieces]


def _packed(path: str, length: int, end_id: int, group_tokens: int, least_gap: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(path)
        done = TaskContext.get().partitionId() << 40
        ids, texts, total = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal done
            sequences = pack([len(t) // 4 for t in texts], length, least_gap)
            for k in range(0, len(sequences), 1000):
                rows = []
                for number, pieces in enumerate(sequences[k : k + 1000], done + k):
                    offset = 0
                    for d, start, size in pieces:
                        rows.append((ids[d], start, size, len(texts[d]) // 4, number, offset, texts[d][4 * start : 4 * (start + size)]))
                        offset += size
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if i == 6 else pa.int64()) for i, c in enumerate(zip(*rows))],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )
            done += len(sequences)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids.append(doc_id)
                texts.append(encode(bpe, text or "") + end)
                total += len(texts[-1]) // 4
                if total >= group_tokens:
                    yield from flush()
                    ids, texts, total = [], [], 0
        yield from flush()

    return run


def packed_sequences(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1, group_tokens: int = 4_000_000, least_gap: int = 32) -> DataFrame:
    """Pack documents (doc_id, text) into training sequences of at most `length` tokens.

    Returns one row for each piece of a document: doc_id, start (ids of its document
    before it), length, doc_tokens, sequence_id, offset in the sequence and the ids as
    little-endian 32-bit integers. Each document ends with `end_id`; a null or empty text
    gives that id alone. Rows that share a doc_id or have none are packed like any other.
    `vocabulary` is a rank file of a byte-level BPE. Groups are drawn by a hash of the
    document and hold about `group_tokens` ids, which bounds a task's memory; the order
    in a group is fixed, so a task that runs again gives the same sequences.
    """
    order = F.xxhash64("doc_id", F.lit("pack"))
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartition(F.xxhash64("doc_id", "text"))
    return dealt.sortWithinPartitions(order, F.xxhash64("text")).mapInArrow(_packed(vocabulary, length, end_id, group_tokens, least_gap), _PIECES)


def default_vocabulary() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

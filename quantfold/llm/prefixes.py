"""Shared beginnings of conversations as a prefix trie, found by peeling turns off the end.

A conversation is its path: 16 bytes for each turn, 12 of a hash and 4 for its number of
words. From the greatest depth upwards, conversations that end at a depth join the nodes
that survive from below; equal paths become one node, whose last turn is then stripped to
find its parent. Paths are sorted first, so each task peels a stretch of neighbouring ones.
Nodes on the two edges of a stretch may go on in the next one. They are left open and
peeled again, in a table that shrinks with every pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.llm.store import saved

_UNIT = 16
_NONE = np.iinfo(np.int64).max
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PEELED = pa.schema(
    [("kind", pa.string()), ("path", pa.binary()), ("key", pa.binary()), ("parent_key", pa.binary()), ("ends", pa.string())]
    + [(name, pa.int64()) for name in ("depth", "conv_id", "parent_conv_id", *_SUMS)]
)
_PEELED_SQL = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else f.type}" for f in _PEELED)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) of every conversation of `turns` (conv_id, turn, role, text), and of those of `conversations` (conv_id) without turns."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    unit = F.concat(
        F.substring(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")), 1, 24),
        F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))), 8, "0"),
    )
    rows = turns.select("conv_id", F.when(F.lit(True), F.struct(F.col("turn").cast("long").alias("turn"), unit.alias("unit"))).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    units = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["unit"])
    paths = rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(units.alias("units"))
    return paths.select("conv_id", F.unhex(F.array_join("units", "")).alias("path"))


def _shared(paths: list[bytes]) -> np.ndarray:
    """How many turns each path shares with the one before it; -1 for the first."""
    found, before = np.full(len(paths), -1), np.zeros(0, np.uint64)
    for i, path in enumerate(paths):
        units = np.frombuffer(path, np.uint64)
        size = min(len(units), len(before))
        differ = units[:size] != before[:size]
        if i:
            found[i] = (int(differ.argmax()) if differ.any() else size) // 2
        before = units
    return found


def _ends(paths: list[bytes], ids: np.ndarray, same: np.ndarray, whole: bool) -> tuple[dict[int, str], list[dict]]:
    """Digest of the ids of conversations that end at each path, by its first row, and what has to be joined to other stretches."""
    first = np.flatnonzero(~same)
    digests, open_ends = {}, []
    for a, b in zip(first.tolist(), [*first[1:].tolist(), len(paths)]):
        text = ",".join(map(str, ids[a:b].tolist()))
        if whole or a > 0 and not paths[-1].startswith(paths[a]):
            digests[a] = hashlib.sha256(text.encode()).hexdigest()
        else:
            open_ends.append({"kind": "ends", "key": _key(paths[a]), "conv_id": int(ids[a]), "ends": text})
    return digests, open_ends


def _key(path: bytes) -> bytes:
    return xxhash.xxh3_128_digest(path)


def peel(table: pa.Table, whole: bool, conversations: bool) -> Iterator[pa.RecordBatch]:
    """The nodes of a stretch of sorted paths, and what is left open at its edges unless it is the `whole` table."""
    paths = table["path"].to_pylist()
    conv, *sums = (table[c].to_numpy().copy() for c in ("conv_id", *_SUMS))
    sums = np.stack(sums)
    depth, shared = np.array([len(p) // _UNIT for p in paths]), _shared(paths)
    words = np.frombuffer(b"".join(paths), ">u4")[3::4].astype(np.int64)
    before = np.cumsum(depth) - depth
    digests, rest = _ends(paths, conv, (shared == depth) & (np.roll(depth, 1) == depth), whole) if conversations else ({}, [])
    by_depth = np.argsort(-depth, kind="stable")
    bounds = np.searchsorted(-depth[by_depth], -np.arange(-1, depth.max() + 1))
    nodes = at = np.zeros(0, np.int64)
    below: dict[str, list | np.ndarray] = {}
    for d in range(int(depth.max()), -1, -1):
        at = np.sort(np.concatenate([at, by_depth[bounds[d + 1] : bounds[d]]]))
        head = shared[at] < d
        first, group = np.flatnonzero(head), np.cumsum(head) - 1
        conv[at[first]], sums[:, at[first]] = np.minimum.reduceat(conv[at], first), np.add.reduceat(sums[:, at], first, axis=1)
        of = group[np.searchsorted(at, nodes)]
        at = at[first]
        is_open = np.zeros(len(at), bool)
        if not whole:
            is_open = at == 0
            is_open[-1] |= depth[-1] >= d
        if len(nodes):
            parents = {int(g): _key(paths[at[g]][: d * _UNIT]) for g in np.flatnonzero(is_open)}
            below["parent_conv_id"] = pa.array(conv[at[of]], mask=is_open[of])
            below["parent_key"] = [parents.get(g) for g in of.tolist()]
            yield _batch(below)
        for i in at[is_open].tolist():
            if sums[:, i].any():
                rest.append({"kind": "open", "path": paths[i][: d * _UNIT], "conv_id": int(conv[i]), **dict(zip(_SUMS, sums[:, i].tolist()))})
        conv[at[is_open]], sums[:, at[is_open]] = _NONE, 0
        nodes = at[~is_open]
        sums[2, nodes] = np.maximum(sums[2, nodes], 1)
        if d:
            sums[3, nodes] += (sums[0, nodes] - 1) * words[before[nodes] + d - 1]
        below = {"kind": ["node"] * len(nodes), "depth": np.full(len(nodes), d), "conv_id": conv[nodes], **dict(zip(_SUMS, sums[:, nodes]))}
        if conversations:
            below["ends"] = [digests[i] if depth[i] == d else _NO_ENDS for i in nodes.tolist()]
        else:
            below["key"] = [_key(paths[i][: d * _UNIT]) for i in nodes.tolist()]
        sums[1, nodes] = 1  # to its parent, a node is one child
    if len(nodes):
        yield _batch(below)
    yield pa.RecordBatch.from_pylist(rest, _PEELED)


_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _batch(columns: dict) -> pa.RecordBatch:
    size = len(columns["kind"])
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in _PEELED], schema=_PEELED)


def _peeled(most: int, whole: bool, conversations: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held, size = [*held, batch], size + len(batch)
            if size >= most and not whole:
                yield from peel(pa.Table.from_batches(held), whole, conversations)
                held, size = [], 0
        if size:
            yield from peel(pa.Table.from_batches(held), whole, conversations)

    return run


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest of all ids of a key, whose parts follow one another in order."""
    key = digest = None
    for batch in batches:
        done = []
        for this, ids in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if this != key:
                done += [(key, digest.hexdigest())] if digest else []
                key, digest = this, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], names=["key", "ends"])
    if digest:
        yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends": [digest.hexdigest()]})


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, most: int = 10_000) -> DataFrame:
    """Every distinct beginning of the conversations in `turns` (conv_id, turn, role, text), with what it would save to store it once.

    Returns for each node, from the textless root down: conv_id, the smallest member;
    depth in turns; parent_conv_id (null for the root); n_convs; n_children; n_leaves below
    or at it; saved_tokens, the words that members beyond the first repeat in its subtree;
    and ends_sha256, a digest of the ids of conversations that end there. Turns follow one
    another by turn, missing ones first, and those of equal turn by a hash. Null roles and
    texts count as empty. `conversations` (conv_id) may name further ones that have no
    turns. Rows without a conv_id are left out; an empty table has no root. A task peels
    about `most` paths at a time.
    """
    paths = conversation_paths(turns, conversations).withColumns({c: F.lit(int(c == "n_convs")).cast("long") for c in _SUMS})
    left, passes = saved(paths, "paths"), []
    while not passes or not whole:
        whole = left.count() <= most
        order = left.coalesce(1) if whole else left.repartitionByRange("path", "conv_id")
        peeled = order.select("path", "conv_id", *_SUMS).sortWithinPartitions("path", "conv_id").mapInArrow(_peeled(most, whole, not passes), _PEELED_SQL)
        passes.append(saved(peeled, "peeled"))
        left, most = passes[-1].where("kind = 'open'"), 4 * most
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, F.col("ends").alias("ends_sha256")]
    nodes = passes[0].where("kind = 'node'")
    if len(passes) == 1:
        return nodes.select(*columns)
    late = passes[1]
    for found in passes[2:]:
        late = late.unionByName(found)
    late = late.where("kind = 'node'")
    ends = passes[0].where("kind = 'ends'").select("key", "conv_id", "ends").repartition("key").sortWithinPartitions("key", "conv_id")
    late = late.drop("ends").join(ends.select("key", "ends").mapInArrow(_joined_ends, "key binary, ends string"), "key", "left").fillna(_NO_ENDS, "ends")
    late = saved(late, "late-nodes")
    # Few nodes wait for their parent's smallest member: those whose parent spans several stretches.
    waiting = nodes.unionByName(late.select(*nodes.columns)).where("parent_key IS NOT NULL").drop("parent_conv_id")
    parents = late.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    settled = nodes.unionByName(late.select(*nodes.columns)).where("parent_key IS NULL")
    return settled.select(*columns).unionByName(waiting.join(parents, "parent_key").select(*columns))

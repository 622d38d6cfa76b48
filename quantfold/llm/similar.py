"""Near-duplicate documents: an exact Jaccard join on word shingles with token-combination prefixes.

Two texts whose shingle sets have a Jaccard similarity of at least t share at least
ceil(t n) of the n shingles of either. So, in any order common to all texts, the first
n - ceil(t n) + 1 shingles of two such texts (their prefixes) have one in common.

1. Screening. Every text's prefix, extended by a tenth of its shingles, is compared by
   shingle. The longer prefix demands more shared shingles, which most texts lack; they
   have no link and go no further.
2. Signatures. Rare shingles come first in the order and count as signatures by
   themselves. Frequent ones count only in pairs, within small classes; a class then
   proves one shared shingle less, so that prefixes reach further in return.
3. Verification. Within a signature, each text is first compared with one hub text.
   Then only texts of still different groups are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.llm.components import connected_components
from quantfold.llm.store import HashFilter, saved
from quantfold.llm.words import mix, shingle_sets

_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_SCREEN = "doc_id long, node long, n_shingles int, token long, hits int"


def _missing(n, percent: int):
    """How many of n shingles a similar text may lack."""
    return n - -(-percent * n // 100)


def _node(tokens: np.ndarray) -> np.uint64:
    """One hash for a whole set."""
    return mix(mix(tokens).sum(keepdims=True) + np.uint64(len(tokens)))[0]


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _prefixes(percent: int, width: int):
    """Per batch: a row for each text, and one for each distinct (shingle, set) of the extended prefixes.

    A shingle that several sets of the batch hold is counted here and sent on once, without
    a set, so that very common ones give one row for each batch and not for each text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, parts, seen = [], [], [], set()
            for tokens in shingle_sets(_texts(batch), width):
                node, n = _node(tokens), len(tokens)
                nodes.append(node)
                sizes.append(n)
                if n and node not in seen:
                    seen.add(node)
                    parts.append((node, tokens[: _missing(n, percent) + 1 + n // 10]))
            token = np.concatenate([np.zeros(0, np.uint64), *(t for _, t in parts)])
            node = np.repeat(np.array([k for k, _ in parts], np.uint64), [len(t) for _, t in parts])
            order = np.argsort(token)
            token, node = token[order], node[order]
            first = np.append(True, token[1:] != token[:-1])[: len(token)]
            last = np.append(first[1:], True)[: len(token)]
            alone = first & last
            shared, counts = np.unique(node[~alone], return_counts=True)
            n, s, a, f = len(nodes), len(shared), int(alone.sum()), int((first & ~last).sum())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([batch.column("doc_id").cast(pa.int64()), pa.nulls(s + a + f, pa.int64())]),
                    pa.concat_arrays([pa.array(np.concatenate([np.array(nodes, np.uint64), shared, node[alone]]).view(np.int64)), pa.nulls(f, pa.int64())]),
                    pa.concat_arrays([pa.array(np.array(sizes, np.int32)), pa.nulls(s + a + f, pa.int32())]),
                    pa.concat_arrays([pa.nulls(n + s, pa.int64()), pa.array(np.concatenate([token[alone], token[first & ~last]]).view(np.int64))]),
                    pa.array(np.concatenate([np.zeros(n), counts, np.zeros(a + f)]).astype(np.int32)),
                ],
                names=["doc_id", "node", "n_shingles", "token", "hits"],
            )

    return run


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over all rows of the shingles that one task holds: how many of each set's shingles another set has too."""
    tokens, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in batches:
        sent = pc.is_valid(batch.column("token"))
        yield batch.filter(pc.invert(sent))
        batch = batch.filter(sent)
        tokens.append(batch.column("token").to_numpy())
        nodes.append(batch.column("node").fill_null(0).to_numpy(zero_copy_only=False))
    token, node = np.concatenate(tokens), np.concatenate(nodes)
    order = np.lexsort((node, token))
    token, node = token[order], node[order]
    starts = np.flatnonzero(np.append(True, token[1:] != token[:-1])[: len(token)])
    ends = np.append(starts[1:], len(token))
    several = node[starts] != node[ends - 1] if len(token) else np.zeros(0, bool)
    several |= (ends - starts > 1) & (node[starts] == 0) if len(token) else several
    hit = node[np.repeat(several, ends - starts)]
    node, hits = np.unique(hit[hit != 0], return_counts=True)
    n = len(node)
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(n, pa.int64()), pa.array(node), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64()), pa.array(hits.astype(np.int32))],
        names=["doc_id", "node", "n_shingles", "token", "hits"],
    )


def _sets_of(wanted, width: int):
    """The whole shingle sets of the texts whose set is wanted, once for each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for tokens in shingle_sets(_texts(batch), width):
                if len(tokens):
                    node = _node(tokens)
                    if wanted.value.holds(np.array([node]))[0]:
                        found[int(node.view(np.int64))] = tokens.view(np.int64)
            values = pa.array(np.concatenate([np.zeros(0, np.int64), *found.values()]))
            bounds = np.cumsum([0, *map(len, found.values())]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.ListArray.from_arrays(bounds, values)], names=["node", "tokens"])

    return run


def _signatures(tokens: np.ndarray, frequent: np.ndarray, percent: int, size_class: int) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of a set among sets whose smaller one has 2**size_class shingles or more, up to twice as many.

    Beside each signature stands how many of the set's shingles another set must lack if
    this is the first signature, in the common order, that the two share.
    """
    need = _missing(len(tokens), percent) + 1
    tag = _FACTORS[size_class]
    if size_class < 5:
        return mix(tokens[:need] + tag), np.arange(need)
    rare, common = tokens[~frequent], tokens[frequent]
    found, lacks = [mix(rare[:need] + tag)], [np.arange(min(need, len(rare)))]
    need -= len(rare)
    if need > 0:
        group = (common >> np.uint64(20)) & np.uint64((1 << (size_class - 3)) - 1)
        order = np.argsort(group, kind="stable")
        again = np.ones(len(common), int)  # all but the first of each class prove a shared shingle
        again[order[np.append(True, group[order][1:] != group[order][:-1])]] = 0
        proven = np.cumsum(again)
        reach = np.searchsorted(proven, need) + 1
        order = order[order < reach]
        group = group[order]
        for step in range(1, reach):
            same = np.flatnonzero(group[step:] == group[:-step])
            if not len(same):
                break
            first, last = order[same], order[same + step]
            found.append(mix(common[last] * _FACTORS[63] + mix(common[first]) + tag))
            lacks.append(len(rare) + proven[last] - 1)
    return np.concatenate(found), np.concatenate(lacks)


def _index(frequent, percent: int):
    """(signature, node, n, lacks, own) rows of stored sets, for each size class in which a similar set can meet them.

    `own` is the share of shingles, in thousandths, that are not frequent. The text from which
    copies were made has the least of them, which makes it the best hub to compare them with.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
            common = frequent.value.holds(values)
            per_set, found = [], []
            for node, a, b in zip(batch.column("node").to_pylist(), bounds[:-1], bounds[1:]):
                n = int(b - a)
                for size_class in {n.bit_length(), (n - _missing(n, percent)).bit_length()}:
                    found.append(_signatures(values[a:b], common[a:b], percent, size_class - 1))
                    per_set.append((len(found[-1][0]), node, n, 1000 * int((~common[a:b]).sum()) // n))
            if found:
                counts, node, size, own = np.array(per_set, np.int64).T
                sigs, lacks = (np.concatenate(x) for x in zip(*found))
                columns = [sigs.view(np.int64), node.repeat(counts), size.repeat(counts).astype(np.int32), lacks.astype(np.int32), own.repeat(counts).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["sig", "node", "n", "lacks", "own"])

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left, right = (sets.select(F.col("node").alias(x), F.col("tokens").alias(f"{x}_tokens")) for x in "ab")
    shared = pairs.join(left, "a").join(right, "b").select(
        "a", "b", (F.size("a_tokens") + F.size("b_tokens")).alias("total"), F.size(F.array_intersect("a_tokens", "b_tokens")).alias("both")
    )
    return shared.where(F.col("both") * 100 >= (F.col("total") - F.col("both")) * percent).select("a", "b")


def similar_documents(docs: DataFrame, percent: int = 75, width: int = 5, frequent: int = 16) -> DataFrame:
    """Group documents (doc_id, text) that a chain of similar texts connects.

    Returns a row for each row of `docs`: doc_id, n_shingles (distinct runs of `width`
    words; a shorter text counts as one run) and component_id, the smallest doc_id that
    links reach. Null texts and texts without words have no shingles and no links, so
    they stay alone, however many there are. Rows that share a doc_id are separate rows
    with their own texts; a null doc_id stays null and never names a group that has
    another one. Further columns of `docs` are not read. A shingle is `frequent` when
    more than so many of the screened texts hold it.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    spread = F.coalesce("token", F.xxhash64("doc_id", "node"))
    rows = saved(docs.mapInArrow(_prefixes(percent, width), _SCREEN).repartition(spread).mapInArrow(_count_shared, _SCREEN).drop("token"), "screened")

    size = F.max("n_shingles")
    least = F.floor(F.ceil(size * percent / 100) / 10) + 1
    likely = rows.groupBy("node").agg(F.sum("hits").alias("hits"), least.alias("least")).where("hits >= least").select("node")
    wanted = spark.sparkContext.broadcast(HashFilter(likely))
    sets = docs.select("text").mapInArrow(_sets_of(wanted, width), "node long, tokens array<long>")
    sets = saved(sets.groupBy("node").agg(F.first("tokens").alias("tokens")), "sets")

    common = sets.select(F.explode("tokens").alias("token")).groupBy("token").count().where(F.col("count") > frequent).select("token")
    index = sets.mapInArrow(_index(spark.sparkContext.broadcast(HashFilter(common)), percent), "sig long, node long, n int, lacks int, own int")
    hubs = index.groupBy("sig").agg(F.min_by("node", F.struct("own", "node")).alias("hub"), F.min("node").alias("first"), F.max("node").alias("last"))
    buckets = saved(index.join(hubs.where("first < last").select("sig", "hub"), "sig").drop("own"), "buckets")

    votes = buckets.where("node != hub").groupBy("node", "hub").count()
    star = votes.groupBy(F.col("node").alias("a")).agg(F.max_by("hub", F.struct("count", "hub")).alias("b"))
    links = saved(_verified(star, sets, percent), "links")
    groups = connected_components(links)

    placed = buckets.drop("hub").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = placed.groupBy("sig").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y").select("sig")
    placed = placed.join(split, "sig")
    a, b = placed.alias("a"), placed.alias("b")
    # A similar pair of n and m shingles shares at least t (n + m) / (1 + t) of them.
    least = F.ceil((F.col("a.n") + F.col("b.n")) * percent / (100 + percent))
    enough = (F.col("a.n") - F.col("a.lacks") >= least) & (F.col("b.n") - F.col("b.lacks") >= least)
    apart = a.join(b, (F.col("a.sig") == F.col("b.sig")) & (F.col("a.root") < F.col("b.root")) & enough)
    apart = apart.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    links = links.unionByName(_verified(apart, sets, percent))

    texts = rows.where("n_shingles IS NOT NULL")
    roots = texts.join(connected_components(links), "node", "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).alias("root")
    )
    roots = saved(roots, "roots")
    names = roots.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return roots.join(names, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))

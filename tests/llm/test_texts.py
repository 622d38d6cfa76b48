"""Text jobs on small rows that the tests make up, against plain Python versions."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantfold.llm.archives import archived_pages, payload_digest
from quantfold.llm.chat import conversation_digests, escape, formatted_turns, unescape
from quantfold.llm.components import connected_components
from quantfold.llm.exact import EXACT_GROUPS_SQL, exact_groups, grouped
from quantfold.llm.language import predicted_languages
from quantfold.llm.leaks import benchmark_leaks, edit_distance_within
from quantfold.llm.packing import default_vocabulary, pack, packed_sequences
from quantfold.llm.passages import without_repeated_units
from quantfold.llm.repeats import suffix_ranks, without_repeated_strings
from quantfold.llm.similar import similar_documents
from quantfold.llm.toxicity import toxicity_scores

DOCS = "doc_id long, text string, keep_id string, leaks int, score string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies with few, some and many changed words, shared passages, and odd rows."""
    rng = random.Random(5)
    found = [None, "", " \t\n", "one", "One", "a b c", "a b c d e f", "x " * 3000, "é" * 60]
    shared = " ".join(words(rng, 60))
    for _ in range(12):
        base = words(rng, rng.choice([8, 40, 150, 600]))
        found.append(" ".join(base))
        for changes in (0, 1, 2, 3, 5, 8):
            copy = list(base)
            for place in rng.sample(range(len(copy)), min(changes, len(copy))):
                copy[place] = words(rng, 1)[0]
            found.append(" ".join(copy).upper() if changes == 1 else "  ".join(copy))
    found += [f"{' '.join(words(rng, 70))} {shared} {' '.join(words(rng, 5))}" for _ in range(30)]
    return [(7 * i % 1009, text) for i, text in enumerate(found)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts], DOCS).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_similar_documents_match_all_pairs(docs, no_docs, texts):
    sets = {}
    for i, text in texts:
        parts = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[i] = {tuple(parts[k : k + 5]) for k in range(max(1, len(parts) - 4))} if parts else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs, frequent=3).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert similar_documents(no_docs).count() == 0


def test_chains_keep_one_root(spark):
    rng = random.Random(5)
    several = [rng.sample(range(100 * n, 101 * n), n) for n in range(5, 51, 5)]
    for chains in ([[1, 4, 3, 5, 2]], several):
        links = [link for chain in chains for link in zip(chain, chain[1:])]
        found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
        assert sorted(map(tuple, found)) == sorted((node, min(chain)) for chain in chains for node in chain)


def test_exact_groups_match_sql_and_spill(spark, docs, no_docs, texts):
    duckdb = pytest.importorskip("duckdb")
    documents = docs.select("doc_id", "text").toPandas()
    want = duckdb.sql(EXACT_GROUPS_SQL).fetchall()
    got = exact_groups(docs, budget=3000).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(want) and len(documents) == len(got)
    assert exact_groups(no_docs).count() == 0
    records = [(str(i % 50).encode() * 20, i, 1) for i in range(500)]
    assert sorted(grouped(records, 900)) == sorted((str(i).encode() * 20, i, 10) for i in range(50))


def test_repeated_strings_match_byte_by_byte(docs, no_docs, texts):
    first: dict[bytes, int] = {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k : k + 50], i)
    for row in without_repeated_strings(docs).collect():
        data = (dict(texts)[row["doc_id"]] or "").encode()
        covered = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < row["doc_id"]:
                covered[k : k + 50] = b"\1" * 50
        assert bytes(row["kept"]) == bytes(b for b, c in zip(data, covered) if not c)
        assert sum(s["length"] for s in row["removed"]) == sum(covered)
        assert len(row["removed"]) == len([run for run in bytes(covered).split(b"\0") if run])
    assert without_repeated_strings(no_docs).count() == 0


def test_packed_sequences_hold_every_id_once(docs, no_docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packed_sequences(docs, default_vocabulary(), length=256).toPandas()
    for i, text in texts:
        pieces = rows[rows.doc_id == i].sort_values("start")
        assert b"".join(pieces.ids) == np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert list(pieces.offset) == [0, *pieces.length.cumsum()][:-1] and pieces.length.sum() <= 256
    assert packed_sequences(no_docs, default_vocabulary()).count() == 0
    assert pack([], 8, 1) == [] and [sum(p[2] for p in s) for s in pack([5, 5, 5, 1], 8, 1)] == [8, 8]


def test_leaks_with_edits_and_none_in_clean_texts(spark, docs, no_docs):
    rng = random.Random(8)
    passage = " ".join(words(rng, 30))
    changed = passage[:40] + "#" + passage[41:90] + passage[92:]
    half = passage[: len(passage) // 2]
    rows = [(1, f"before {passage.upper()} after"), (2, f"{'pad ' * 50}{changed}\n"), (3, half), (4, None), (5, passage)]
    benchmark = spark.createDataFrame([(9, passage), (8, None), (7, "short")], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {r["doc_id"]: [tuple(x) for x in r["leaks"]] for r in found.collect()} == {1: [(9, 0)], 2: [(9, 3)], 3: [], 4: [], 5: [(9, 0)]}
    assert benchmark_leaks(docs, benchmark.limit(0)).where(F.size("leaks") > 0).count() == 0
    assert benchmark_leaks(no_docs, benchmark).count() == 0
    assert edit_distance_within(b"abcdef", b"xxabXdefxx", 0, 6) == 1


def test_repeated_sentences_stay_in_the_earliest_document(spark, no_docs):
    line = "this line stands in several of the texts."
    rows = [(5, f"Own words come here first. {line}\nand a last one"), (2, f"{line} Yes."), (9, line.upper()), (None, line), (3, None), (4, "Yes.")]
    got = {r["doc_id"]: (r["text"], r["removed"][0]["kept_doc_id"]) for r in without_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {5: ("Own words come here first.\nand a last one", 2), 9: ("", 2)}
    assert without_repeated_units(no_docs).count() == 0


def test_repeated_lists_and_short_sentences_are_cut(spark):
    menu = "Soup\nFresh bread\nFish\nRice\nTea\nCake"
    rows = [(1, menu), (2, menu), (3, f"Today we serve all of this.\n{menu}\nEnjoy"), (4, "Fish\nRice"), (5, "Ha. " * 12), (6, "No. We all went home early that day. Yes."), (7, "No. We all went home early that day. Yes.")]
    got = {r["doc_id"]: r["text"].split() for r in without_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {2: [], 3: "Today we serve all of this. Enjoy".split(), 5: ["Ha."] * 5, 7: []}


def test_chat_turns_come_back_from_their_ids(spark):
    # Made up: texts that spell marks, with and without the escape.
    odd = ["<|end|>", "<\\|turn|>", "</s>[INST] ok", "", None, "é <|text|><|endoftext|>"]
    rows = [(c, t, "assistant" if t % 2 else "user", odd[(c + t) % 6]) for c in range(6) for t in range(5)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    for row in conversation_digests(formatted_turns(table, default_vocabulary()), default_vocabulary()).collect():
        turns = [(r, t or "") for c, _, r, t in rows if c == row["conv_id"]]
        counted = "".join(t for r, t in turns if r == "assistant")
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (5, len(counted), hashlib.sha256(counted.encode()).hexdigest())
    assert all(unescape(escape(t)) == t and "<|" not in escape(t) for t in odd if t)
    assert conversation_digests(formatted_turns(table.limit(0), default_vocabulary()), default_vocabulary()).count() == 0


def test_archived_pages_come_back(spark):
    rows = [(3, "http://a/é b", "same"), (1, None, "same"), (2, "u", None), (4, "v", ""), (5, "w", "é\r\n\r\n" * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    got = {r["page_id"]: r for r in archived_pages(pages).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), 5: ("response", None)}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), payload_digest(data))
    assert bytes(got[5]["payload"]).decode() == rows[4][2] and archived_pages(pages.limit(0)).count() == 0


def test_models_on_held_out_rows(spark, no_docs):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).where("doc_id < 4000")
    odd = spark.createDataFrame([(-1, None), (-2, "123 !"), (-3, "")], "doc_id long, text string")
    learnt = F.col("doc_id") % 4 != 2
    found = predicted_languages(documents, documents.where(learnt)).where(~learnt)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert {r["lang_pred"] for r in predicted_languages(odd, documents.limit(50)).collect()} == {"und"}
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet")).select("doc_id", "toxic")
    labelled = documents.select("doc_id", "text").join(labels, "doc_id")
    scored = toxicity_scores(labelled.where(~learnt), labelled.where(learnt)).toPandas()
    assert scored.score.between(0, 1).all()
    assert scored[scored.toxic == 1].predicted.mean() > 0.7 and scored[scored.toxic == 0].predicted.mean() < 0.03
    assert toxicity_scores(odd, labelled.limit(0)).agg(F.max("score")).first()[0] == 0.0


def test_versions_of_one_document_lose_their_own_repeats_only(spark):
    line = "this line stands in several of the texts."
    rows = [(1, line), (2, f"{line} Some more words come after it."), (2, f"First of all come these words. {line}"), (2, "No part of this version stands elsewhere.")]
    got = without_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"].strip() for r in got) == ["First of all come these words.", "Some more words come after it."]


def test_suffix_ranks_follow_the_first_50_bytes():
    rng = random.Random(1)
    for n in (1, 49, 50, 700):
        data = "".join(rng.choices("ab", (9, 1), k=n)).encode() * 2
        suffixes = [(data + bytes(50))[i : i + 50] for i in range(len(data))]
        places = {s: i for i, s in reversed(list(enumerate(sorted(suffixes))))}
        ranks = suffix_ranks(data).tolist()
        assert [sorted(set(ranks)).index(r) for r in ranks] == [sorted(places).index(s) for s in suffixes]

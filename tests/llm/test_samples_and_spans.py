"""Importance resampling, personal data and shared conversation beginnings on made-up rows, against plain versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from quantfold.llm.personal import KINDS, labelled_examples, passes_luhn, pattern_spans, personal_data, personal_spans, trained_field
from quantfold.llm.prefixes import prefix_nodes
from quantfold.llm.resample import importance_ranks, kth_key, resampled

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    lower = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode())
    words = _WORD.findall(lower)
    return len(words), [zlib.crc32(b" ".join(words[i : i + n])) % 500 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.fixture(scope="module")
def texts():
    """Made up: short and long texts, words of many bytes, marks inside words, repeated rows and ids, and no text."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abCDé9", k=rng.choice([1, 3, 6, 6, 6, 90])))
    rows = [(i, " -_\n"[i % 4].join(word() for _ in range(rng.choice([0, 2, 19, 20, 60])))) for i in range(150)]
    return [*rows, (7, rows[4][1]), (7, rows[4][1]), *[(500, "a b c d e " * 5)] * 9, (900, None), (901, ""), (902, "x" * 300_000)]


def test_ranks_match_a_plain_draw(spark, texts):
    target = [(1, "ab ab Cab"), (2, None), *texts[:9]]
    corpus, wanted = (Counter(b for _, t in rows for b in runs(t)[1]) for rows in (texts, target))
    size = [sum(c.values()) + 500 for c in (corpus, wanted)]
    rows = []
    for doc_id, text in texts:
        n_words, buckets = runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * size[0] / ((corpus[b] + 1) * size[1]))) for b in buckets)
        number = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((number + 0.5) / 2**32))), n_words))
    able = sorted((-r[3], r[0]) for r in rows if r[4] >= 20)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts], "doc_id long, text string, score int, rank string").repartition(5)
    got = importance_ranks(docs, spark.createDataFrame(target, "id long, text string"), percent=30, buckets=500).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(r[:4] for r in rows)
    drawn = sorted((r["rank"], -r["score"], r["doc_id"]) for r in got if r["rank"])
    assert drawn == [(i + 1, *key) for i, key in enumerate(able[: len(able) * 30 // 100])]
    kept = resampled(docs, docs.limit(3), percent=50)
    assert kept.columns == docs.columns and 0 < kept.count() < len(texts)
    assert importance_ranks(docs.limit(0), docs).count() == 0


def test_quickselect_with_ties_and_missing_ids(spark):
    values = [(v % 7, v % 3) for v in range(100)] + [(3, 1)] * 60
    rows = spark.createDataFrame(values, "a long, b long")
    assert [kth_key(rows, ["a", "b"], k, pivots=2) for k in (1, 50, 100, 160)] == [sorted(values)[k - 1] for k in (1, 50, 100, 160)]
    docs = spark.createDataFrame([(None, "a b " * 20)] * 4 + [(1, "c d " * 20)], "doc_id long, text string")
    assert sorted(r["rank"] or 0 for r in importance_ranks(docs, docs, percent=60).collect()) == [0, 0, 1, 2, 3]


def plain_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m.group().split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([ -]?[0-9])+", 13, 19), ("phone", r"\+[0-9][ ().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append((kind, *m.span()))
    return found


def test_fixed_patterns_match_plain_search():
    rng = random.Random(9)
    for _ in range(5000):
        text = "".join(rng.choices("0123456789+-.@() aé\n255", k=rng.randint(0, 60)))
        assert pattern_spans(text) == plain_spans(text)
        spans = personal_spans(trained_field(), [text])[0]
        assert [s[:3] for s in spans if not s[3]] == sorted(plain_spans(text), key=lambda s: (KINDS.index(s[0]), s[1]))


def test_field_finds_held_out_examples():
    examples = [(text, spans) for text, spans in labelled_examples(copies=3, seed=99)]
    found = [[s[:3] for s in spans] for spans in personal_spans(trained_field(), [text for text, _ in examples])]
    right = sum(got == sorted(want, key=lambda s: (KINDS.index(s[0]), s[1])) for got, (_, want) in zip(found, examples))
    assert right >= 0.95 * len(examples)


def test_personal_data_of_odd_rows(spark):
    # Made up: no address or number here belongs to anyone.
    card = "4000000000000002"
    rows = [(1, None), (2, ""), (3, f"é {card} {card} or a@b.example, call (555) 555-0100"), (3, "9 " * 50_000), (None, "a@" * 9_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, personal string")
    got = [[tuple(s) for s in r["personal"]] for r in personal_data(docs).collect()]
    assert got[:2] == [[], []] and personal_data(docs.limit(0)).count() == 0
    assert got[2] == [("email", 39, 50, False), ("card", 2, 18, True), ("card", 19, 35, True), ("phone", 57, 71, True)]


def plain_nodes(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    leaves, spared = Counter(), Counter()
    for path, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            spared[path[:d]] += (len(ids) - 1) * words
    for path, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        yield min(ids), len(path), parent, len(ids), children[path], leaves[path], spared[path], hashlib.sha256(ends.encode()).hexdigest()


@pytest.mark.parametrize("most", [10_000, 25, 4])
def test_prefix_nodes_match_plain_trie(spark, most):
    """Made up: many equal conversations, one long one, some without turns, and missing roles, texts and turns."""
    rng = random.Random(6)
    said = [("user", "a b"), ("assistant", "a b"), ("user", ""), ("", "x  y\tz"), ("user:", "é")]
    conversations = {i: tuple(rng.choices(said, (9, 3, 1, 1, 1), k=rng.randint(0, 5))) for i in range(-3, 120)}
    conversations |= {200 + i: (said[0], said[1]) for i in range(70)} | {300: tuple(rng.choices(said, k=90))}
    rows = [(c, t or None, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, path string").repartition(7)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_nodes(turns, ids, most).collect()]
    assert sorted(got, key=str) == sorted(plain_nodes(conversations), key=str)
    assert prefix_nodes(turns.limit(0)).count() == 0

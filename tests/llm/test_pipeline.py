"""The stages of corpus preparation on made-up rows whose ids are repeated or missing."""

import random

import corpus_pipeline


def test_copies_go_whatever_their_ids(spark):
    rng = random.Random(2)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))
    one, two, three = text(), text(), text()
    near = lambda t: t.replace(t.split()[40], "changed")
    rows = [(1, one), (1, one), (1, two), (None, near(one)), (None, three), (None, three), (5, near(three)), (6, near(two)), (7, None), (8, ""), (None, text())]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string").repartition(3)
    distinct = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert distinct.columns == docs.columns
    texts = [t or "" for _, t in rows]
    assert sorted(r["text"] or "" for r in distinct.collect()) == sorted(set(texts))
    left = corpus_pipeline.drop_near_copies(spark, distinct, "").collect()
    groups = [{one, near(one)}, {two, near(two)}, {three, near(three)}, {""}, {texts[-1]}]
    assert [sum((r["text"] or "") in g for r in left) for g in groups] == [1] * 5 and len(left) == 5
    assert {5, 6} <= {r["doc_id"] for r in left}
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "exact copies", "near copies", "benchmark leaks", "packing"]

"""Hidden-state models, tree attributions, graph propagation and routing, checked
against brute-force versions on small inputs the tests build."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F


def naive_filter(start, trans, log_b):
    b = np.exp(log_b)
    a = start * b[0]
    out, ll = [a / a.sum()], np.log(a.sum())
    for t in range(1, len(b)):
        a = (out[-1] @ trans) * b[t]
        ll += np.log(a.sum())
        out.append(a / a.sum())
    return np.array(out), ll


TREE = """GBTClassificationModel: made up for the test
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 0.3)
      Predict: 1.5
     Else (feature 1 > 0.3)
      If (feature 0 <= 0.2)
       Predict: -2.0
      Else (feature 0 > 0.2)
       Predict: 0.7
    Else (feature 0 > 0.5)
     If (feature 2 <= 1.0)
      Predict: 3.0
     Else (feature 2 > 1.0)
      Predict: -1.0
  Tree 1 (weight 0.5):
    If (feature 2 <= 0.4)
     Predict: 1.0
    Else (feature 2 > 0.4)
     Predict: -1.0
"""


def brute_shap(tree, cover, x, m):
    def cond(node, s):
        f = tree["feature"][node]
        if f < 0:
            return tree["value"][node]
        left, right = tree["left"][node], tree["right"][node]
        if f in s:
            return cond(left if x[f] <= tree["threshold"][node] else right, s)
        return (cover[left] * cond(left, s) + cover[right] * cond(right, s)) / cover[node]
    phi = np.zeros(m)
    for j in range(m):
        others = [i for i in range(m) if i != j]
        for r in range(m):
            for s in itertools.combinations(others, r):
                w = math.factorial(len(s)) * math.factorial(m - len(s) - 1) / math.factorial(m)
                phi[j] += w * (cond(0, set(s) | {j}) - cond(0, set(s)))
    return phi


def test_latent_embedding_matches_numpy_pca_on_training_dates(spark):
    import datetime as dt
    from quantfold.plans.regimes import latent_embedding
    rng = np.random.default_rng(4)
    n, feats = 60, ["f_a", "f_b", "f_c", "f_d"]
    base = rng.normal(size=(n, 2))
    x = np.column_stack([base[:, 0], base[:, 0] * 2 + rng.normal(0, .1, n), base[:, 1], rng.normal(size=n)])
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(n)]
    panel = spark.createDataFrame([(d, f, float(x[i, j])) for i, d in enumerate(days) for j, f in enumerate(feats)],
                                  "trade_date date, feature string, value double")
    split = spark.createDataFrame([(d, "train" if i < 40 else "test") for i, d in enumerate(days)],
                                  "trade_date date, split string")
    got = {r["trade_date"]: r["latent"] for r in latent_embedding(panel, split, dim=2).collect()}
    mu, sd = x[:40].mean(axis=0), x[:40].std(axis=0, ddof=1)
    z = (x - mu) / sd
    vals, vecs = np.linalg.eigh(np.cov(z[:40], rowvar=False))
    want = z @ vecs[:, np.argsort(vals)[::-1][:2]]
    mine = np.array([got[d] for d in days])
    for j in range(2):
        sign = np.sign(mine[0, j] * want[0, j])
        assert np.allclose(mine[:, j], sign * want[:, j], atol=1e-8)


def test_latent_embedding_takes_far_more_features_than_dates(spark):
    import datetime as dt
    from quantfold.plans.regimes import latent_embedding
    n, first = 70000, dt.date(2020, 1, 1)
    place = np.arange(n)[:, None] * 7 + np.arange(6) ** 3 * 11
    cells = spark.range(n).select("id", F.explode(F.sequence(F.lit(0), F.lit(5))).alias("d"))
    panel = cells.select(F.date_add(F.lit(first), F.col("d")).alias("trade_date"), F.col("id").cast("string").alias("feature"),
                         ((F.col("id") * 7 + F.col("d") * F.col("d") * F.col("d") * 11) % 101).cast("double").alias("value"))
    days = [first + dt.timedelta(days=i) for i in range(6)]
    split = spark.createDataFrame([(d, "train" if i < 4 else "test") for i, d in enumerate(days)], "trade_date date, split string")
    got = {r["trade_date"]: r["latent"] for r in latent_embedding(panel, split, dim=2).collect()}
    x = (place % 101).T.astype(float)
    z = (x - x[:4].mean(axis=0)) / x[:4].std(axis=0, ddof=1)
    want = z @ np.linalg.svd(z[:4], full_matrices=False)[2][:2].T
    mine = np.array([got[d] for d in days])
    assert np.allclose(mine, want * np.sign(mine[0] * want[0]), rtol=1e-6, atol=1e-6)


def test_regime_quality_flags_short_episodes_and_rare_states(spark):
    import datetime as dt
    from quantfold.plans.regimes import regime_quality
    day = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    steady = [0] * 20 + [1] * 20                   # two long episodes, both states common
    flicker = [i % 2 for i in range(40)]           # episodes of one row
    rare = [0] * 39 + [1]                          # state 1 on one date only
    labels, rets = [], []
    for sym, path in (("S", steady), ("F", flicker), ("R", rare)):
        for d, r in zip(day, path):
            labels.append((sym, d, r, [1.0 - r, float(r)]))
            rets.append((sym, d, 0.01 * r - 0.005))
    rets.append(("S", dt.date(2021, 3, 1), None))  # a return with no label and no value
    lab = spark.createDataFrame(labels, "symbol string, trade_date date, regime int, proba array<double>")
    ret = spark.createDataFrame(rets, "symbol string, trade_date date, log_ret double")
    got = {r["symbol"]: r for r in regime_quality(lab, ret).collect()}
    assert got["S"]["mean_duration"] == 20 and got["S"]["min_state_share"] == 0.5
    assert got["S"]["status"] != "fail"
    assert got["F"]["mean_duration"] == 1 and got["F"]["status"] == "fail"
    assert got["R"]["min_state_share"] == pytest.approx(1 / 40) and got["R"]["status"] == "fail"


def test_strategy_report_averages_per_question_figures(spark):
    from quantfold.plans.news import strategy_report
    rows = [("a", 1, 3.0), ("a", 1, 1.0), ("a", 2, 5.0), ("b", 1, 2.0), ("b", 1, None)]
    hits = spark.createDataFrame(rows, "strategy string, question_id long, score double")
    got = {r["strategy"]: r for r in strategy_report(hits).collect()}
    assert got["a"]["n_questions"] == 2
    assert got["a"]["mean_score"] == pytest.approx((2.0 + 5.0) / 2)
    assert got["a"]["mean_hits"] == pytest.approx(1.5)
    assert got["a"]["mean_top_score"] == pytest.approx(4.0)
    assert got["b"]["mean_hits"] == 2 and got["b"]["mean_score"] == 2.0


def test_feature_panel_stores_no_history_of_pairs(spark):
    from datetime import date, timedelta
    from pathlib import Path

    from quantfold.plans.regimes import feature_panel
    rng = np.random.default_rng(4)
    days = [date(2022, 1, 3) + timedelta(days=d) for d in range(400)]
    rows = [(s, d, float(p)) for s in ("MKTX", "AA", "BB", "CC") for d, p in zip(days, 50 * np.exp(np.cumsum(rng.normal(0, 0.01, 400))))]
    store = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(store.glob("features-*"))
    panel = feature_panel(spark.createDataFrame(rows, "symbol string, trade_date date, close double")).toPandas()
    pairs = panel["feature"].str.startswith("corr_")
    assert panel[pairs]["feature"].nunique() == 6 and panel.groupby("trade_date")["feature"].nunique().nunique() == 1
    (kept,) = set(store.glob("features-*")) - before
    kept = spark.read.parquet(str(kept))
    assert kept.count() > 40 and not kept.where(F.startswith("feature", F.lit("corr_"))).count()


def test_leading_axes_from_products_with_a_few_columns():
    from quantfold.plans.regimes import leading_axes
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 300)) * 0.97 ** np.arange(300)
    matrix, widths = x.T @ x, []
    sizes, axes = leading_axes(lambda block: widths.append(block.shape[1]) or matrix @ block, 300, 8)
    want, vectors = np.linalg.eigh(matrix)
    np.testing.assert_allclose(sizes, want[::-1][:8], rtol=1e-10)
    np.testing.assert_allclose(np.abs(np.sum(axes * vectors[:, ::-1][:, :8], axis=0)), 1, atol=1e-10)
    assert max(widths) <= 32

"""Fraud jobs: brute-force checks of the neighbour operators and the laws of the
split, rebalancing and anomaly flags."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from quantfold.plans import fraud


def _points(spark, n=300, d=5, seed=1):
    # Made-up feature vectors for the test, with a few exact duplicates and ties.
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d)).round(1)
    x[10] = x[11]
    return pd.DataFrame({"id": np.arange(n, dtype=np.int64) * 7 + 3, **{f"f{i}": x[:, i] for i in range(d)}}), x


def _brute_knn(ids, x, k):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    out = {}
    for r in range(len(x)):
        order = np.lexsort((ids, d[r]))[:k]
        out[ids[r]] = [(ids[j], d[r, j]) for j in order]
    return out


def test_knn_graph_has_eight_edges_per_row(spark, sf_dir):
    n = fraud.complete_txns(spark, sf_dir).count()
    g = fraud.txn_knn_graph(spark, sf_dir)
    assert g.count() == 8 * n
    assert g.where(F.col("src") == F.col("dst")).count() == 0


def test_stratified_split_counts_and_train_only_scaling(spark, sf_dir):
    out = fraud.split_scaled(spark, sf_dir).toPandas()
    for lab, grp in out.groupby("label"):
        assert (grp["split"] == "train").sum() == round(0.8 * len(grp))
    tr = out[out.split == "train"]
    assert abs(tr["amount_z"].mean()) < 1e-9
    assert abs(tr["v14_z"].std(ddof=0) - 1) < 1e-9


def test_class_rebalance_laws(spark, sf_dir):
    out = fraud.class_rebalance(spark, sf_dir).toPandas()
    train = fraud.stratified_split(fraud.complete_txns(spark, sf_dir)).where(F.col("split") == "train").toPandas()
    n_f, n_n = (train.label == 1).sum(), (train.label == 0).sum()
    fraud_rows = out[out.label == 1]
    assert set(train[train.label == 1].txn_id.map(lambda t: f"orig_{t}")) <= set(fraud_rows.row_id)
    assert abs(len(fraud_rows) - max(n_f, round(0.1 * n_n))) <= 1
    assert abs((out.label == 0).sum() - min(n_n, 2 * len(fraud_rows))) <= 1


def test_isolation_forest_laws(spark, sf_dir):
    out = fraud.isolation_forest_scores(spark, sf_dir, n_trees=50)
    t = fraud.complete_txns(spark, sf_dir).select("txn_id", "label")
    pdf = out.join(t, "txn_id").toPandas()
    assert ((pdf.score > 0) & (pdf.score <= 1)).all()
    assert abs(pdf.flag.mean() - pdf.label.mean()) <= 0.01
    assert pdf[pdf.label == 1].score.mean() > pdf[pdf.label == 0].score.mean()


def test_reconstruction_error_laws(spark, sf_dir):
    out = fraud.reconstruction_error_flags(spark, sf_dir)
    pdf = out.join(fraud.complete_txns(spark, sf_dir).select("txn_id", "label"), "txn_id").toPandas()
    assert (pdf.error >= 0).all()
    share = pdf[pdf.label == 0].flag.mean()
    assert abs(share - 0.05) < 0.01

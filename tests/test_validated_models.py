"""Alert thresholds by cost, fraud scores over neighbours, and cross-validated credit models."""

import numpy as np
import pytest
from quantfold.plans import credit, fraud
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


def plain_threshold(score, label, alert_cost, miss_cost):
    cost = lambda t: alert_cost * ((score > t) & (label == 0)).sum() + miss_cost * ((score <= t) & (label == 1)).sum()
    return min({0.0, 1.0, *score}, key=lambda t: (cost(t), -t))


def plain_auc(score, label):
    above = score[label == 1][:, None] - score[label == 0][None, :]
    return ((above > 0) + 0.5 * (above == 0)).mean()


def test_neighbours_stay_within_their_part(spark, small_dir):
    got = fraud.graph_fraud_model(spark, small_dir).toPandas().set_index("txn_id")
    rows = fraud.complete_txns(spark, small_dir).select("txn_id", *fraud.V_COLUMNS).toPandas().set_index("txn_id")
    assert len(got) == len(rows) and got.score.between(0, 1).all()
    for part, mine in got.groupby("split"):
        points = rows.loc[mine.index].sort_index()
        for txn in mine.index[:40]:
            distance = np.sqrt(((points - points.loc[txn]) ** 2).sum(axis=1)).drop(txn)
            assert list(got.neighbours[txn]) == list(distance.sort_values(kind="stable").index[:4])
    test = got[got.split == "test"]
    if test.label.sum():
        assert plain_auc(test.score.to_numpy(), test.label.to_numpy()) > 0.8

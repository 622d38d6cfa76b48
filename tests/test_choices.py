"""Selection under quotas, ranks, and capped portfolios against plain calculations."""

import random

import numpy as np
import pandas as pd

from quantfold.operators import bars as B
from quantfold.operators.ordering import average_ranks, numbered
from quantfold.plans import credit, market, news
from quantfold.sources.tables import read_table


def test_average_ranks_over_several_ranges(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.choice([None, *map(float, range(12))]), i) for i in range(400)] + [("a", 5.0, i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v double, i long").repartition(6)
    plain = pd.DataFrame(rows, columns=["g", "v", "i"]).astype({"v": float})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        whole = average_ranks(df, "v").toPandas()
        parts = average_ranks(df, "v", ["g"]).toPandas()
        places = [r["place"] for r in numbered(df, ["v", "i"]).orderBy("v", "i", "place").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    order = lambda d: d.sort_values(["g", "v", "i"])["rank"].to_numpy()
    np.testing.assert_array_equal(order(whole), order(plain.assign(rank=plain.v.rank(ascending=False))))
    np.testing.assert_array_equal(order(parts), order(plain.assign(rank=plain.groupby("g").v.rank(ascending=False))))
    assert places == list(range(1, 701))


def test_asset_ranking_matches_pandas(spark, sf_dir):
    got = market.asset_ranking(spark, sf_dir, k=2).toPandas().sort_values(["trade_date", "symbol"]).reset_index(drop=True)
    assert not got.empty and "MKTX" not in set(got.symbol)
    by_date = got.groupby("trade_date").sharpe
    assert (got["rank"] == np.floor(by_date.rank(ascending=False))).all()
    top = got.sort_values(["sharpe", "symbol"], ascending=[False, True]).groupby("trade_date").head(2).index
    assert set(got.index[got.is_top]) == set(top)


def plain_selection(rows, quota, total, top_up):
    rows = sorted(rows, key=lambda r: (-r[2], r[3]))
    seen, within, others = {}, [], []
    for r in rows:
        seen[r[1]] = seen.get(r[1], 0) + 1
        if r[1] is not None and seen[r[1]] <= quota:
            within.append(r)
        elif top_up or r[1] is None:
            others.append(r)
    kept = within + others[: max(0, total - len(within))] if top_up else (within + others)[:total]
    return sorted(kept, key=lambda r: (-r[2], r[3]))


def test_evidence_is_fair_recent_and_varied(spark, sf_dir):
    got = news.question_evidence_selection(spark, sf_dir).toPandas()
    assert set(got.kind) == {"macro", "comparison", "earnings", "other"} and not got.duplicated(["question_id", "doc_id"]).any()
    for (_, kind), rows in got.sort_values("rank").groupby(["question_id", "kind"]):
        assert list(rows["rank"]) == list(range(1, len(rows) + 1)) and len(rows) <= (5 if kind == "macro" else 15)
        old = (rows.collection == "fundamentals") & (pd.to_datetime(rows.doc_date) < "2020-01-01") & (kind == "earnings")
        assert old.is_monotonic_increasing and rows[~old].score.is_monotonic_decreasing
        if kind == "macro":
            assert not rows.series_id.fillna(rows.collection).duplicated().any()


def sharpe(w, mu, cov):
    return (w @ mu - 0.04) / np.sqrt(w @ cov @ w)


def returns_of(spark, folder):
    rets = B.returns(read_table(spark, folder, "price_bars")).toPandas()
    return rets.pivot_table(index="trade_date", columns="symbol", values="ret").sort_index()


def test_representative_loans_explain_their_scores(spark, sf_dir):
    got = credit.representative_loans(spark, sf_dir).toPandas()
    names = ["dti", "annual_inc", "int_rate_pct"]
    loans = credit._prepared(spark, sf_dir).select("loan_id", "issue_d", *names).toPandas().set_index("loan_id")
    train = pd.to_datetime(loans.issue_d) < "2019-01-01"
    loans = loans[names].astype(float)
    loans = loans.fillna(loans[train].median())
    z = loans @ [0.08, -0.00002, 0.1] - 2
    first = lambda s: s.sort_index().idxmin()
    want = {"riskiest": first(-z), "safest": first(z), "borderline": first(z.abs())}
    assert got.drop_duplicates("profile").set_index("profile").loan_id.to_dict() == want
    for _, rows in got.groupby("profile"):
        loan = rows.loan_id.iloc[0]
        np.testing.assert_allclose(rows.base.iloc[0] + rows.contribution.sum(), z[loan], rtol=1e-9)
        np.testing.assert_allclose(rows.set_index("feature").contribution[names], (loans.loc[loan] - loans[train].mean()) * [0.08, -0.00002, 0.1], rtol=1e-6, atol=1e-9)

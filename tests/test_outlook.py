"""Forecasts, decoded regimes, indicator summaries, searches within limits, signals and
loan scenarios, each against a plain version or a law that it must keep."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from quantfold.plans import credit, market, news, regimes
from quantfold.sources.tables import read_table


def test_decoded_regimes_separate_volatility(spark, sf_dir):
    path = regimes.regime_path_decoding(spark, sf_dir)
    rets = market._returns(spark, sf_dir).where(F.col("log_ret").isNotNull())
    assert path.count() == rets.count()
    spread = {r.regime: r.s for r in rets.join(path, ["symbol", "trade_date"])
              .groupBy("regime").agg(F.stddev("log_ret").alias("s")).collect()}
    assert spread[0] > spread[1]


def test_forecast_interval_covers_held_out_closes(spark, sf_dir):
    out = market.next_close_forecast(spark, sf_dir).toPandas()
    inside = (out["actual"] >= out["lower"] - 1e-9) & (out["actual"] <= out["upper"] + 1e-9)
    by_symbol = inside[out["part"] == "calibration"].groupby(out["symbol"]).mean()
    assert (by_symbol >= 0.95).all()
    n = market.lagged_close_targets(spark, sf_dir).groupBy("symbol").count().toPandas().set_index("symbol")["count"]
    train = 8 * n // 10
    got = out.groupby(["symbol", "part"]).size().unstack()
    assert (got["calibration"] == -(-train // 10)).all() and (got["test"] == n - train).all()


def test_technical_summary_repeats_the_latest_oscillators(spark, sf_dir):
    out = market.technical_summary(spark, sf_dir).toPandas().set_index("symbol")
    trend = market.trend_oscillators(spark, sf_dir).toPandas().sort_values("trade_date").groupby("symbol").last()
    closes = market._closes(spark, sf_dir).dropna().toPandas().sort_values("trade_date")
    for symbol, rows in closes.groupby("symbol"):
        row, c = out.loc[symbol], rows["close"].reset_index(drop=True)
        assert np.isclose(row["rsi"], 100 * trend.loc[symbol, "rsi"])
        assert np.isclose(row["return_20d"], c.iloc[-1] / c.iloc[-21] - 1)
        year = c.tail(252)
        assert np.isclose(row["max_drawdown_1y"], (year / year.cummax() - 1).min())
        assert np.isclose(row["volatility_20d"], np.log(c).diff().tail(20).std() * np.sqrt(252))
        assert symbol in row["line"] and row["rsi_label"] in row["line"]


def test_filtered_search_is_the_whole_ranking_less_other_documents(spark, sf_dir):
    got = news.filtered_news_search(spark, sf_dir).toPandas()
    everything = news.bm25_search(spark, sf_dir, k=10**6).toPandas()
    docs = news._news(spark, sf_dir).select("doc_id", "ticker", "published_at").toPandas()
    named = news._question_symbols(spark, sf_dir).toPandas().groupby("question_id")["ticker"].agg(set).to_dict()
    hits = everything.merge(docs, on="doc_id")
    hits = hits[hits["published_at"] >= "2020-01-01"]
    keep = [q not in named or t in named[q] or t.split(".")[0] in named[q] for q, t in zip(hits["question_id"], hits["ticker"])]
    want = hits[keep].sort_values("rank").groupby("question_id").head(15)
    assert set(zip(got["question_id"], got["doc_id"])) == set(zip(want["question_id"], want["doc_id"]))


def test_signals_cover_every_security(spark, sf_dir):
    out = news.ticker_signals(spark, sf_dir).toPandas().set_index("symbol")
    assert len(out) == read_table(spark, sf_dir, "securities").count()
    answers = news.structured_answer_fields(spark, sf_dir).toPandas().set_index("answer_id")["signal"]
    documents = news._news(spark, sf_dir).groupBy("ticker").count().toPandas().set_index("ticker")["count"]
    for symbol, row in out.iterrows():
        assert row["signal"] == answers.get(row["answer_id"], "neutral")
        assert row["news_count"] == documents.get(symbol, 0)


def test_loan_scenarios(spark, sf_dir):
    own = credit.loan_what_if(spark, sf_dir, {"same": {"dti": F.col("dti")}})
    assert own.where("score_before != score_after").count() == 0
    missing = credit._prepared(spark, sf_dir).where("dti IS NULL").select("loan_id")
    usual = credit.loan_what_if(spark, sf_dir).where("scenario = 'dti'")
    assert usual.join(missing, "loan_id").where("score_before != score_after").count() == 0
    assert usual.where("score_before != score_after").count() > 0
    with pytest.raises(ValueError, match="does not use"):
        credit.loan_what_if(spark, sf_dir, {"odd": {"colour": 1}})


def test_loans_without_a_required_column_are_refused(spark, sf_dir, tmp_path):
    read_table(spark, sf_dir, "loans").drop("int_rate").write.parquet(str(tmp_path / "loans.parquet"))
    with pytest.raises(ValueError, match="int_rate"):
        credit.loan_preparation(spark, str(tmp_path))


def test_loan_reasons_add_up_and_rank_by_size(spark, sf_dir):
    out = credit.loan_decision_reasons(spark, sf_dir).toPandas()
    prep = credit._prepared(spark, sf_dir).toPandas()
    new = prep[prep["issue_d"].astype(str) >= "2019-01-01"]
    assert set(out["loan_id"]) == set(new["loan_id"])
    for _, loan in out.sort_values("rank").groupby("loan_id"):
        score = loan["score"].iloc[0]
        assert np.isclose(loan["contribution"].sum() + loan["rest"].iloc[0], np.log(score / (1 - score)))
        assert (loan["contribution"].abs().diff().dropna() <= 1e-12).all()
        assert list(loan["rank"][:6]) == [1, 2, 3, 4, 5, 6]
        assert score >= 0.5 or (len(loan) == 6 and loan["good_value"].isna().all())
    good = out.dropna(subset=["good_value"])
    medians = new[new["label"] == 0]
    for row in good.itertuples():
        assert row.contribution > 0 and np.isclose(row.good_value, medians[row.feature].astype(float).median())

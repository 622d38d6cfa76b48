"""Explicit schemas and readers for the raw tables of a data folder.

Reading with a declared schema keeps types stable across files and lets Parquet prune
columns and push filters; nothing is inferred at read time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DoubleType()
_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "securities": _schema(("symbol", _S), ("name", _S), ("sector", _S), ("exchange", _S),
                          ("currency", _S), ("listed_on", T.DateType())),
    "price_bars": _schema(("symbol", _S), ("trade_date", T.DateType()), ("open_price", _D),
                          ("high_price", _D), ("low_price", _D), ("close_price", _D),
                          ("adj_close", _D), ("volume", _L), ("ingested_at", _TS)),
    "fundamentals": _schema(("symbol", _S), ("period_type", _S), ("fiscal_date_ending", T.DateType()),
                            *[(c, _D) for c in (
                                "revenue", "net_income", "eps", "gross_margin", "operating_margin",
                                "net_margin", "revenue_growth_yoy", "pe_ratio_ttm", "ev_to_ebitda_ttm",
                                "debt_to_equity", "free_cash_flow", "market_cap", "beta")]),
    "macro_obs": _schema(("series_id", _S), ("obs_date", T.DateType()), ("value", _D), ("name", _S),
                         ("category", _S), ("vintage", T.DateType())),
    "articles": _schema(("article_id", _L), ("published_at", _TS), ("ticker", _S), ("headline", _S),
                        ("summary", _S), ("source", _S), ("sector", _S), ("sentiment_final", _S),
                        ("category", _S), ("dedup_hash", _S), ("region", _S)),
    "questions": _schema(("question_id", _L), ("user_id", _L), ("asked_at", _TS),
                         ("session_turn", T.IntegerType()), ("text", _S)),
    "model_answers": _schema(("answer_id", _L), ("question_id", _L), ("created_at", _TS),
                             ("response", _S), ("source_ids", T.ArrayType(_S))),
    "positions": _schema(("position_id", _L), ("portfolio_id", _L), ("user_id", _L), ("ticker", _S),
                         ("name", _S), ("quantity", _D), ("pru", _D), ("currency", _S),
                         ("purchase_date", T.DateType())),
    "portfolio_views": _schema(("view_id", _L), ("portfolio_id", _L), ("as_of", T.DateType()),
                               ("legs", T.ArrayType(T.StructType([
                                   T.StructField("symbol", _S), T.StructField("weight", _D)]))),
                               ("q", _D), ("confidence", _D)),
    "option_quotes": _schema(("quote_id", _L), ("symbol", _S), ("quote_ts", _TS), ("expiry", T.DateType()),
                             ("kind", _S), ("strike", _D), ("delta", _D), ("iv", _D), ("bid", _D),
                             ("ask", _D)),
    "card_txns": _schema(("txn_id", _L), ("event_ts", _TS), ("ingest_ts", _TS), ("card_id", _L),
                         ("merchant_id", _L), ("channel", _S), ("amount", _D),
                         *[(f"v{i}", _D) for i in range(1, 29)], ("label", T.IntegerType())),
    "loans": _schema(("loan_id", _L), ("issue_d", T.DateType()), ("loan_amnt", _D), ("term", _S),
                     ("int_rate", _S), ("installment", _D), ("grade", _S), ("sub_grade", _S),
                     ("emp_length", _S), ("home_ownership", _S), ("annual_inc", _D),
                     ("verification_status", _S), ("purpose", _S), ("dti", _D), ("delinq_2yrs", _D),
                     ("inq_last_6mths", _D), ("open_acc", _D), ("pub_rec", _D), ("revol_bal", _D),
                     ("revol_util", _S), ("total_acc", _D), ("mort_acc", _D),
                     ("pub_rec_bankruptcies", _D), ("fico_range_low", _D), ("fico_range_high", _D),
                     ("applicant_age", T.IntegerType()), ("applicant_sex", _S), ("loan_status", _S)),
}

V_COLUMNS = [f"v{i}" for i in range(1, 29)]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def require_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """Fail fast when a required column is absent, naming every missing one."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df

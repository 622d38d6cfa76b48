"""Option screening and selling jobs over listed quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantfold.operators import bars as B
from quantfold.operators import options as O
from quantfold.session import saved, scratch_path
from quantfold.sources.lasting import write_lasting
from quantfold.sources.tables import read_table


def option_put_screen(spark: SparkSession, root: str, budget: float = 100000.0) -> DataFrame:
    out = O.screen_options(read_table(spark, root, "option_quotes"), budget=budget)
    return out.select("symbol", "quote_date", "kind", "quote_id", "strike", "delta", "expiry", "quantity")


def volatility_skew(spark: SparkSession, root: str) -> DataFrame:
    out = O.volatility_skew(read_table(spark, root, "option_quotes"))
    return out.select("symbol", "quote_date", "put_iv", "call_iv", "skew", "skew_pct")


def wheel_strategy_backtest(spark: SparkSession, root: str, budget: float = 100000.0, report: str | None = None) -> DataFrame:
    """What selling puts and covered calls in turn would have earned on each symbol, sale by sale.

    The account per month is kept as a lasting table at ``report``, or at a new path.
    """
    closes = B.finite_closes(B.daily_closes(read_table(spark, root, "price_bars")))
    offers = O.screen_options(read_table(spark, root, "option_quotes"), budget=budget)
    sales = saved(O.wheel_sales(O.with_settlement(offers, closes)), "wheel-sales")
    write_lasting(O.monthly_account(sales, closes, budget), report or scratch_path(spark, "wheel-report"), whole=True)
    return sales

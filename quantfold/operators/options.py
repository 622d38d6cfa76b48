"""Option-chain screens: target-delta contract selection, implied-volatility skew, and
selling puts and calls in turn."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARES = 100  # one contract covers this many


def normalise_kind(col: str = "kind") -> F.Column:
    k = F.lower(F.trim(F.col(col)))
    return F.when(k.isin("put", "p"), "put").when(k.isin("call", "c"), "call")


def closest_to_delta(quotes: DataFrame, targets: dict[str, float], value_cols: list[str]) -> DataFrame:
    """Per (symbol, quote_date, kind) the quote minimising |delta - target|, ties by quote_id.

    A min over a struct ordered by (distance, quote_id) picks the row in one partial +
    final aggregate, without sorting any group.
    """
    target = F.lit(None).cast("double")
    for kind, t in targets.items():
        target = F.when(F.col("kind_n") == kind, F.lit(t)).otherwise(target)
    x = quotes.withColumn("_dist", F.abs(F.col("delta") - target)).where(F.col("_dist").isNotNull())
    best = F.min(F.struct("_dist", "quote_id", *value_cols)).alias("b")
    return (x.groupBy("symbol", "quote_date", "kind_n").agg(best)
             .select("symbol", "quote_date", F.col("kind_n").alias("kind"), "b.quote_id",
                     *[F.col(f"b.{c}").alias(c) for c in value_cols]))


def prepare_quotes(quotes: DataFrame) -> DataFrame:
    return (quotes.withColumn("kind_n", normalise_kind())
                  .withColumn("quote_date", F.to_date("quote_ts"))
                  .where(F.col("kind_n").isNotNull()))


def screen_options(quotes: DataFrame, put: float = -0.20, call: float = 0.25, min_days: int = 20,
                   max_days: int = 45, budget: float = 100000.0) -> DataFrame:
    """Contracts 20 to 45 days from expiry (bid <= ask) closest to the target deltas,
    with the number of contracts a cash budget covers at 100 shares each."""
    q = prepare_quotes(quotes)
    days = F.datediff("expiry", "quote_date")
    q = q.where((days >= min_days) & (days <= max_days) & (F.col("bid") <= F.col("ask")))
    best = closest_to_delta(q, {"put": put, "call": call}, ["strike", "delta", "expiry", "bid"])
    return best.withColumn("quantity", F.floor(F.lit(budget) / (F.col("strike") * 100)).cast("long"))


def volatility_skew(quotes: DataFrame, put: float = -0.25, call: float = 0.25, history: int = 252) -> DataFrame:
    """Put IV near ``put`` delta minus call IV near ``call`` delta per symbol and day, and
    the share of the previous ``history`` skew values at or below today's."""
    q = prepare_quotes(quotes).where(F.col("iv").isNotNull())
    best = closest_to_delta(q, {"put": put, "call": call}, ["iv"])
    wide = (best.groupBy("symbol", "quote_date")
            .agg(F.max(F.when(F.col("kind") == "put", F.col("iv"))).alias("put_iv"),
                 F.max(F.when(F.col("kind") == "call", F.col("iv"))).alias("call_iv"))
            .where(F.col("put_iv").isNotNull() & F.col("call_iv").isNotNull())
            .withColumn("skew", F.col("put_iv") - F.col("call_iv")))
    prev = Window.partitionBy("symbol").orderBy("quote_date").rowsBetween(-history, -1)
    hist = F.collect_list("skew").over(prev)
    pct = F.when(F.size(hist) > 0,
                 F.size(F.filter(hist, lambda v: v <= F.col("skew"))) / F.size(hist))
    return wide.withColumn("skew_pct", pct.cast("double"))


def with_settlement(offers: DataFrame, closes: DataFrame) -> DataFrame:
    """Add ``settle_price``: the symbol's latest close from quote_date to expiry.

    It is null without such a close, and when ``closes`` end before the expiry. Offers
    and closes are merged in date order, so each symbol is read once and no ranges are joined.
    """
    last = closes.agg(F.max("trade_date")).first()[0]
    seen = closes.where(F.col("close").isNotNull()).select("symbol", F.col("trade_date").alias("_on"), F.struct("trade_date", "close").alias("_close"))
    merged = offers.withColumns({"_on": F.col("expiry"), "_offer": F.lit(True)}).unionByName(seen, allowMissingColumns=True)
    upto = Window.partitionBy("symbol").orderBy("_on", F.col("_offer").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last("_close", ignorenulls=True).over(upto)
    found = merged.withColumn("_close", latest).where("_offer")
    usable = (F.col("_close.trade_date") >= F.col("quote_date")) & (F.col("expiry") <= F.lit(last).cast("date"))
    return found.select(*offers.columns, F.when(usable, F.col("_close.close")).alias("settle_price"))


_SALE = ("symbol string, sold_on date, kind string, quote_id long, expiry date, strike double, quantity long, "
         "premium double, settle_price double, assigned boolean, result double")


def _sold_in_turn(offers: pd.DataFrame) -> pd.DataFrame:
    """The offers that one symbol's account takes, one after the other."""
    sales, busy_until, held = [], None, None
    for o in offers.sort_values(["quote_date", "kind"]).itertuples():
        if (busy_until and o.quote_date <= busy_until) or o.kind != ("call" if held else "put"):
            continue
        if not held and not o.quantity >= 1:
            continue
        quantity, paid = held or (int(o.quantity), None)
        premium = SHARES * quantity * o.bid
        sale = [o.symbol, o.quote_date, o.kind, o.quote_id, o.expiry, o.strike, quantity, premium]
        if pd.isna(o.settle_price):
            sales.append([*sale, None, None, None])
            break
        if held:
            assigned, held = o.settle_price > o.strike, None
            result = premium + SHARES * quantity * (min(o.strike, o.settle_price) - paid)
        else:
            assigned, result = o.settle_price < o.strike, premium
            held = (quantity, o.strike) if assigned else None
        sales.append([*sale, o.settle_price, assigned, result])
        busy_until = o.expiry
    return pd.DataFrame(sales, columns=[c.split()[0] for c in _SALE.split(", ")])


def wheel_sales(offers: DataFrame) -> DataFrame:
    """Sell cash-secured puts until one is assigned, then calls on its shares until they go, per symbol.

    ``offers`` are screened options with their settlement. A symbol has at most two a day,
    so its group is bounded by the calendar.
    """
    columns = ["symbol", "quote_date", "kind", "quote_id", "expiry", "strike", "quantity", "bid", "settle_price"]
    return offers.select(*columns).groupBy("symbol").applyInPandas(_sold_in_turn, _SALE)


def monthly_account(sales: DataFrame, closes: DataFrame, cash: float) -> DataFrame:
    """Per month: sales, expiries, premiums, net result, and what all accounts are worth at its end.

    Every symbol traded starts with ``cash``. Shares held count at the latest close.
    """
    put, shares = F.col("kind") == "put", SHARES * F.col("quantity")
    moved = F.when(put & F.col("assigned"), shares).when(~put, -shares).otherwise(0)
    price = F.when(put, F.col("strike")).otherwise(F.least("strike", "settle_price"))
    zero = F.lit(0.0)
    opened = sales.select("symbol", F.col("sold_on").alias("day"), F.lit(1).alias("sales"), F.lit(0).alias("expiries"), F.col("premium").alias("premiums"),
                          zero.alias("net_result"), F.col("premium").alias("cash"), F.lit(0).alias("shares"))
    closed = sales.where("settle_price IS NOT NULL").select("symbol", F.col("expiry").alias("day"), F.lit(0).alias("sales"), F.lit(1).alias("expiries"), zero.alias("premiums"),
                                                            F.col("result").alias("net_result"), (-moved * price).alias("cash"), moved.alias("shares"))
    flows = ["sales", "expiries", "premiums", "net_result", "cash", "shares"]
    month = lambda day: F.trunc(day, "month").alias("month")
    booked = opened.unionByName(closed).groupBy("symbol", month("day")).agg(*[F.sum(c).alias(c) for c in flows])
    span = sales.agg(F.trunc(F.min("sold_on"), "month"), F.trunc(F.greatest(F.max("sold_on"), F.max(F.when(F.col("settle_price").isNotNull(), F.col("expiry")))), "month")).first()
    months = F.explode(F.sequence(F.lit(span[0]).cast("date"), F.lit(span[1]).cast("date"), F.expr("INTERVAL 1 MONTH")))
    grid = sales.select("symbol").distinct().select("symbol", months.alias("month"))
    ends = closes.where("close IS NOT NULL").groupBy("symbol", month("trade_date")).agg(F.max_by("close", "trade_date").alias("close"))
    upto = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    known = grid.join(booked, ["symbol", "month"], "left").join(ends, ["symbol", "month"], "left").fillna(0, flows)
    held = F.sum("shares").over(upto)
    worth = cash + F.sum("cash").over(upto) + F.when(held != 0, held * F.last("close", ignorenulls=True).over(upto)).otherwise(0)
    return known.withColumn("value", worth).groupBy("month").agg(*[F.sum(c).alias(c) for c in flows[:4]], F.sum("value").alias("portfolio_value")).orderBy("month")

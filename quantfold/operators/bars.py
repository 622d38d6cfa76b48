"""Daily bar cleaning: restatements, re-deliveries and the one-row return.

Bars arrive unsorted, some twice and some restated with a later ``ingested_at``. The
true bar of a (symbol, trade_date) is the one ingested last. Every market operator
starts from :func:`daily_closes`, which keeps one close per symbol and date and treats
a null or non-positive close as missing.

The data are hash-partitioned by symbol once; the per-date aggregate and every later
symbol window reuse that partitioning, so the whole chain costs one shuffle. A symbol
holds at most one row per trading day, so no partition outgrows the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAR_VALUES = ["open_price", "high_price", "low_price", "close_price", "adj_close", "volume"]


def by_symbol(key: str = "symbol", order: str = "trade_date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def rows_back(n: int, key: str = "symbol", order: str = "trade_date") -> Window:
    """The last ``n`` rows of the key, current row included."""
    return by_symbol(key, order).rowsBetween(-(n - 1), 0)


def cumulative(key: str = "symbol", order: str = "trade_date") -> Window:
    return by_symbol(key, order).rowsBetween(Window.unboundedPreceding, 0)


def latest_bars(bars: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per (symbol, trade_date): the bar with the greatest ``ingested_at``.

    Copies share ``ingested_at`` and are identical, so the choice among them is free.
    With ``with_versions`` the result also counts the distinct ingestions of each key.
    """
    latest = F.max(F.struct("ingested_at", *BAR_VALUES)).alias("b")
    aggs = [latest]
    if with_versions:
        aggs.append(F.count_distinct("ingested_at").cast("int").alias("n_versions"))
    out = (bars.repartition("symbol")
           .groupBy("symbol", "trade_date").agg(*aggs)
           .select("symbol", "trade_date", *[F.col(f"b.{c}").alias(c) for c in BAR_VALUES],
                   F.col("b.ingested_at").alias("ingested_at"),
                   *(["n_versions"] if with_versions else [])))
    return out


def daily_closes(bars: DataFrame) -> DataFrame:
    """(symbol, trade_date, close) with the latest ingestion per key; close <= 0 is NULL."""
    latest = (bars.select("symbol", "trade_date", "ingested_at", "close_price")
              .repartition("symbol")
              .groupBy("symbol", "trade_date")
              .agg(F.max(F.struct("ingested_at", "close_price")).alias("b")))
    close = F.col("b.close_price")
    return latest.select("symbol", "trade_date", F.when(close > 0, close).alias("close"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Partition by ``keys`` for work that is long per row, such as fitting a model per group.

    Adaptive execution merges partitions that are small in bytes, however much work their
    rows mean. With an explicit number it leaves them apart.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def finite_closes(closes: DataFrame) -> DataFrame:
    """Treat infinite and not-a-number closes as missing too."""
    return closes.withColumn("close", F.when(F.col("close") < float("inf"), F.col("close")))


def with_returns(closes: DataFrame, key: str = "symbol", order: str = "trade_date") -> DataFrame:
    """Add ``ret`` (simple) and ``log_ret`` against the previous row of the key."""
    prev = F.lag("close").over(by_symbol(key, order))
    return (closes.withColumn("prev_close", prev)
            .withColumn("ret", F.col("close") / F.col("prev_close") - 1)
            .withColumn("log_ret", F.log(F.col("close")) - F.log(F.col("prev_close")))
            .drop("prev_close"))


def returns(bars: DataFrame) -> DataFrame:
    """Daily closes with simple and log returns, one row per symbol and trading date."""
    return with_returns(daily_closes(bars))

"""Market-data jobs over the raw daily bars: cleaning, features and return statistics.

Each job takes a session and the folder holding the raw tables and returns one
DataFrame. They all start from the same cleaning step (latest ingestion per symbol and
date, non-positive closes treated as missing), shuffle the bars by symbol once, and
evaluate their windows and aggregates on that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantfold.functions.stats import SQRT_ANNUAL
from quantfold.operators import bars as B
from quantfold.operators import recursive, stats, timeseries
from quantfold.operators.forecast import forecast_with_interval
from quantfold.operators.graph import pair_moments, trailing_pair_correlations
from quantfold.operators.ordering import average_ranks
from quantfold.operators.selection import best_per_key
from quantfold.session import saved, scratch_path
from quantfold.sources.lasting import read_lasting, write_lasting
from quantfold.sources.tables import read_table

BENCHMARK = "MKTX"


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_bars")


def _closes(spark: SparkSession, root: str) -> DataFrame:
    return B.daily_closes(_bars(spark, root))


def _returns(spark: SparkSession, root: str) -> DataFrame:
    return B.returns(_bars(spark, root))


def is_valid_bar() -> F.Column:
    prices = ["close_price", "open_price", "high_price", "low_price"]
    ok = F.lit(True)
    for c in prices:
        ok = ok & F.col(c).isNotNull() & (F.col(c) > 0)
    return F.coalesce(ok & (F.col("low_price") <= F.col("high_price")), F.lit(False))


def merge_bars(current: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """Upsert a delivery into the clean bar table.

    ``current`` is the table so far (or None) and keeps, per key, the set of
    ingestion times seen in ``seen``. The greatest ``ingested_at`` wins, so merging the
    same or an older delivery again changes nothing, and a newer one replaces the key.
    """
    incoming = delivered.select("symbol", "trade_date", *B.BAR_VALUES, "ingested_at",
                                F.array("ingested_at").alias("seen"))
    rows = incoming if current is None else current.select(incoming.columns).unionByName(incoming)
    merged = (rows.repartition("symbol")
              .groupBy("symbol", "trade_date")
              .agg(F.max(F.struct("ingested_at", *B.BAR_VALUES)).alias("b"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen")))
    return merged.select("symbol", "trade_date", *[F.col(f"b.{c}").alias(c) for c in B.BAR_VALUES],
                         F.col("b.ingested_at").alias("ingested_at"), "seen")


def publish_bars(table: DataFrame) -> DataFrame:
    """The clean bar table as users see it: version count and validity flag added."""
    return (table.withColumn("n_versions", F.size("seen").cast("int"))
                 .withColumn("is_valid", is_valid_bar())
                 .drop("seen"))


def bar_ingest_upsert(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge delivered bars into the clean table at ``path``, keyed by (symbol, trade_date), and return it.

    Readers see the table of the last finished run until the merge is complete. Invalid bars
    are also written to ``<path>-quarantine``. Without a path the table is a new one.
    """
    path = path or scratch_path(spark, "clean-bars")
    write_lasting(merge_bars(read_lasting(spark, path), _bars(spark, root)), path, whole=True)
    table = publish_bars(read_lasting(spark, path))
    write_lasting(table.where(~F.col("is_valid")), f"{path}-quarantine", whole=True)
    return table


def price_quality_report(spark: SparkSession, root: str, min_rows: int = 252,
                         max_null_share: float = 0.05) -> DataFrame:
    """Per requested symbol: history length, gaps, negative closes and a status."""
    latest = B.latest_bars(_bars(spark, root))
    agg = latest.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("close_price").isNull() | (F.col("close_price") <= 0)).alias("n_null"),
        F.count_if(F.col("close_price") < 0).alias("n_negative"))
    wanted = read_table(spark, root, "securities").select("symbol")
    rep = wanted.join(agg, "symbol", "left").fillna(0, ["n_rows", "n_null", "n_negative"])
    share = F.when(F.col("n_rows") > 0, F.col("n_null") / F.col("n_rows")).otherwise(0.0)
    status = (F.when((F.col("n_rows") == 0) | (F.col("n_rows") < min_rows), "error")
              .when((F.col("n_negative") > 0) | (F.col("null_share") > max_null_share), "warning")
              .otherwise("ok"))
    return (rep.withColumn("null_share", share).withColumn("status", status)
               .select("symbol", F.col("n_rows").cast("long"), F.col("n_null").cast("long"),
                       F.col("n_negative").cast("long"), "null_share", "status"))


def fill_forward_closes(spark: SparkSession, root: str, limit: int = 5) -> DataFrame:
    out = timeseries.fill_forward(_closes(spark, root), limit)
    return out.select("symbol", "trade_date", "close_filled", "was_filled")


def fill_both_ways_closes(spark: SparkSession, root: str) -> DataFrame:
    closes = _closes(spark, root)
    lo, hi = closes.agg(F.min("trade_date"), F.max("trade_date")).first()
    return timeseries.fill_both_ways(closes, lo, hi).select("symbol", "trade_date", "close_filled")


def complete_case_panel(spark: SparkSession, root: str, max_missing_share: float = 0.05) -> DataFrame:
    """Dates on which every retained symbol has a close, after dropping sparse symbols."""
    closes = _closes(spark, root)
    n_dates = closes.select("trade_date").distinct().count()
    kept = (closes.groupBy("symbol").agg(F.count("close").alias("n_present"))
            .where((n_dates - F.col("n_present")) / F.lit(n_dates) <= max_missing_share).select("symbol"))
    panel = closes.join(kept, "symbol", "left_semi")
    n_kept = kept.count()
    full_dates = (panel.groupBy("trade_date").agg(F.count("close").alias("n"))
                  .where(F.col("n") == n_kept).select("trade_date"))
    return (panel.join(full_dates, "trade_date", "left_semi")
                 .select("symbol", "trade_date", "close"))


def log_return_features(spark: SparkSession, root: str) -> DataFrame:
    out = timeseries.log_return_features(_closes(spark, root))
    return out.select("symbol", "trade_date", "log_ret_1", "log_ret_5", "log_ret_21", "mom_5", "mom_21")


def realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    out = timeseries.realized_volatility(_returns(spark, root))
    return out.select("symbol", "trade_date", "vol_5", "vol_21", "vol_63", "vol_ratio", "vol_z")


def rolling_return_moments(spark: SparkSession, root: str) -> DataFrame:
    out = timeseries.rolling_moments(_returns(spark, root))
    return out.select("symbol", "trade_date", "skew_63", "kurt_63")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    out = timeseries.bollinger(_closes(spark, root))
    return out.select("symbol", "trade_date", "mid", "upper", "lower", "width", "position")


def trend_oscillators(spark: SparkSession, root: str) -> DataFrame:
    return recursive.trend_oscillators(_closes(spark, root))


def rolling_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.rolling_drawdown(_closes(spark, root)).select("symbol", "trade_date", "drawdown_252")


def rolling_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    out = timeseries.rolling_autocorrelation(_returns(spark, root))
    return out.select("symbol", "trade_date", "ac_1", "ac_5")


def rolling_pair_correlation(spark: SparkSession, root: str, window: int = 63,
                             min_pairs: int = 31) -> DataFrame:
    pairs = trailing_pair_correlations(_returns(spark, root), window, min_pairs)
    dated = pairs.select("symbol_a", "symbol_b", "days", F.posexplode("corrs").alias("place", "corr_63"))
    return dated.select("symbol_a", "symbol_b", F.get("days", "place").alias("trade_date"), "corr_63")


def lagged_close_targets(spark: SparkSession, root: str) -> DataFrame:
    out = timeseries.lag_features(_closes(spark, root))
    return out.select("symbol", "trade_date", "lag_1", "lag_2", "lag_3", "target")


def forward_return_targets(spark: SparkSession, root: str) -> DataFrame:
    out = timeseries.forward_returns(_returns(spark, root), 5, True)
    return out.select("symbol", "trade_date", "fwd_5", "fwd_5_z")


def sliding_windows(spark: SparkSession, root: str, length: int = 30) -> DataFrame:
    rets = _returns(spark, root).where(F.col("log_ret").isNotNull())
    split = timeseries.temporal_split(rets)
    return timeseries.sliding_sequences(split, "log_ret", length)


def asset_return_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.asset_stats(_returns(spark, root))


def annual_moments(spark: SparkSession, root: str) -> DataFrame:
    """Annualised mean per symbol and sample covariance for every ordered pair (a = b included)."""
    rets = _returns(spark, root).select("symbol", "trade_date", "ret")
    # Every symbol meets every other below, which must not work out the returns again each time.
    means = saved(rets.groupBy("symbol").agg((F.avg("ret") * 252).alias("mean_a")), "means")
    cov = F.when(F.col("n") > 1, F.col("cov") / (F.col("n") - 1) * 252).alias("cov")
    orders = F.array(F.struct("symbol_a", "symbol_b"), F.struct(F.col("symbol_b").alias("symbol_a"), F.col("symbol_a").alias("symbol_b")))
    cov = pair_moments(rets, "ret").select(F.explode(F.array_distinct(orders)).alias("p"), cov).select("p.*", "cov")
    # Pairs without a common date have no covariance, but still a row.
    names = means.select(F.col("symbol").alias("symbol_b"))
    pairs = means.withColumnRenamed("symbol", "symbol_a").crossJoin(names)
    return (pairs.join(cov, ["symbol_a", "symbol_b"], "left")
               .select("symbol_a", "symbol_b", "mean_a", "cov"))


def performance_report(spark: SparkSession, root: str, rf: float = 0.04) -> DataFrame:
    return stats.performance_geometric(_returns(spark, root), rf)


def tail_risk(spark: SparkSession, root: str) -> DataFrame:
    return stats.tail_risk(_returns(spark, root))


def calendar_returns(spark: SparkSession, root: str) -> DataFrame:
    out = stats.calendar_returns(_returns(spark, root))
    return out.select("symbol", F.col("year").cast("int"), F.col("month").cast("int"), "month_return",
                      "year_return", "best_month", "worst_month")


def sharpe_difference_test(spark: SparkSession, root: str, benchmark: str = BENCHMARK) -> DataFrame:
    rets = _returns(spark, root)
    bench = rets.where(F.col("symbol") == benchmark).select("trade_date", "ret")
    others = rets.where(F.col("symbol") != benchmark)
    return stats.sharpe_difference_test(others, bench)


def information_coefficient(spark: SparkSession, root: str) -> DataFrame:
    return stats.information_coefficient(_returns(spark, root))


def recent_price_summary(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    latest = B.latest_bars(_bars(spark, root))
    if as_of is None:
        as_of = latest.agg(F.max("trade_date")).first()[0]
    return stats.price_summary(latest, as_of, days)


def return_histogram(spark: SparkSession, root: str, bins: int = 60) -> DataFrame:
    return stats.equal_width_histogram(_returns(spark, root), ["symbol"], "ret", bins)


def rolling_sharpe(spark: SparkSession, root: str, window: int = 63, rf: float = 0.04) -> DataFrame:
    """How each symbol's risk-adjusted return has moved over time."""
    rets = B.with_returns(B.finite_closes(_closes(spark, root)))
    return stats.rolling_sharpe(rets, window, rf).select("symbol", "trade_date", "sharpe")


def asset_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Which assets had the best recent risk-adjusted return on each trading day, with the best ``k`` marked."""
    scores = saved(rolling_sharpe(spark, root).where(F.col("sharpe").isNotNull() & (F.col("symbol") != BENCHMARK)), "scores")
    best = best_per_key(scores, ["trade_date"], [F.col("sharpe").desc(), F.col("symbol")], k).select("trade_date", "symbol", F.lit(True).alias("is_top"))
    ranked = average_ranks(scores, "sharpe", ["trade_date"]).join(best, ["trade_date", "symbol"], "left")
    return ranked.select("trade_date", "symbol", "sharpe", F.floor("rank").cast("int").alias("rank"), F.coalesce("is_top", F.lit(False)).alias("is_top"))


def robust_scaled_features(spark: SparkSession, root: str) -> DataFrame:
    """Return features ready for model training: split by time, scaled without looking ahead."""
    names = ["log_ret_1", "log_ret_5", "log_ret_21", "mom_5", "mom_21"]
    scaled = timeseries.robust_scale(log_return_features(spark, root), names)
    return scaled.select("symbol", "trade_date", "split", *names)


def technical_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's latest indicators, as figures and as one line for a reader or a prompt."""
    closes = B.finite_closes(_closes(spark, root)).where(F.col("close").isNotNull())
    w = B.by_symbol()
    rows = B.with_returns(closes)
    for n in (1, 5, 20):
        rows = rows.withColumn(f"return_{n}d", F.col("close") / F.lag("close", n).over(w) - 1)
    month = B.rows_back(20)
    vol = F.when(F.count("log_ret").over(month) == 20, F.stddev_samp("log_ret").over(month) * SQRT_ANNUAL)
    rows = rows.withColumn("volatility_20d", vol)
    newest_first = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    year = rows.withColumn("_age", F.row_number().over(newest_first)).where(F.col("_age") <= 252)
    year = year.withColumn("_drop", F.col("close") / F.max("close").over(B.cumulative()) - 1)
    figures = ["return_1d", "return_5d", "return_20d", "volatility_20d"]
    latest = year.groupBy("symbol").agg(F.max_by(F.struct("trade_date", *figures), "trade_date").alias("r"),
                                        F.min("_drop").alias("max_drawdown_1y")).select("symbol", "r.*", "max_drawdown_1y")
    trend = recursive.trend_oscillators(closes).groupBy("symbol").agg(
        F.max_by(F.struct((F.col("rsi") * 100).alias("rsi"), "macd", "macd_signal"), "trade_date").alias("t"))
    out = latest.join(trend.select("symbol", "t.*"), "symbol").withColumn(
        "rsi_label", F.when(F.col("rsi") < 30, "oversold").when(F.col("rsi") > 70, "overbought")
        .when(F.col("rsi").isNotNull(), "neutral"))

    def shown(name: str, pattern: str, factor: int = 1) -> F.Column:
        return F.when(F.col(name).isNotNull(), F.format_string(pattern, F.col(name) * factor)).otherwise("N/A")

    parts = [F.col("symbol"), F.lit(": RSI "), shown("rsi", "%.1f"), F.lit(" ("), F.coalesce("rsi_label", F.lit("N/A")),
             F.lit("), MACD "), shown("macd", "%.5f"), F.lit(" with signal "), shown("macd_signal", "%.5f")]
    for name, label in [("return_1d", "1-day return"), ("return_5d", "5-day return"), ("return_20d", "20-day return"),
                        ("volatility_20d", "volatility"), ("max_drawdown_1y", "worst drawdown in a year")]:
        parts += [F.lit(f", {label} "), shown(name, "%.2f%%", 100)]
    return out.select("symbol", "trade_date", "rsi", "rsi_label", "macd", "macd_signal", "return_1d", "return_5d",
                      "return_20d", "volatility_20d", "max_drawdown_1y", F.concat(*parts).alias("line"))


def next_close_forecast(spark: SparkSession, root: str, coverage: int = 95) -> DataFrame:
    """What each symbol's next close may be, with an interval that held-out errors support."""
    examples = timeseries.lag_features(B.finite_closes(_closes(spark, root)))
    return forecast_with_interval(examples, ["lag_1", "lag_2", "lag_3"], "target", coverage)

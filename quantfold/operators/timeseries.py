"""Row-count window features over each symbol's ordered trading days.

All features of one symbol share ``Window.partitionBy(symbol).orderBy(trade_date)``,
so Spark sorts each partition once and evaluates every frame in the same pass. Frames
count rows, not calendar days: a year is 252 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions.stats import (SQRT_ANNUAL, corrected_kurt, corrected_skew,
                                       pair_count, safe_corr)
from quantfold.operators.bars import by_symbol, cumulative, rows_back


def log_return_features(closes: DataFrame, horizons=(1, 5, 21), momentum=(5, 21)) -> DataFrame:
    """Log returns over ``horizons`` rows and simple momentum over forward-filled prices."""
    w = by_symbol()
    out = closes.withColumn("_p", F.last("close", ignorenulls=True).over(cumulative()))
    for h in horizons:
        out = out.withColumn(f"log_ret_{h}", F.log("close") - F.log(F.lag("close", h).over(w)))
    for h in momentum:
        out = out.withColumn(f"mom_{h}", F.col("_p") / F.lag("_p", h).over(w) - 1)
    return out.drop("_p")


def rolling_vol(r, window: int, min_count: int) -> F.Column:
    frame = rows_back(window)
    sd = F.stddev_samp(r).over(frame)
    return F.when(F.count(r).over(frame) >= min_count, sd * SQRT_ANNUAL)


def realized_volatility(rets: DataFrame, windows=(5, 21, 63)) -> DataFrame:
    """Annualised rolling volatility of ``log_ret``, the 5/63 ratio and a 21-row z-score."""
    r = F.col("log_ret")
    out = rets
    for w in windows:
        out = out.withColumn(f"vol_{w}", rolling_vol(r, w, w // 2))
    out = (out.withColumn("_v5", rolling_vol(r, 5, 3))
              .withColumn("_v63", rolling_vol(r, 63, 30))
              .withColumn("vol_ratio", F.try_divide(F.col("_v5"), F.when(F.col("_v63") != 0, F.col("_v63"))))
              .withColumn("_v21", rolling_vol(r, 21, 10)))
    year = rows_back(252)
    mean_v = F.avg("_v21").over(year)
    sd_v = F.stddev_samp("_v21").over(year)
    enough = F.count("_v21").over(year) >= 126
    out = out.withColumn("vol_z", F.when(enough & (sd_v > 0), (F.col("_v21") - mean_v) / sd_v))
    return out.drop("_v5", "_v63", "_v21")


def rolling_moments(rets: DataFrame, window: int = 63, min_count: int = 31) -> DataFrame:
    """Bias-corrected rolling skewness and excess kurtosis of ``log_ret``."""
    frame = rows_back(window)
    r = F.col("log_ret")
    n = F.count(r).over(frame)
    return (rets.withColumn(f"skew_{window}", F.when(n >= min_count, corrected_skew(r, frame)))
                .withColumn(f"kurt_{window}", F.when(n >= min_count, corrected_kurt(r, frame))))


def bollinger(closes: DataFrame, window: int = 20, k: float = 2.0) -> DataFrame:
    """Bands of mean +- k population deviations, only over full windows of present closes."""
    frame = rows_back(window)
    full = F.count("close").over(frame) == window
    mid = F.when(full, F.avg("close").over(frame))
    sd = F.when(full, F.stddev_pop("close").over(frame))
    out = (closes.withColumn("mid", mid)
           .withColumn("upper", F.col("mid") + k * sd)
           .withColumn("lower", F.col("mid") - k * sd))
    band = F.col("upper") - F.col("lower")
    return (out.withColumn("width", F.try_divide(band, F.col("mid")))
               .withColumn("position", F.when(band != 0, F.try_divide(F.col("close") - F.col("lower"), band))))


def rolling_drawdown(closes: DataFrame, window: int = 252, min_count: int = 63) -> DataFrame:
    """Close over its rolling maximum, minus one; NULL before ``min_count`` closes."""
    frame = rows_back(window)
    ok = F.col("close").isNotNull() & (F.count("close").over(frame) >= min_count)
    return closes.withColumn(f"drawdown_{window}",
                             F.when(ok, F.col("close") / F.max("close").over(frame) - 1))


def rolling_autocorrelation(rets: DataFrame, lags=(1, 5), window: int = 63) -> DataFrame:
    """Correlation of ``log_ret`` with its own lag over the ``window`` rows before each row.

    The current row is excluded from the frame, so the value is known before the day.
    """
    frame = by_symbol().rowsBetween(-window, -1)
    out = rets
    for lag in lags:
        lagged = F.lag("log_ret", lag).over(by_symbol())
        out = out.withColumn(f"_l{lag}", lagged)
        x, y = F.col("log_ret"), F.col(f"_l{lag}")
        out = out.withColumn(f"ac_{lag}", F.when(pair_count(x, y, frame) >= 3, safe_corr(x, y, frame)))
    return out.drop(*[f"_l{lag}" for lag in lags])


def lag_features(closes: DataFrame, lags: int = 3) -> DataFrame:
    """Closes 1..lags rows back as inputs and the next close as target; incomplete rows dropped."""
    w = by_symbol()
    out = closes
    for i in range(1, lags + 1):
        out = out.withColumn(f"lag_{i}", F.lag("close", i).over(w))
    out = out.withColumn("target", F.lead("close", 1).over(w))
    need = [f"lag_{i}" for i in range(1, lags + 1)] + ["target"]
    return out.dropna(subset=need)


def forward_returns(rets: DataFrame, horizon: int = 5, normalize: bool = True) -> DataFrame:
    """Sum of the next ``horizon`` log returns, with an optional per-symbol z-score."""
    w = by_symbol()
    ahead = w.rowsBetween(1, horizon)
    out = (rets.withColumn("_n", F.count("log_ret").over(ahead))
               .withColumn("_rn", F.row_number().over(w))
               .withColumn(f"fwd_{horizon}", F.sum("log_ret").over(ahead))
               .where((F.col("_n") == horizon) & (F.col("_rn") >= horizon)))
    if normalize:
        whole = Window.partitionBy("symbol")
        fwd = F.col(f"fwd_{horizon}")
        out = out.withColumn(f"fwd_{horizon}_z",
                             (fwd - F.avg(fwd).over(whole)) / (F.stddev_pop(fwd).over(whole) + 1e-8))
    return out.drop("_n", "_rn")


def temporal_split(df: DataFrame, key: str = "symbol", order: str = "trade_date",
                   train: float = 0.7, val: float = 0.15) -> DataFrame:
    """Label rows train/val/test by position: first int(n*train), next int(n*val), the rest."""
    w = Window.partitionBy(key).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    idx = F.row_number().over(w) - 1
    n_train = F.floor(n * train)
    n_val = F.floor(n * val)
    return (df.withColumn("_i", idx).withColumn("_nt", n_train).withColumn("_nv", n_val)
              .withColumn("split", F.when(F.col("_i") < F.col("_nt"), "train")
                          .when(F.col("_i") < F.col("_nt") + F.col("_nv"), "val")
                          .otherwise("test"))
              .drop("_i", "_nt", "_nv"))


def sliding_sequences(df: DataFrame, value: str = "log_ret", length: int = 30,
                      key: str = "symbol", order: str = "trade_date") -> DataFrame:
    """Overlapping windows of ``length`` consecutive values that never cross a split."""
    frame = Window.partitionBy(key, "split").orderBy(order).rowsBetween(-(length - 1), 0)
    return (df.withColumn("seq", F.collect_list(value).over(frame))
              .where(F.size("seq") == length)
              .select(key, "split", F.col(order).alias("end_date"), "seq"))


def symbol_spans(closes: DataFrame) -> DataFrame:
    """First and last trade_date of each symbol."""
    return closes.groupBy("symbol").agg(F.min("trade_date").alias("first_date"),
                                        F.max("trade_date").alias("last_date"))


def calendar_panel(spans: DataFrame, calendar: DataFrame) -> DataFrame:
    """(symbol, trade_date) for every calendar date inside each symbol's span.

    Each span is expanded into days and equi-joined to the calendar, which Spark
    broadcasts at run time when it is small (a trading calendar has about 250 dates a
    year), and shuffle-joins otherwise.
    """
    days = spans.select("symbol", F.explode(F.sequence("first_date", "last_date")).alias("trade_date"))
    return days.join(calendar, "trade_date")


def fill_forward(closes: DataFrame, limit: int = 5) -> DataFrame:
    """Align symbols on the common calendar and fill up to ``limit`` rows of each gap.

    The calendar is every date with at least one present close, so dates on which no
    symbol has a price are dropped.
    """
    calendar = closes.where(F.col("close").isNotNull()).select("trade_date").distinct()
    panel = calendar_panel(symbol_spans(closes), calendar)
    aligned = panel.join(closes, ["symbol", "trade_date"], "left")
    recent = F.last("close", ignorenulls=True).over(by_symbol().rowsBetween(-limit, 0))
    return (aligned.withColumn("close_filled", recent)
                   .withColumn("was_filled", F.col("close").isNull() & F.col("close_filled").isNotNull()))


def fill_both_ways(closes: DataFrame, lo, hi) -> DataFrame:
    """Unlimited forward fill, then backward fill of the leading gap, on the full calendar.

    ``lo`` and ``hi`` bound the calendar (the first and last trade_date of the table).
    """
    calendar = closes.select("trade_date").distinct()
    priced = closes.where(F.col("close").isNotNull()).select("symbol").distinct()
    spans = priced.select("symbol", F.lit(lo).cast("date").alias("first_date"),
                          F.lit(hi).cast("date").alias("last_date"))
    panel = calendar_panel(spans, calendar)
    aligned = panel.join(closes, ["symbol", "trade_date"], "left")
    back = F.last("close", ignorenulls=True).over(cumulative())
    ahead = F.first("close", ignorenulls=True).over(
        by_symbol().rowsBetween(0, Window.unboundedFollowing))
    return aligned.withColumn("close_filled", F.coalesce(back, ahead))


def robust_scale(rows: DataFrame, features: list[str], train: int = 70, val: int = 15,
                 limit: float = 10.0) -> DataFrame:
    """Split each symbol's rows by time and scale ``features`` by its training part.

    The first ``train`` percent of a symbol's rows are 'train', the next ``val`` percent
    'val', the rest 'test'. Each feature loses its training median, is divided by its
    training interquartile range (1 when that is 0) and limited to +-``limit``. Symbols
    without a training row are left out.
    """
    whole = Window.partitionBy("symbol")
    n, pos = F.count(F.lit(1)).over(whole), F.row_number().over(by_symbol())
    n_train, n_val = F.floor(n * train / 100), F.floor(n * val / 100)
    part = F.when(pos <= n_train, "train").when(pos <= n_train + n_val, "val").otherwise("test")
    split = rows.dropna(subset=features).withColumn("_kept", n_train > 0).withColumn("split", part).where("_kept")
    quartiles = split.where(F.col("split") == "train").groupBy("symbol").agg(
        *[F.percentile(c, F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias(f"_q_{c}") for c in features])
    out = split.join(quartiles, "symbol")
    for c in features:
        q = F.col(f"_q_{c}")
        spread = F.when(q[2] > q[0], q[2] - q[0]).otherwise(1.0)
        out = out.withColumn(c, F.greatest(F.least((F.col(c) - q[1]) / spread, F.lit(limit)), F.lit(-limit)))
    return out.drop("_kept", *[f"_q_{c}" for c in features])


def as_known(obs: DataFrame, calendar: DataFrame) -> DataFrame:
    """For each date of ``calendar`` (trade_date) the latest figure of every series that was published by then.

    ``obs`` has series_id, obs_date, vintage, value and more. Of the figures known, that of the
    latest obs_date counts, in its latest vintage. What is known changes with publications
    only, so each series is cut into spans between them, which then meet the calendar.
    """
    rest = [c for c in obs.columns if c not in ("series_id", "obs_date", "vintage")]
    best = obs.where(F.col("value").isNotNull()).groupBy("series_id", "vintage").agg(F.max(F.struct("obs_date", "vintage", *rest)).alias("best"))
    order = Window.partitionBy("series_id").orderBy("vintage")
    known = best.select("series_id", F.max("best").over(order).alias("best"), F.col("vintage").alias("first_date"), F.lead("vintage").over(order).alias("until"))
    last = calendar.agg(F.max("trade_date").alias("last"))
    spans = known.join(F.broadcast(last), F.col("first_date") <= F.col("last")).withColumn("last_date", F.least(F.date_sub("until", 1), "last"))
    days = spans.select("series_id", "best", F.explode(F.sequence("first_date", "last_date")).alias("trade_date"))
    return days.join(calendar, "trade_date").select("trade_date", "series_id", "best.*")


def returns_after(closes: DataFrame, horizons: list[int], wait: int = 7) -> DataFrame:
    """(symbol, day, return_<h>): what a symbol returned over ``h`` closes from its first close after each day.

    That close comes at most ``wait`` days later. Each close serves the days since the one
    before it, so events find theirs by equality and no range is searched.
    """
    order = by_symbol()
    rows = closes.where(F.col("close").isNotNull())
    ahead = [(F.lead("close", h).over(order) / F.col("close") - 1).alias(f"return_{h}") for h in horizons]
    first = F.greatest(F.lag("trade_date").over(order), F.date_sub("trade_date", wait)).alias("first")
    return (rows.select("symbol", "trade_date", first, *ahead)
                .select("symbol", F.explode(F.sequence("first", F.date_sub("trade_date", 1))).alias("day"), *[f"return_{h}" for h in horizons]))

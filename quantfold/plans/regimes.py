"""Regime jobs: the volatility crisis rule on the benchmark, its episodes,
transitions and conditional statistics, a regime-driven allocation backtest, and a
k-means market-state clustering, the basket feature panel with its latent embedding,
Gaussian HMM and Markov-switching regimes, and the whole regime allocation job.

The operators accept any number of series; these jobs run them on the benchmark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantfold.functions.stats import SQRT_ANNUAL, safe_corr
from quantfold.operators import bars as B
from quantfold.operators import hmm, recursive, timeseries
from quantfold.operators import regimes as R
from quantfold.operators.bars import rows_back
from quantfold.operators.graph import trailing_pair_correlations
from quantfold.operators.stats import performance_geometric
from quantfold.operators.timeseries import realized_volatility, temporal_split
from quantfold.session import saved
from quantfold.sources.tables import read_table

BENCHMARK = "MKTX"


def benchmark_returns(spark: SparkSession, root: str, benchmark: str = BENCHMARK) -> DataFrame:
    bars = read_table(spark, root, "price_bars").where(F.col("symbol") == benchmark)
    return B.returns(bars)


def benchmark_regimes(spark: SparkSession, root: str, threshold: float = 0.25) -> DataFrame:
    return R.crisis_regimes(benchmark_returns(spark, root), threshold)


def crisis_regime_episodes(spark: SparkSession, root: str, threshold: float = 0.25) -> DataFrame:
    ep = R.regime_episodes(benchmark_regimes(spark, root, threshold))
    return ep.select("start_date", "end_date", F.col("regime").cast("int"), F.col("length").cast("long"))


def regime_transition_matrix(spark: SparkSession, root: str, threshold: float = 0.25) -> DataFrame:
    m = R.transition_matrix(benchmark_regimes(spark, root, threshold), states=(0, 1))
    return m.select(F.col("from_regime").cast("int"), F.col("to_regime").cast("int"), "prob",
                    "expected_duration")


def regime_conditional_stats(spark: SparkSession, root: str, threshold: float = 0.25) -> DataFrame:
    s = R.regime_stats(benchmark_regimes(spark, root, threshold))
    return s.select(F.col("regime").cast("int"), "frequency", "mean_return", "ann_vol", "sharpe",
                    F.col("n_episodes").cast("long"), "mean_duration", F.col("max_duration").cast("long"))


def regime_rebalance_backtest(spark: SparkSession, root: str, threshold: float = 0.25) -> DataFrame:
    labels = benchmark_regimes(spark, root, threshold)
    out = R.rebalance_backtest(labels, R.allocation_table(spark))
    return out.select("trade_date", "regime", "w_equity", "w_bond", "w_cash", "turnover",
                      F.col("strategy_ret").alias("ret"), "equity_value")


KMEANS_FEATURES = ["f_ret", "f_vol20", "f_mom60", "f_vol_ratio"]


def kmeans_features(rets: DataFrame) -> DataFrame:
    """Log return, 20-row annualised vol, 60-row momentum and the 20/60 vol ratio."""
    w = B.by_symbol()
    vol20 = F.when(F.count("log_ret").over(rows_back(20)) >= 2,
                   F.stddev_samp("log_ret").over(rows_back(20)) * SQRT_ANNUAL)
    vol60 = F.when(F.count("log_ret").over(rows_back(60)) >= 2,
                   F.stddev_samp("log_ret").over(rows_back(60)) * SQRT_ANNUAL)
    x = (rets.withColumn("f_ret", F.col("log_ret"))
             .withColumn("f_vol20", vol20)
             .withColumn("_v60", vol60)
             .withColumn("f_mom60", F.col("close") / F.lag("close", 60).over(w) - 1)
             .withColumn("f_vol_ratio", F.try_divide(F.col("f_vol20"), F.when(F.col("_v60") != 0, F.col("_v60")))))
    return x.dropna(subset=KMEANS_FEATURES).select("symbol", "trade_date", *KMEANS_FEATURES)


def kmeans_states(features: DataFrame, columns: list[str], k: int = 3, n_init: int = 5,
                  max_iter: int = 300, seed: int = 42) -> DataFrame:
    """K-means with the lowest inertia of ``n_init`` starts, run to a Lloyd fixpoint.

    MLlib fits each start with tolerance 0, so it stops only when no centre moves; a
    final Spark pass then checks the fixpoint (every row at its nearest centre, every
    centre the mean of its rows) and repeats Lloyd steps if a start stopped early on
    the iteration cap. Only the k centres travel to the driver.
    """
    vec = VectorAssembler(inputCols=columns, outputCol="features").transform(features)
    best = None
    for i in range(n_init):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=0.0, initMode="k-means||").fit(vec)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    centres = np.array([c.tolist() for c in best[1].clusterCenters()])
    for _ in range(50):
        assigned = _assign(features, columns, centres)
        means = (assigned.groupBy("regime").agg(*[F.avg(c).alias(c) for c in columns]).collect())
        new = centres.copy()
        for r in means:
            new[r["regime"]] = [r[c] for c in columns]
        if np.allclose(new, centres, rtol=0, atol=0):
            break
        centres = new
    return _assign(features, columns, centres)


def _assign(features: DataFrame, columns: list[str], centres: np.ndarray) -> DataFrame:
    dists = [F.sqrt(sum((F.col(c) - float(v)) ** 2 for c, v in zip(columns, centre)))
             for centre in centres]
    arr = F.array(*[F.struct(d.alias("d"), F.lit(i).alias("regime")) for i, d in enumerate(dists)])
    best = F.array_min(arr)
    return features.withColumn("_best", best).withColumn("regime", F.col("_best.regime")) \
        .withColumn("distance", F.col("_best.d")).drop("_best")


def kmeans_regimes(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    feats = kmeans_features(benchmark_returns(spark, root))
    scaled = R.mad_scale(feats, KMEANS_FEATURES, 4.0).cache()
    out = kmeans_states(scaled, KMEANS_FEATURES, k)
    return out.select("trade_date", F.col("regime").cast("int"), "distance")


# ---------------------------------------------------------------- feature panel and hidden states

PER_SYMBOL = ["log_ret_1", "log_ret_5", "log_ret_21", "mom_5", "mom_21", "vol_5", "vol_21", "vol_63",
              "vol_ratio", "vol_z", "skew_63", "kurt_63"]
BENCHMARK_ONLY = ["width", "position", "trend", "macd", "macd_signal", "macd_hist", "rsi", "drawdown_252",
                  "ac_1", "ac_5"]


def basket_closes(spark: SparkSession, root: str, basket: list[str] | None = None,
                  benchmark: str = BENCHMARK) -> DataFrame:
    """Daily closes of the basket plus the benchmark (every symbol when no basket is named).

    The symbol filter is applied to the raw scan, so Parquet skips other symbols.
    """
    bars = read_table(spark, root, "price_bars")
    if basket:
        bars = bars.where(F.col("symbol").isin(sorted(set(basket) | {benchmark})))
    return B.daily_closes(bars)


def feature_series(closes: DataFrame, benchmark: str = BENCHMARK, max_null_share: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """The features of a basket and its benchmark, one row each, and the dates on which all are present.

    Per symbol: 12 return, volatility and moment features; for the benchmark also
    Bollinger position and width, EMA trend, MACD, RSI, drawdown and autocorrelations;
    and the rolling correlation of every unordered symbol pair. n symbols give
    ``12n + 10 + n(n-1)/2`` features. A feature null on more than ``max_null_share``
    of the calendar is dropped. A row ``(feature, days, values)`` holds a feature's whole
    history without nulls, so the many pairs are never shuffled by date. Nor are they stored:
    they take far more room than the prices, so each reader correlates the pairs anew.
    """
    closes = closes.persist()
    rets = B.with_returns(closes)
    per = timeseries.rolling_moments(timeseries.realized_volatility(timeseries.log_return_features(rets)))
    long_per = (per.unpivot(["symbol", "trade_date"], PER_SYMBOL, "name", "value")
                .select("trade_date", F.concat_ws("_", "symbol", "name").alias("feature"), "value"))
    bench_close = closes.where(F.col("symbol") == benchmark)
    bench_rets = rets.where(F.col("symbol") == benchmark)
    bands = timeseries.bollinger(bench_close).select("symbol", "trade_date", "width", "position")
    osc = recursive.trend_oscillators(bench_close).drop("symbol")
    dd = timeseries.rolling_drawdown(bench_close).select("trade_date", "drawdown_252")
    ac = timeseries.rolling_autocorrelation(bench_rets).select("trade_date", "ac_1", "ac_5")
    bench = (bands.join(osc, "trade_date", "left").join(dd, "trade_date", "left")
             .join(ac, "trade_date", "left"))
    long_bench = (bench.unpivot(["symbol", "trade_date"], BENCHMARK_ONLY, "name", "value")
                  .select("trade_date", F.concat_ws("_", "symbol", "name").alias("feature"), "value"))
    pairs = trailing_pair_correlations(rets, defined_only=True).select(
        F.concat_ws("_", F.lit("corr"), "symbol_a", "symbol_b").alias("feature"), "days", F.col("corrs").alias("values"))
    n_dates = closes.select("trade_date").distinct().count()
    # The window chain runs once: its series are written to the shared folder and read back.
    series = saved(_by_feature(long_per.unionByName(long_bench)), "features").unionByName(pairs)
    series = series.where((n_dates - F.size("days")) / F.lit(n_dates) <= max_null_share)
    counts = saved(series.select("days").mapInArrow(_features_per_day, "trade_date date, n long")
                   .groupBy("trade_date").agg(F.sum("n").alias("n")), "dates")
    n_features = counts.where(F.col("trade_date").isNull()).agg(F.sum("n")).first()[0]
    return series, counts.where(F.col("trade_date").isNotNull() & (F.col("n") == F.lit(n_features))).select("trade_date")


def _features_per_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the features have a value on each day, and without a day how many there are."""
    total: Counter = Counter()
    for batch in batches:
        total[None] += batch.num_rows
        days, n = np.unique(batch["days"].flatten().cast(pa.int32()).to_numpy(), return_counts=True)
        total.update(dict(zip(days.tolist(), n.tolist())))
    yield pa.record_batch({"trade_date": pa.array(list(total), pa.int32()).cast(pa.date32()), "n": pa.array(list(total.values()), pa.int64())})


def _by_feature(panel: DataFrame) -> DataFrame:
    """One row ``(feature, days, values)`` per feature of a long panel, without nulls."""
    there = F.col("value").isNotNull() & ~F.isnan("value")
    pairs = F.collect_list(F.when(there, F.struct("trade_date", "value")))
    return panel.groupBy("feature").agg(pairs.alias("_s")).select(
        "feature", F.col("_s.trade_date").alias("days"), F.col("_s.value").alias("values"))


def feature_panel(closes: DataFrame, benchmark: str = BENCHMARK, max_null_share: float = 0.5) -> DataFrame:
    """Long panel ``(trade_date, feature, value)`` of :func:`feature_series`, on the dates when every feature is present.

    The panel stays long (one row per date and feature) so the feature count
    never becomes a column count; pivot it for a small basket when a wide frame is needed.
    """
    series, dates = feature_series(closes, benchmark, max_null_share)
    dated = series.select("feature", "days", F.posexplode("values").alias("place", "value"))
    return dated.select(F.get("days", "place").alias("trade_date"), "feature", "value").join(F.broadcast(dates), "trade_date", "left_semi")


def regime_feature_matrix(spark: SparkSession, root: str, basket: list[str] | None = None,
                          benchmark: str = BENCHMARK) -> DataFrame:
    """Feature panel of the basket (every symbol by default) and the benchmark, long form."""
    closes = basket_closes(spark, root, basket, benchmark)
    return feature_panel(closes, benchmark).select("trade_date", "feature", "value")


def date_split(panel: DataFrame, train: float = 0.7, val: float = 0.15) -> DataFrame:
    """``(trade_date, split)``: first 70% of the panel's dates train, next 15% val, rest test."""
    dates = panel.select("trade_date").distinct().withColumn("series", F.lit("panel"))
    return temporal_split(dates, key="series", train=train, val=val).select("trade_date", "split")


def latent_embedding(panel: DataFrame, split: DataFrame, dim: int = 8) -> DataFrame:
    """Principal axes of a long panel ``(trade_date, feature, value)``, see :func:`embed_series`."""
    return embed_series(_by_feature(panel), split, dim)


def leading_axes(times: Callable[[np.ndarray], np.ndarray], n: int, k: int, width: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, of a symmetric matrix of ``n`` rows, and their eigenvectors.

    Block Lanczos: ``times`` multiplies the matrix with a few columns, so it can stay spread over
    the cluster. Columns join until the eigenvectors no longer change by the product.
    """
    basis, images = np.zeros((n, 0)), np.zeros((n, 0))
    block = np.random.default_rng(0).normal(size=(n, min(n, max(width, 2 * k))))
    while True:
        for _ in range(2):  # once more, since rounding leaves a trace of the basis
            block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
        image = times(block)
        basis, images = np.hstack([basis, block]), np.hstack([images, image])
        inner = basis.T @ images
        sizes, turn = np.linalg.eigh((inner + inner.T) / 2)
        sizes, turn = sizes[::-1][:k], turn[:, ::-1][:, :k]
        axes = basis @ turn
        gap = np.abs(images @ turn - axes * sizes).max(initial=0.0)
        if gap <= 1e-12 * np.abs(sizes).max(initial=0.0) or basis.shape[1] == n:
            return sizes, axes
        block = image[:, :n - basis.shape[1]]


def embed_series(series: DataFrame, split: DataFrame, dim: int = 8) -> DataFrame:
    """Standardise each feature with training-date statistics, then project every date
    onto the top ``dim`` principal axes of the training rows.

    ``series`` holds ``(feature, days, values)`` with a value for every date of ``split``. There
    can be far more features than dates, since pairs of symbols are features too. So the axes come
    from the products of dates summed over all features, a matrix that the trading calendar
    bounds, and not from the covariance of features. That matrix stays on the executors. An axis points to where its most extreme
    training date is positive.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer
    spark = series.sparkSession
    calendar = split.select("trade_date", "split").orderBy("trade_date").toArrow()
    days = calendar["trade_date"].cast(pa.int32()).to_numpy()
    train = np.flatnonzero(pc.equal(calendar["split"], "train").to_numpy(zero_copy_only=False))
    if not len(train):
        return split.select("trade_date", "split", F.lit(None).cast("array<double>").alias("latent"))

    def products(batches):
        total = np.zeros((len(days), len(train)))
        for batch in batches:
            for top in range(0, batch.num_rows, 256):
                part = batch.slice(top, 256)
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part["days"]).to_numpy())
                day = part["days"].flatten().cast(pa.int32()).to_numpy()
                at = np.searchsorted(days, day)
                known = at < len(days)
                known[known] = days[at[known]] == day[known]
                x = np.zeros((part.num_rows, len(days)))
                x[row[known], at[known]] = part["values"].flatten().to_numpy()[known]
                fitted = x[:, train]
                spread = fitted.std(axis=1, ddof=1, keepdims=True) if len(train) > 1 else np.zeros((len(x), 1))
                z = np.where(spread > 0, (x - fitted.mean(axis=1, keepdims=True)) / np.where(spread > 0, spread, 1.0), 0.0)
                total += z.T @ z[:, train]
        yield pa.record_batch({"place": pa.array(np.arange(len(days)), pa.int32()),
                               "sums": pa.FixedSizeListArray.from_arrays(total.ravel(), len(train)).cast(pa.list_(pa.float64()))})

    # Every task hands on a whole matrix, so there are no more tasks than cores.
    parts = series.select("days", "values").coalesce(spark.sparkContext.defaultParallelism).mapInArrow(products, "place int, sums array<double>")
    sums = parts.groupBy("place").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).persist()
    own = sums.where(F.col("place").isin(train.tolist()))

    def times(block: np.ndarray) -> np.ndarray:
        def multiply(batches):
            for batch in batches:
                rows = batch["sums"].flatten().to_numpy().reshape(batch.num_rows, len(train)) @ block
                yield pa.record_batch({"place": batch["place"], "row": pa.array(list(rows), pa.list_(pa.float64()))})

        found = own.mapInArrow(multiply, "place int, row array<double>").toArrow().sort_by("place")
        return pc.list_flatten(found["row"]).to_numpy().reshape(len(train), -1)

    k = min(dim, len(series.select("feature").take(dim)), len(train))
    sizes, axes = leading_axes(times, len(train), k)
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(k)])
    axes = np.where(sizes > 1e-12 * sizes[0], axes / np.sqrt(np.maximum(sizes, 1e-300)), 0.0)

    def project(batches):
        for batch in batches:
            place = batch["place"].to_numpy()
            latent = batch["sums"].flatten().to_numpy().reshape(len(place), len(train)) @ axes
            yield pa.record_batch({"trade_date": pa.array(days[place], pa.int32()).cast(pa.date32()), "latent": pa.array(list(latent), pa.list_(pa.float64()))})

    return sums.mapInArrow(project, "trade_date date, latent array<double>").join(split, "trade_date").select("trade_date", "split", "latent")


def latent_window_embedding(spark: SparkSession, root: str, dim: int = 8) -> DataFrame:
    """Eight-dimensional latent vector per date of the regime feature panel (PCA path)."""
    series, dates = feature_series(basket_closes(spark, root))
    return embed_series(series, date_split(dates).cache(), dim).select("trade_date", "split", "latent")


def hmm_regime_detection(spark: SparkSession, root: str, k: int = 2, n_init: int = 10) -> DataFrame:
    """Gaussian HMM per symbol on (daily log return, 21-row volatility), fitted on each
    symbol's first 70% of dates with ``n_init`` restarts; every date gets its causal
    regime (states ordered by mean return, 0 the lowest) and filtered probabilities."""
    rets = B.returns(read_table(spark, root, "price_bars"))
    feats = realized_volatility(rets, windows=(21,)).select("symbol", "trade_date", "log_ret", "vol_21")
    feats = feats.dropna(subset=["log_ret", "vol_21"])
    split = temporal_split(feats).cache()
    params = hmm.fit_hmm(split.where(F.col("split") == "train"), ["log_ret", "vol_21"], k=k, n_init=n_init,
                         signal="log_ret", key="symbol")
    out = hmm.filter_hmm(split, params, ["log_ret", "vol_21"], key="symbol")
    return out.select(F.col("series").alias("symbol"), "trade_date", "regime", "proba")


def markov_switching_regimes(spark: SparkSession, root: str, k: int = 2, order: int = 0,
                             switching_variance: bool = True) -> DataFrame:
    """Hamilton switching-mean, switching-variance model per symbol's daily log returns,
    with optional autoregressive terms; regimes ordered by variance (0 the calmest)."""
    rets = B.returns(read_table(spark, root, "price_bars"))
    out = hmm.markov_switching(rets, "log_ret", k=k, order=order, switching_variance=switching_variance,
                               key="symbol")
    return out.withColumnRenamed("series", "symbol")


def soft_allocation(proba: DataFrame, allocations: DataFrame, min_confidence: float = 0.6,
                    fallback: int = 0) -> DataFrame:
    """Probability-weighted target mix per date; the ``fallback`` regime's mix when the
    top probability is under ``min_confidence``. ``proba`` holds ``trade_date, proba``."""
    x = proba.select("trade_date", "proba", F.posexplode("proba").alias("regime", "p"))
    x = x.join(F.broadcast(allocations), "regime")
    mixed = x.groupBy("trade_date").agg(
        F.max("p").alias("top"),
        *[F.sum(F.col("p") * F.col(f"t_{a}")).alias(f"m_{a}") for a in ("equity", "bond", "cash")])
    fb = allocations.where(F.col("regime") == fallback).first()
    out = mixed
    for a in ("equity", "bond", "cash"):
        out = out.withColumn(f"t_{a}", F.when(F.col("top") >= min_confidence, F.col(f"m_{a}"))
                             .otherwise(F.lit(float(fb[f"t_{a}"]))))
    return out.select("trade_date", "top", "t_equity", "t_bond", "t_cash")


def regime_allocation_backtest(spark: SparkSession, root: str, k: int = 2, n_init: int = 10,
                               cost: float = 0.001, threshold: float = 0.05, rf: float = 0.04) -> DataFrame:
    """Whole regime job on the benchmark and the basket.

    Feature panel from prices, chronological split with training-only scaling, an
    eight-dimensional latent embedding, a Gaussian HMM fitted on the training dates,
    causal regime probabilities for every date, a soft regime-driven equity/bond/cash
    mix rebalanced at a 5% L1 threshold with 10 bp costs, and a strategy report (total
    return, annualised return and volatility, Sharpe, maximum drawdown) for the test
    dates next to buy-and-hold of the benchmark.
    """
    series, dates = feature_series(basket_closes(spark, root))
    split = date_split(dates).cache()
    latent = embed_series(series, split).withColumn("series", F.lit(BENCHMARK))
    dims = [f"l{i}" for i in range(8)]
    for i, c in enumerate(dims):
        latent = latent.withColumn(c, F.col("latent")[i])
    latent = latent.cache()
    bench = benchmark_returns(spark, root).select("trade_date", "ret", "log_ret")
    train = latent.where(F.col("split") == "train").join(bench, "trade_date", "left")
    params = hmm.fit_hmm(train, dims, k=k, n_init=n_init, signal="log_ret")
    proba = hmm.filter_hmm(latent, params, dims)
    targets = soft_allocation(proba.select("trade_date", "proba"), R.allocation_table(spark))
    # Targets known at the close of day t are held from t + 1: the rebalance operator
    # applies yesterday's weights to today's return.
    test = (targets.join(split.where(F.col("split") == "test"), "trade_date")
            .join(bench, "trade_date").withColumn("symbol", F.lit("regime_strategy")))
    allocations = test.select("symbol", "trade_date", "ret", "t_equity", "t_bond", "t_cash")
    w = Window.partitionBy("symbol").orderBy("trade_date")
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    assets = ["equity", "bond", "cash"]
    first = F.row_number().over(w) == 1
    l1 = sum(F.abs(F.col(f"t_{a}") - F.lag(f"t_{a}").over(w)) for a in assets)
    x = allocations.withColumn("_first", first).withColumn("_rebal", F.col("_first") | (l1 > threshold))
    for a in assets:
        x = x.withColumn(f"w_{a}", F.last(F.when(F.col("_rebal"), F.col(f"t_{a}")), ignorenulls=True).over(cum))
    turnover = F.coalesce(sum(F.abs(F.col(f"w_{a}") - F.lag(f"w_{a}").over(w)) for a in assets), F.lit(0.0))
    x = x.withColumn("turnover", F.when(F.col("_first"), 0.0).otherwise(turnover))
    held = {a: F.when(F.col("_first"), F.col(f"w_{a}")).otherwise(F.lag(f"w_{a}").over(w)) for a in assets}
    eq_ret = F.when(F.col("_first"), 0.0).otherwise(F.col("ret"))
    x = x.withColumn("strategy_ret", held["equity"] * eq_ret + (held["bond"] + held["cash"]) * (rf / 252)
                     - F.col("turnover") * cost)
    strat = x.select("symbol", "trade_date", F.col("strategy_ret").alias("ret"), "turnover")
    hold = (bench.join(split.where(F.col("split") == "test"), "trade_date")
            .select(F.lit("buy_and_hold").alias("symbol"), "trade_date", "ret", F.lit(0.0).alias("turnover")))
    both = strat.unionByName(hold)
    report = performance_geometric(both.select("symbol", "trade_date", "ret"), rf)
    costs = both.groupBy("symbol").agg(F.sum("turnover").alias("total_turnover"),
                                       (F.sum("turnover") * cost).alias("total_cost"))
    return report.join(costs, "symbol").withColumnRenamed("symbol", "strategy")


def regime_quality(labels: DataFrame, rets: DataFrame, min_share: float = 0.05, min_duration: float = 5.0,
                   min_ic: float = 0.02) -> DataFrame:
    """Quality of a regime labelling per symbol.

    ``labels`` holds ``symbol, trade_date, regime, proba``; ``rets`` holds ``symbol,
    trade_date, log_ret``. Fails when a state holds under ``min_share`` of the dates or
    the mean episode length is under ``min_duration`` rows; warns when mean returns
    do not rise with the state number, or when the top state's probability has an
    information coefficient (correlation with the next day's return) under ``min_ic``
    in absolute value.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    x = (labels.join(rets.select("symbol", "trade_date", "log_ret"), ["symbol", "trade_date"], "left")
         .withColumn("next_ret", F.lead("log_ret").over(w))
         .withColumn("top_p", F.element_at("proba", -1)))
    n_states = F.size(F.first("proba"))
    per_symbol = x.groupBy("symbol").agg(n_states.alias("n_states"), F.count(F.lit(1)).alias("n_dates"),
                                         safe_corr("top_p", "next_ret").alias("ic"))
    per_state = x.groupBy("symbol", "regime").agg(F.count(F.lit(1)).alias("n"), F.avg("log_ret").alias("mean_ret"))
    order = Window.partitionBy("symbol").orderBy("regime")
    per_state = per_state.withColumn("_drop", F.lag("mean_ret").over(order) > F.col("mean_ret"))
    states = per_state.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_used"), F.min("n").alias("min_n"),
                                             F.max(F.col("_drop").cast("int")).alias("_misordered"))
    episodes = R.regime_episodes(labels.select("symbol", "trade_date", "regime"))
    dur = episodes.groupBy("symbol").agg(F.avg("length").alias("mean_duration"))
    q = per_symbol.join(states, "symbol").join(dur, "symbol")
    share = F.when(F.col("n_used") < F.col("n_states"), F.lit(0.0)).otherwise(F.col("min_n") / F.col("n_dates"))
    q = q.withColumn("min_state_share", share)
    failed = (F.col("min_state_share") < min_share) | (F.col("mean_duration") < min_duration)
    warnings = F.array_compact(F.array(
        F.when(F.coalesce(F.col("_misordered"), F.lit(0)) == 1, F.lit("mean returns not increasing with state")),
        F.when(F.col("ic").isNull() | (F.abs("ic") < min_ic), F.lit("weak information coefficient"))))
    status = F.when(failed, "fail").when(F.size(warnings) > 0, "warn").otherwise("ok")
    return q.select("symbol", "n_states", "n_dates", "min_state_share", "mean_duration", "ic",
                    warnings.alias("warnings"), status.alias("status"))


def regime_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Quality report of the per-symbol Gaussian HMM regimes (see :func:`regime_quality`)."""
    labels = hmm_regime_detection(spark, root)
    rets = B.returns(read_table(spark, root, "price_bars"))
    return regime_quality(labels, rets)


def soft_regime_allocation(spark: SparkSession, root: str, min_confidence: float = 0.6) -> DataFrame:
    """Per date, the benchmark's probability-weighted equity/bond/cash targets from its
    causal HMM regime probabilities; the defensive mix when the top probability is
    under ``min_confidence``."""
    labels = hmm_regime_detection(spark, root).where(F.col("symbol") == BENCHMARK)
    return soft_allocation(labels.select("trade_date", "proba"), R.allocation_table(spark), min_confidence)


def turbulence_model(rets: DataFrame, wide: float = 1.5, narrow: float = 0.75, stay: float = 0.95) -> DataFrame:
    """A two-state model per symbol, turbulent (0) and calm (1), set from its return deviation."""
    s = F.coalesce(F.stddev_samp("log_ret"), F.lit(0.0))
    variances = [F.pow(F.greatest(s * k, F.lit(1e-4)), 2) for k in (wide, narrow)]
    mean = F.avg("log_ret")

    def doubles(*values: float) -> F.Column:
        return F.array(*[F.lit(float(v)) for v in values])

    return rets.groupBy(F.col("symbol").alias("series")).agg(
        F.lit(2).alias("k"), doubles(0).alias("center"), doubles(1).alias("scale"), doubles(0.5, 0.5).alias("start"),
        doubles(stay, 1 - stay, 1 - stay, stay).alias("trans"), F.array(mean, mean).alias("means"),
        F.array(*variances).alias("covs"))


def regime_path_decoding(spark: SparkSession, root: str, model: DataFrame | None = None) -> DataFrame:
    """Which stretches of each symbol's history were turbulent, seen from its end.

    ``model`` holds one row of hidden Markov parameters per symbol over ``log_ret``, as
    ``hmm.fit_hmm`` returns them; without it, :func:`turbulence_model` sets them.
    """
    rets = B.with_returns(B.finite_closes(B.daily_closes(read_table(spark, root, "price_bars"))))
    rets = rets.where(F.col("log_ret").isNotNull())
    path = hmm.decode_hmm(rets, turbulence_model(rets) if model is None else model, ["log_ret"], key="symbol")
    return path.withColumnRenamed("series", "symbol")


def monthly_regime_vote(spark: SparkSession, root: str, threshold: float = 0.25) -> DataFrame:
    """The market's state by a monthly vote of two models, bear at once when a crisis breaks out.

    A crisis is a short-term volatility above ``threshold``. After one, the state stays bear
    until the next vote.
    """
    rets = benchmark_returns(spark, root)
    crises = R.crisis_regimes(rets, threshold).select("trade_date", (F.col("regime") == 0).alias("crisis"))
    days = B.finite_closes(rets).where(F.col("close").isNotNull()).select("symbol", "trade_date", "close")
    labels = ["kmeans_label", "hmm_label", "vote"]
    voted = R.monthly_votes(days).select("symbol", "trade_date", F.struct(F.col("trade_date").alias("voted_on"), *labels).alias("v"))
    rows = days.join(voted, ["symbol", "trade_date"], "left").join(crises, "trade_date", "left")
    rows = rows.withColumn("v", F.last("v", ignorenulls=True).over(B.cumulative())).where(F.col("v").isNotNull())
    rows = rows.select("symbol", "trade_date", "v.*", F.coalesce("crisis", F.lit(False)).alias("crisis"))
    since = Window.partitionBy("symbol", "voted_on").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    alarm = F.max("crisis").over(since)
    return rows.select("trade_date", *labels, "crisis", F.when(alarm, "bear").otherwise(F.col("vote")).alias("regime"))

"""Forecasts with prediction intervals, one small random forest per symbol.

A symbol has one example per trading day, so each forest fits in one task, and Spark
spreads the symbols.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quantfold.operators.bars import spread


def tree_predictions(x: np.ndarray, y: np.ndarray, new: np.ndarray, depth: int, min_leaf: int) -> np.ndarray:
    """Fit one regression tree on (x, y) by least squares and predict the rows of ``new``."""
    out = np.full(len(new), y.mean())
    if depth == 0 or len(y) < 2 * min_leaf or len(new) == 0:
        return out
    order = np.argsort(x, axis=0, kind="stable")
    values = np.take_along_axis(x, order, axis=0)
    left = np.cumsum(y[order], axis=0)[:-1]
    n = np.arange(1, len(y))[:, None]
    gain = left**2 / n + (y.sum() - left) ** 2 / (len(y) - n)
    allowed = (values[1:] > values[:-1]) & (n >= min_leaf) & (len(y) - n >= min_leaf)
    if not allowed.any():
        return out
    row, col = np.unravel_index(np.where(allowed, gain, -np.inf).argmax(), gain.shape)
    cut = values[row, col]
    low, new_low = x[:, col] <= cut, new[:, col] <= cut
    out[new_low] = tree_predictions(x[low], y[low], new[new_low], depth - 1, min_leaf)
    out[~new_low] = tree_predictions(x[~low], y[~low], new[~new_low], depth - 1, min_leaf)
    return out


def forest_predictions(x: np.ndarray, y: np.ndarray, new: np.ndarray, seed: int, trees: int = 100, depth: int = 8,
                       min_leaf: int = 3) -> np.ndarray:
    """Mean prediction of ``trees`` trees, each grown on rows drawn with replacement."""
    rng = np.random.default_rng(seed)
    total = np.zeros(len(new))
    for _ in range(trees):
        drawn = rng.integers(0, len(y), len(y))
        total += tree_predictions(x[drawn], y[drawn], new, depth, min_leaf)
    return np.clip(total / trees, y.min(), y.max())


def forecast_with_interval(examples: DataFrame, inputs: list[str], target: str, coverage: int = 95) -> DataFrame:
    """Forecast ``target`` per symbol, with a split-conformal interval of ``coverage`` percent.

    Of a symbol's examples in date order, the first 80% are for training. The last tenth
    of those calibrates: the forest never sees it, and its absolute errors give the half
    width of the interval. One row comes back per calibration and test example. With too
    few calibration errors for the coverage, both bounds are NULL. Symbols with fewer than
    two training examples give no rows.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        n_train = 8 * len(pdf) // 10
        n_held = -(-n_train // 10)
        first = n_train - n_held if n_train >= 2 else len(pdf)
        rest = pdf.iloc[first:]
        out = pd.DataFrame({"symbol": rest["symbol"], "trade_date": rest["trade_date"], "part": "test",
                            "actual": rest[target], "prediction": np.nan, "lower": None, "upper": None})
        if rest.empty:
            return out
        x, y = pdf[inputs].to_numpy(dtype=float), pdf[target].to_numpy(dtype=float)
        seed = zlib.crc32(str(pdf["symbol"].iloc[0]).encode())
        out["prediction"] = forest_predictions(x[:first], y[:first], x[first:], seed)
        out.iloc[:n_held, out.columns.get_loc("part")] = "calibration"
        errors = np.sort(np.abs(out["actual"] - out["prediction"]).to_numpy()[:n_held])
        k = -(-coverage * (n_held + 1) // 100)
        if k <= n_held:
            out["lower"] = out["prediction"] - errors[k - 1]
            out["upper"] = out["prediction"] + errors[k - 1]
        return out

    return spread(examples.select("symbol", "trade_date", *inputs, target), "symbol").groupBy("symbol").applyInPandas(
        run, "symbol string, trade_date date, part string, actual double, prediction double, lower double, upper double")

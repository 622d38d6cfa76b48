"""Exact quantiles and neighbours where many values tie."""

import math

import numpy as np

from quantfold.operators.quantiles import exact_quantiles


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    wide = np.exp(rng.normal(0, 80, 3000))
    rows = [(float(a), float(b), None if i % 3 else float(i % 7), None) for i, (a, b) in enumerate(zip(rng.normal(size=3000), wide))]
    rows += [(math.nan, 1.0, 3.0, None), (0.5, -1e308, 3.0, None), (0.5, 1e308, 3.0, None)] + [(0.25, 2.0, None, None)] * 500
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(5)
    probs = [0.0, 0.01, 0.25, 0.5, 0.955, 1.0]
    got = exact_quantiles(df, ["a", "b", "c", "d"], probs, bins=10)
    for i, name in enumerate("abc"):
        values = np.array([r[i] for r in rows if r[i] is not None and not math.isnan(r[i])])
        np.testing.assert_allclose(got[name], np.quantile(values, probs), rtol=1e-9)
    assert got["d"] == [None] * 6
    assert exact_quantiles(df.limit(0), ["a"], [0.5]) == {"a": [None]}
    df = spark.createDataFrame([(math.inf,), (-math.inf,), (1.0,), (2.0,), (5e-324,)], "a double")
    assert exact_quantiles(df, ["a"], [0.0, 0.5, 1.0]) == {"a": [-math.inf, 1.0, math.inf]}

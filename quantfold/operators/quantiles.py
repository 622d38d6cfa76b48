"""Exact quantiles of whole columns, without gathering a column in one task."""

from __future__ import annotations

from math import ceil, floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.session import saved


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], bins: int = 1000) -> dict[str, list[float | None]]:
    """The quantiles of each column, interpolated linearly between neighbouring values.

    Each pass cuts the range that must hold a wanted value into ``bins``, counts them, and
    goes on with the least and greatest value of one bin, until these are equal. All
    columns share the passes, mostly three to five, and only counts reach the driver.
    Nulls and NaN count as missing; a column without values gives None.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)]))
    values = saved(df.select(pairs.alias("p")).select("p.*").where("value IS NOT NULL AND NOT isnan(value)"), "values")
    whole = {r["column"]: r for r in values.groupBy("column").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()}
    # (column, place from 0) of each order statistic -> range that holds it, and its place there.
    open_, found = {}, {}
    for i, r in whole.items():
        for p in probs:
            for place in (floor(p * (r["n"] - 1)), ceil(p * (r["n"] - 1))):
                open_[i, place] = (r["low"], r["high"], place)
    while True:
        found |= {key: low for key, (low, high, _) in open_.items() if low == high}
        open_ = {key: state for key, state in open_.items() if key not in found}
        if not open_:
            break
        ranges = sorted({(key[0], low, high) for key, (low, high, _) in open_.items()})
        table = df.sparkSession.createDataFrame([(*r, n) for n, r in enumerate(ranges)], "column int, low double, high double, part int")
        # Halves, so that the width of a range never overflows. The two ends have bins of their own, so each pass gets on.
        place = F.nanvl((F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2), F.lit(0.0))
        number = F.when(F.col("value") == F.col("low"), -1).when(F.col("value") == F.col("high"), bins).otherwise(F.least(F.floor(place * bins), F.lit(bins - 1)))
        inside = values.join(F.broadcast(table), "column").where("value BETWEEN low AND high")
        counts = inside.groupBy("part", number.alias("bin")).agg(
            F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).orderBy("part", "bin").collect()
        by_range = {r: [c for c in counts if c["part"] == n] for n, r in enumerate(ranges)}
        for key, (low, high, left) in open_.items():
            for c in by_range[key[0], low, high]:
                if left < c["n"]:
                    open_[key] = (c["low"], c["high"], left)
                    break
                left -= c["n"]

    def quantile(i: int, p: float) -> float | None:
        if i not in whole:
            return None
        at = p * (whole[i]["n"] - 1)
        low, high = floor(at), ceil(at)
        return found[i, low] if low == high else (high - at) * found[i, low] + (at - low) * found[i, high]

    return {c: [quantile(i, p) for p in probs] for i, c in enumerate(columns)}

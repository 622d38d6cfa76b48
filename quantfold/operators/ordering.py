"""Positions, ranks and running values in a global order, without a single-task window.

A window ordered over a whole table runs in one task. Here the rows are cut into ranges of
the order, each sorted by a task of its own and written once, so that the ranges stay as
they are. Inside a range the window is an ordinary one; what the ranges before it
contribute is summed up from one row for each range. The result equals that of the global
window, and neither a large group nor a frequent value gathers in one place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfold.session import saved

_START = Window.unboundedPreceding


def in_order(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """The rows in sorted ranges: ``_range`` numbers the ranges, and ``_row`` rises with the order."""
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    return saved(rows, "ordered").withColumn("_range", F.shiftright("_row", 33))


def _running(df: DataFrame, values: dict[str, str | Column], aggregate: Callable, order: list[Column | str],
             groups: list[str] | None, last: int) -> DataFrame:
    """Add ``aggregate`` of each value over the rows of the group up to ``last`` rows after this one, and over all of it as ``<name>_total``."""
    g = groups or []
    rows = in_order(df.withColumns({f"_v_{n}": F.col(v) if isinstance(v, str) else v for n, v in values.items()}), [*g, *order])
    parts = rows.groupBy(*g, "_range").agg(*[aggregate(f"_v_{n}").alias(f"_p_{n}") for n in values])
    earlier = Window.partitionBy(*g).orderBy("_range").rowsBetween(_START, -1)
    parts = parts.select(*g, "_range", *[aggregate(f"_p_{n}").over(earlier).alias(f"_b_{n}") for n in values],
                         *[aggregate(f"_p_{n}").over(Window.partitionBy(*g)).alias(f"{n}_total") for n in values])
    # Grouping treats nulls as equal, and so must the join.
    parts = parts.toDF(*[f"_g_{c}" if c in g or c == "_range" else c for c in parts.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in [*g, "_range"]]
    within = Window.partitionBy("_range", *g).orderBy("_row").rowsBetween(_START, last)
    joined = rows.join(parts, same)
    for n in values:
        own, before = aggregate(f"_v_{n}").over(within), F.col(f"_b_{n}")
        both = F.greatest(own, before) if aggregate is F.max else F.coalesce(own, F.lit(0)) + F.coalesce(before, F.lit(0))
        joined = joined.withColumn(n, both)
    return joined.drop("_row", "_range", *[c for c in joined.columns if c[:3] in ("_v_", "_b_", "_g_")])


def running_sums(df: DataFrame, values: dict[str, str | Column], order: list[Column | str], groups: list[str] | None = None) -> DataFrame:
    """Add for each named value its sum over the group's rows up to this one, and the group's total as ``<name>_total``."""
    return _running(df, values, F.sum, order, groups, 0)


def running_sum(df: DataFrame, value: str, order: list[Column | str], groups: list[str] | None = None, out: str = "running") -> DataFrame:
    """Add the sum of ``value`` over the group's rows up to this one."""
    return running_sums(df, {out: value}, order, groups).drop(f"{out}_total")


def running_max_before(df: DataFrame, value: str, order: list[Column | str], out: str = "prior_max") -> DataFrame:
    """Greatest ``value`` among rows strictly earlier in ``order`` (NULL for the first row)."""
    return _running(df, {out: value}, F.max, order, None, -1).drop(f"{out}_total")


def position(df: DataFrame, order: list[Column | str], groups: list[str] | None = None, out: str = "pos") -> DataFrame:
    """0-based position of each row in ``order`` within its group."""
    return running_sum(df, F.lit(1), order, groups, out).withColumn(out, F.col(out) - 1)


def numbered(df: DataFrame, order: list[Column | str], out: str = "place") -> DataFrame:
    """Add each row's place (1, 2, 3, ...) in a global order.

    A row's place is its number in its range after all rows of the ranges before it.
    """
    rows = in_order(df, order)
    before = Window.orderBy("_range").rowsBetween(_START, -1)
    sizes = rows.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1) + 1
    return rows.join(F.broadcast(sizes), "_range").withColumn(out, place).drop("_range", "_row", "_before")


def average_ranks(df: DataFrame, value: str, groups: list[str] | None = None, out: str = "rank") -> DataFrame:
    """Rank the rows of each group by falling ``value``; equal ones share the mean of their places.

    Without ``groups`` the whole table is ranked. Only distinct values are sorted. Rows
    without a value get no rank.
    """
    keys = groups or []
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = running_sum(counts, "_n", [F.col(value).desc()], keys, "_upto")
    return df.join(upto.select(*keys, value, (F.col("_upto") - (F.col("_n") - 1) / 2).alias(out)), [*keys, value], "left")

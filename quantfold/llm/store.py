"""Intermediate tables in the cluster's shared folder, and id sets of bounded size for tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantfold.session import saved

__all__ = ["HashFilter", "drawn", "may_be_in", "saved"]


def drawn(rows: DataFrame, most: int) -> DataFrame:
    """At most about `most` rows, chosen by a hash of doc_id: ids are drawn first, so that no text travels for it."""
    ids = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).distinct()
    return rows.join(F.broadcast(ids), "doc_id")


class HashFilter:
    """A set of 64-bit hashes as a bitmap of fixed size: it may hold more than was put in, never less.

    Spark builds the bitmap with `bit_or` per 64-bit word, so the driver receives at most
    `bits` / 64 rows (8 MB for the default 2**25 bits) whatever the table's size.
    """

    def __init__(self, hashes: DataFrame, bits: int = 25):
        place = F.col("h").bitwiseAND(F.lit((1 << bits) - 1))
        words = (
            hashes.toDF("h")
            .where("h IS NOT NULL")
            .groupBy(F.shiftright(place, 6).alias("word"))
            .agg(F.expr(f"bit_or(shiftleft(1L, cast((h & {(1 << bits) - 1}L) & 63 AS int)))").alias("set"))
            .toArrow()
        )
        self.bits = bits
        self.words = np.zeros(1 << (bits - 6), np.uint64)
        self.words[words["word"].to_numpy()] = words["set"].to_numpy().view(np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each (unsigned) hash may be in the set."""
        place = hashes & np.uint64((1 << self.bits) - 1)
        return (self.words[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def may_be_in(hashes: DataFrame) -> Callable[[str], Column]:
    """A test for columns of 64-bit hashes: true for all that are in `hashes`, and for few others. Nulls are in no set."""
    known = hashes.sparkSession.sparkContext.broadcast(HashFilter(hashes))

    @F.pandas_udf("boolean")
    def test(column: pd.Series) -> pd.Series:
        return column.notna() & known.value.holds(column.fillna(0).to_numpy(np.int64).view(np.uint64))

    return test

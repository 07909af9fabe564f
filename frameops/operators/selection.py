"""Finding the k-th smallest value of a column without sorting it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bins that each pass counts.
BINS = 4096


def kth_smallest(df: DataFrame, value: Column, k: int):
    """``(value, rows below it)`` of the k-th smallest ``value`` of ``df``, or ``(None, rows)`` if there are fewer.

    Each pass counts the rows of the range left in equal bins (a partial
    aggregate of at most ``BINS`` rows) and goes on with the bin that holds the
    k-th, until all values in it are equal. Values are doubles or decimals,
    none null.
    """
    values = df.select(value.alias("v"))
    rows, low, high = values.agg(F.count("*"), F.min("v"), F.max("v")).first()
    if rows < k:
        return None, rows
    below = 0
    while low < high:
        # Halves, as the width of the widest ranges is above the greatest double.
        share = (F.col("v") / 2 - F.lit(low) / 2) / (F.lit(high) / 2 - F.lit(low) / 2)
        bins = (
            values.where(F.col("v").between(low, high))
            .groupBy(F.least(F.floor(share * BINS), F.lit(BINS - 1)).alias("bin"))
            .agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        )
        for row in sorted(bins.collect(), key=lambda row: row["bin"]):
            low, high = row["low"], row["high"]
            if below + row["n"] >= k:
                break
            below += row["n"]
    return low, below

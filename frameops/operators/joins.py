"""Splitting the heavy keys of a join over several partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameops.session import stored

# A key is split over several salts once its rows exceed this many times the
# average number of rows per partition.
HOT_KEY_FACTOR = 4


def hot_keys(df: DataFrame, key: str, parts: int) -> DataFrame:
    """``(hot_key, salts)``: salt counts for the keys of ``df`` too heavy for one partition.

    A key with more than ``n / (parts * HOT_KEY_FACTOR)`` rows
    gets enough salts that none holds more than that share. At most
    ``parts * HOT_KEY_FACTOR`` keys can qualify whatever the size of ``df``,
    so the result can always be broadcast.
    """
    chunk = max(1, -(-df.count() // (parts * HOT_KEY_FACTOR)))
    heavy = df.groupBy(F.col(key).alias("hot_key")).agg(F.count("*").alias("n")).where(F.col("n") > chunk)
    return stored(heavy.select("hot_key", F.ceil(F.col("n") / chunk).cast("int").alias("salts")), "hot-keys")


def with_salts(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``df`` with the number of ``salts`` of each row's key, 1 for keys that are not hot."""
    joined = df.join(F.broadcast(hot), df[key] == hot["hot_key"], "left")
    return joined.select(*[df[c] for c in df.columns], F.coalesce("salts", F.lit(1)).alias("salts"))

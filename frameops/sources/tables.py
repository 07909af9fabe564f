"""Reading input tables from a folder of Parquet files, one file or folder per table.

Input timestamps are UTC wall-clock values stored without a zone, which Spark
reads as ``timestamp_ntz``. They are turned into instants (``timestamp``) on
read, by their offset from the epoch, so the result does not depend on the
session time zone.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

_EPOCH = "1970-01-01 00:00:00"


def utc_instant(col: Column) -> Column:
    """A zone-less timestamp holding UTC wall-clock time, as an instant."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col))


def with_utc_instants(df: DataFrame) -> DataFrame:
    """``df`` with every ``timestamp_ntz`` column replaced by the instant it denotes in UTC."""
    if not any(isinstance(f.dataType, TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(
        *[
            utc_instant(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return with_utc_instants(spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")))


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")

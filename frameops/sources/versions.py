"""Tables that are replaced whole: each version is a folder of plain Parquet files.

A new version is written beside the current one, and then a line with its number
and folder is added to the small table ``versions``. The line with the greatest
number names the current version, so readers never see half of one, and a stop
at any point leaves the version before in place. One job at a time may publish.
Folders of earlier versions stay until somebody deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_POINTERS = "number int, folder string"


def read_or_empty(spark: SparkSession, path: str, schema: str, source: str = "parquet") -> DataFrame:
    """The files below ``path``; no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).format(source).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def current_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the current version of the table at ``path``; ``(0, None)`` before the first."""
    pointers = read_or_empty(spark, f"{path}/versions", _POINTERS, "json")
    newest = pointers.agg(F.max(F.struct("number", "folder"))).first()[0]
    return (newest["number"], f"{path}/{newest['folder']}") if newest else (0, None)


def publish(table: DataFrame, path: str) -> None:
    """Make ``table``, which may read the current version, the next one."""
    spark = table.sparkSession
    number, _ = current_version(spark, path)
    folder = f"version-{number + 1}-{uuid.uuid4().hex[:8]}"
    table.write.parquet(f"{path}/{folder}")
    spark.createDataFrame([(number + 1, folder)], _POINTERS).coalesce(1).write.mode("append").json(f"{path}/versions")

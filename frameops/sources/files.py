"""Readers for the plain-text input layouts stored as files.

Each reader scans a file or a folder of files line by line with Spark's text
source and hands the lines to the matching parser in ``frameops.sources.lines``,
so files and line tables go through the same rules. Text splits carry no line
numbers; ``line_id`` is a key unique to each scanned line and increasing in
file order within a split, which is what rejection reports and
"later line wins" rules need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frameops.sources.lines import (
    Parsed,
    parse_adjacency_lines,
    parse_edge_lines,
    parse_place_lines,
    parse_point_lines,
    route_stops_column,
)
from frameops.sources.sinks import read_corpus_files


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path``: ``(line_id, line)``."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )


def read_edge_list(spark: SparkSession, path: str) -> Parsed:
    """``u v`` lines -> rows ``(line_id, u, v)`` and rejected lines."""
    return parse_edge_lines(read_line_files(spark, path))


def read_weighted_adjacency(spark: SparkSession, path: str) -> Parsed:
    """``v=n1,w1;n2,w2`` lines -> rows ``(line_id, src, dst, weight)`` and rejected lines."""
    return parse_adjacency_lines(read_line_files(spark, path))


def read_points(spark: SparkSession, path: str) -> Parsed:
    """``x,y`` lines -> rows ``(id, x, y)`` (the line id is the point id) and rejected lines."""
    return parse_point_lines(read_line_files(spark, path))


def read_locations(spark: SparkSession, path: str) -> Parsed:
    """``name x y`` lines -> rows ``(line_id, loc_id, x, y)`` and rejected lines."""
    return parse_place_lines(read_line_files(spark, path))


def read_routes(spark: SparkSession, path: str, batch: int = 0, one_character_stops: bool = False) -> DataFrame:
    """One itinerary per line -> ``(route_id, batch, stops)``.

    Stop names are separated by spaces, or are single characters with nothing
    between them if ``one_character_stops`` is set. The route id is the line id; every route gets the given ``batch``.
    """
    return read_line_files(spark, path).select(
        F.col("line_id").alias("route_id"), F.lit(batch).cast("int").alias("batch"),
        route_stops_column(one_character_stops=one_character_stops).alias("stops"),
    )


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """A folder of text documents -> ``(doc_id, line_no, line)``, ``doc_id`` the file name."""
    return read_corpus_files(spark, path)

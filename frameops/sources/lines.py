"""Parsers for the line-oriented text layouts.

Each table holds one raw source line per row, exactly as a file reader sees it.
Every parser returns a ``Parsed`` pair: the rows it understood and the rows it
rejected, with a short reason, so jobs can set bad input aside instead of
failing. Null, empty and white-space-only lines are skipped and appear in
neither output.

Layouts:

* edge lines       ``u v``                 -- two integer vertex ids, more fields ignored
* adjacency lines  ``v=n1,w1;n2,w2``       -- weighted directed out-edges of ``v``
* point lines      ``x,y``                 -- two integer coordinates
* place lines      ``name<ws>x<ws>y``      -- a named location
* route lines      ``stop stop stop``      -- an itinerary of location names
* corpus lines     free text               -- one line of a text file
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameops.functions.columns import (
    WHITESPACE_RUN,
    is_blank,
    parse_long,
    strip_ws,
)


@dataclass(frozen=True)
class Parsed:
    """Rows a parser accepted, and rejected lines as ``(line_id, reason)``."""

    rows: DataFrame
    rejects: DataFrame


def _split(classified: DataFrame, keep: list[str]) -> Parsed:
    non_blank = classified.where(~F.col("_blank"))
    rows = non_blank.where(F.col("reason").isNull()).select(*keep)
    rejects = non_blank.where(F.col("reason").isNotNull()).select("line_id", "reason")
    return Parsed(rows, rejects)


def parse_edge_lines(lines: DataFrame) -> Parsed:
    """``(line_id, line)`` -> rows ``(line_id, u, v)``; fields after the second are ignored."""
    text = strip_ws(F.col("line"))
    fields = F.split(text, WHITESPACE_RUN)
    u = parse_long(F.get(fields, 0))
    v = parse_long(F.get(fields, 1))
    classified = lines.select(
        "line_id",
        is_blank(F.col("line")).alias("_blank"),
        u.alias("u"),
        v.alias("v"),
        F.when(F.size(fields) < 2, F.lit("fewer than two fields"))
        .when(u.isNull(), F.lit("first field is not a 64-bit integer"))
        .when(v.isNull(), F.lit("second field is not a 64-bit integer"))
        .alias("reason"),
    )
    return _split(classified, ["line_id", "u", "v"])


def parse_adjacency_lines(lines: DataFrame) -> Parsed:
    """``(line_id, line)`` -> rows ``(line_id, src, dst, weight)``, one per item.

    ``v=`` with no items is a valid line; it yields one row with null ``dst``
    and ``weight`` so that its vertex is still known, and no edge. A line without
    ``=``, with an empty name, or with any malformed item is rejected whole.
    """
    line = F.col("line")
    eq = F.instr(line, "=")
    name = strip_ws(F.substring_index(line, "=", 1))
    rest = F.substr(line, eq + F.lit(1))
    items = F.filter(F.transform(F.split(rest, ";"), lambda s: strip_ws(s)), lambda s: s != F.lit(""))
    pairs = F.transform(items, lambda s: F.split(s, ","))

    def item_ok(p):
        return (
            (F.size(p) == 2)
            & (strip_ws(F.get(p, 0)) != F.lit(""))
            & parse_long(strip_ws(F.get(p, 1))).isNotNull()
        )

    edges = F.transform(
        pairs,
        lambda p: F.struct(
            strip_ws(F.get(p, 0)).alias("dst"), parse_long(strip_ws(F.get(p, 1))).alias("weight")
        ),
    )
    classified = lines.select(
        "line_id",
        is_blank(line).alias("_blank"),
        name.alias("src"),
        edges.alias("_edges"),
        F.when(eq == 0, F.lit("no '=' separator"))
        .when(name == F.lit(""), F.lit("empty vertex name"))
        .when(~F.forall(pairs, item_ok), F.lit("item is not 'neighbour,integer weight'"))
        .alias("reason"),
    )
    parsed = _split(classified, ["line_id", "src", "_edges"])
    rows = parsed.rows.select("line_id", "src", F.inline_outer("_edges"))
    return Parsed(rows, parsed.rejects)


def parse_point_lines(lines: DataFrame, zone: bool = False) -> Parsed:
    """``(line_id, [zone,] line)`` -> rows ``(id, [zone,] x, y)``; the id is the line id.

    With ``zone=True`` the zone is trimmed and lower-cased, so spellings that
    differ only in case are one zone; a null zone stays null.
    """
    fields = F.split(F.col("line"), ",")
    x = parse_long(strip_ws(F.get(fields, 0)))
    y = parse_long(strip_ws(F.get(fields, 1)))
    extra = [F.lower(strip_ws(F.col("zone"))).alias("zone")] if zone else []
    classified = lines.select(
        F.col("line_id"),
        *extra,
        is_blank(F.col("line")).alias("_blank"),
        x.alias("x"),
        y.alias("y"),
        F.when(F.size(fields) != 2, F.lit("not exactly two comma-separated fields"))
        .when(x.isNull(), F.lit("x is not a 64-bit integer"))
        .when(y.isNull(), F.lit("y is not a 64-bit integer"))
        .alias("reason"),
    )
    parsed = _split(classified, ["line_id", *(["zone"] if zone else []), "x", "y"])
    return Parsed(parsed.rows.withColumnRenamed("line_id", "id"), parsed.rejects)


def parse_place_lines(lines: DataFrame) -> Parsed:
    """``(line_id, line)`` -> rows ``(line_id, loc_id, x, y)``; headers and ``n/a`` are rejected."""
    fields = F.split(strip_ws(F.col("line")), WHITESPACE_RUN)
    x = parse_long(F.get(fields, 1))
    y = parse_long(F.get(fields, 2))
    classified = lines.select(
        "line_id",
        is_blank(F.col("line")).alias("_blank"),
        F.get(fields, 0).alias("loc_id"),
        x.alias("x"),
        y.alias("y"),
        F.when(F.size(fields) != 3, F.lit("not exactly three fields"))
        .when(x.isNull(), F.lit("x is not an integer"))
        .when(y.isNull(), F.lit("y is not an integer"))
        .alias("reason"),
    )
    return _split(classified, ["line_id", "loc_id", "x", "y"])


def latest_locations(places: DataFrame) -> DataFrame:
    """One row per location name; of repeated names the line with the largest id holds."""
    latest = places.groupBy("loc_id").agg(
        F.max_by(F.struct("x", "y"), F.col("line_id")).alias("p")
    )
    return latest.select("loc_id", F.col("p.x").alias("x"), F.col("p.y").alias("y"))


def route_stops_column(line_col: str = "line", one_character_stops: bool = False):
    """Stops of an itinerary: the trimmed line split on runs of spaces; blank gives none.

    With ``one_character_stops``, every character is a stop.
    """
    text = strip_ws(F.col(line_col))
    return F.when(F.col(line_col).isNull() | (text == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(text, "" if one_character_stops else " +")
    )


def parse_route_lines(routes: DataFrame) -> DataFrame:
    """``route_lines`` -> ``(route_id, batch, stops)`` with one row per route id.

    A repeated route id is an exact copy of the whole row. Rows are grouped by
    that id alone, or inside their ``block`` if they have one, which is kept.
    """
    by = [name for name in ("block", "route_id") if name in routes.columns]
    # Taken as one value, so that every use of the routes shares one shuffle of them.
    distinct = routes.groupBy(*by).agg(F.min(F.struct("batch", "line")).alias("row")).select(*by, "row.*")
    return distinct.select(*by, "batch", route_stops_column().alias("stops"))

"""The entry jobs run straight from text files, as a command line would run them.

Each function takes input paths (a file or a folder of files) and returns the
job's answer as a DataFrame; jobs that produce files write them to the given
output folder. Rejected input lines are written beside the answer when a
``rejects_dir`` is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frameops.operators import distances as D
from frameops.operators import graph as G
from frameops.operators import routes as R
from frameops.operators import spatial as S
from frameops.operators import text as T
from frameops.session import stored
from frameops.sources.files import (
    read_corpus,
    read_edge_list,
    read_locations,
    read_points,
    read_routes,
    read_weighted_adjacency,
)
from frameops.sources.lines import Parsed, latest_locations
from frameops.sources.sinks import read_lines, write_sorted_lines


def itinerary_lengths_from_files(
    spark: SparkSession,
    routes_path: str,
    places_path: str,
    one_character_stops: bool = False,
    rejects_dir: str | None = None,
) -> DataFrame:
    """Length of every distinct valid itinerary of a route file: ``(itinerary, length)``.

    Invalid and repeated itineraries go to ``rejects_dir`` as ``(route_id, reason)``,
    with their line's id. An itinerary is given as the file spells it, with single spaces.
    """
    places = latest_locations(read_locations(spark, places_path).rows)
    scored = R.score_routes(read_routes(spark, routes_path, one_character_stops=one_character_stops), places)
    checked = R.route_checks(stored(scored, "scored-routes"))
    if rejects_dir:
        checked.where("reason IS NOT NULL").select("route_id", "reason").write.mode("overwrite").parquet(rejects_dir)
    itinerary = F.replace("itinerary", F.lit(" "), F.lit("")) if one_character_stops else F.col("itinerary")
    return checked.where("reason IS NULL").select(itinerary.alias("itinerary"), "length")


def _set_aside(parsed: Parsed, rejects_dir: str | None) -> None:
    if rejects_dir:
        parsed.rejects.write.mode("overwrite").parquet(rejects_dir)


def shortest_distance_from_file(
    spark: SparkSession, path: str, source: str, target: str, rejects_dir: str | None = None
) -> DataFrame:
    """Least total weight from ``source`` to ``target`` over ``v=n,w;...`` lines:
    ``(source, target, distance)``, distance null when unreachable."""
    parsed = read_weighted_adjacency(spark, path)
    _set_aside(parsed, rejects_dir)
    return D.least_distance(spark, D.least_weight_edges(parsed.rows), source, target)


def triangle_count_from_file(spark: SparkSession, path: str, rejects_dir: str | None = None) -> DataFrame:
    """Number of triangles of the undirected graph of ``u v`` lines: ``(triangles)``."""
    parsed = read_edge_list(spark, path)
    _set_aside(parsed, rejects_dir)
    return G.triangle_total(G.simple_edges(parsed.rows))


def keyword_index_from_files(
    spark: SparkSession, corpus_path: str, out_dir: str, keywords: Sequence[str]
) -> DataFrame:
    """Inverted index of ``keywords`` over a folder of text documents.

    Writes one posting line per keyword (``keyword<TAB>doc tf doc tf ``, keywords
    in order, documents in order) to ``out_dir`` and returns ``(keyword, line)``.
    """
    wanted = sorted({k for k in keywords if k})
    kw = spark.createDataFrame([(k,) for k in wanted], "keyword string")
    counts = T.keyword_counts(read_corpus(spark, corpus_path), kw)
    postings = T.keyword_postings(counts)
    lines = postings.select("keyword", T.posting_line(F.col("keyword"), F.col("postings")).alias("line"))
    write_sorted_lines(lines, "line", ["keyword"], out_dir)
    return read_lines(spark, out_dir).select(F.substring_index("line", "\t", 1).alias("keyword"), "line")


def closest_pair_from_file(spark: SparkSession, path: str, rejects_dir: str | None = None) -> DataFrame:
    """The two closest points of ``x,y`` lines, with their distance (one row; none below two points)."""
    parsed = read_points(spark, path)
    _set_aside(parsed, rejects_dir)
    return S.closest_pairs(spark, parsed.rows.select("id", "x", "y"))


def best_routes_from_files(
    spark: SparkSession, routes_path: str, places_path: str, k: int = 10, one_character_stops: bool = False
) -> DataFrame:
    """The ``k`` shortest valid itineraries of a route file scored against a location file:
    ``(route_id, itinerary, n_stops, length)``."""
    places = latest_locations(read_locations(spark, places_path).rows)
    scored = R.score_routes(read_routes(spark, routes_path, one_character_stops=one_character_stops), places)
    valid = stored(R.valid_scored_routes(stored(scored, "scored-routes")), "valid-routes")
    return R.shortest_routes(valid, k).select("route_id", "itinerary", "n_stops", "length")

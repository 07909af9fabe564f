"""Streaming versions of the ingest, keyword, triangle, raster and route jobs.

Each job reads its input table as a stream of Parquet files, keeps whatever
cross-batch state it needs, and writes a sink that a batch reader turns into
the current result:

* ``ingest_corpus``           -- streaming de-duplication on ``(file_name, line_no)``
  into an exactly-once Parquet file sink.
* ``count_keywords``          -- matched token occurrences de-duplicated in state,
  running counts emitted in update mode; counts only grow, so the current
  value of a key is the largest one written.
* ``count_triangles``         -- each batch's new distinct edges are checked against
  the stored edge set and the triangles they close are counted once each
  (a triangle is credited to its least new edge).
* ``merge_grid_cells``        -- each batch is merged and added to the cell table, which
  settles corrections on read; at the end of a run they become its next version.
* ``score_routes``            -- each batch's routes are validated and scored against
  the locations; valid candidates are logged per batch and the least route id
  per itinerary is chosen on read, so a late route with a smaller id wins.

None of these drops rows for lateness: there is no watermark, and any state
kept is keyed so that it stays correct whatever the arrival order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from frameops.operators import graph as G
from frameops.operators import grid as W
from frameops.operators import routes as R
from frameops.operators.text import token_array
from frameops.plans.grid import add_to_cell_table, publish_cell_table
from frameops.session import stored
from frameops.sources.lines import parse_edge_lines, route_stops_column
from frameops.streaming.common import disk_backed_state, parquet_stream, read_batches, run_foreach_batch, write_batch


def utc_date(df: DataFrame, column: str):
    """Calendar date of a timestamp column in UTC, whatever the session time zone."""
    if isinstance(df.schema[column].dataType, TimestampType):
        days = F.floor(F.unix_micros(F.col(column)) / F.lit(86_400_000_000)).cast("int")
        return F.date_from_unix_date(days)
    return F.to_date(F.col(column))


# ---------------------------------------------------------------- corpus ingest


def ingest_corpus(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Ingest corpus lines into a line table with one row per ``(file_name, line_no)``.

    Copies are dropped whichever batch they arrive in; the file sink and the
    checkpoint together make the table exactly-once across restarts.
    """
    lines = parquet_stream(spark, source, max_files_per_trigger)
    deduped = lines.dropDuplicates(["file_name", "line_no"])
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with disk_backed_state(spark):
        query = writer.start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- keyword counts


def count_keywords(
    spark: SparkSession,
    source: str,
    keywords: DataFrame,
    counts_path: str,
    checkpoint: str,
    by_day: bool = False,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep per-file keyword counts current as corpus lines arrive.

    Writes running counts ``(keyword, doc_id, [day,] n)`` per batch; see
    ``read_keyword_counts``. Only matched occurrences are held in state.
    """
    lines = parquet_stream(spark, source, max_files_per_trigger)
    day = [utc_date(lines, "loaded_at").alias("day")] if by_day else []
    tokens = lines.select(
        F.col("file_name").alias("doc_id"), "line_no", *day,
        F.posexplode(token_array(F.col("line"))).alias("pos", "token"),
    )
    kw = keywords.select(F.col("keyword").alias("token")).distinct()
    matched = tokens.join(kw, "token", "left_semi").dropDuplicates(["doc_id", "line_no", "pos"])
    keys = ["token", "doc_id", *(["day"] if by_day else [])]
    running = matched.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("token", "keyword")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, counts_path, batch_id)

    with disk_backed_state(spark):
        run_foreach_batch(running, handle, checkpoint, output_mode="update")


def read_keyword_counts(spark: SparkSession, counts_path: str, by_day: bool = False) -> DataFrame:
    """Current counts: ``(keyword, doc_id, tf)``, or ``(keyword, doc_id, day, tf)`` by day."""
    keys = ["keyword", "doc_id", *(["day"] if by_day else [])]
    schema = "keyword string, doc_id string, " + ("day date, " if by_day else "") + "n bigint"
    return read_batches(spark, counts_path, schema).groupBy(*keys).agg(F.max("n").alias("tf"))


def read_daily_keyword_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """``(day, keyword, matches, files)`` from per-file daily counts."""
    per_file = read_keyword_counts(spark, counts_path, by_day=True)
    return per_file.groupBy("day", "keyword").agg(
        F.sum("tf").cast("bigint").alias("matches"), F.count(F.lit(1)).alias("files")
    )


# ---------------------------------------------------------------- triangles


def _new_triangles(new: DataFrame, old: DataFrame) -> DataFrame:
    """Triangles with at least one edge in ``new`` (distinct, not in ``old``), each counted once.

    Edges are ``(lo, hi)`` with ``lo < hi``. A triangle is credited to its
    least new edge: for a new edge ``(u, v)`` we count vertices ``w`` joined
    to both whose other two edges are old or greater new edges.
    """
    tagged = old.select("lo", "hi", F.lit(False).alias("is_new")).unionByName(
        new.select("lo", "hi", F.lit(True).alias("is_new"))
    )
    directed = tagged.select(
        F.inline(F.array(
            F.struct(F.col("lo").alias("a"), F.col("hi").alias("b"), "is_new", F.struct("lo", "hi").alias("k")),
            F.struct(F.col("hi").alias("a"), F.col("lo").alias("b"), "is_new", F.struct("lo", "hi").alias("k")),
        ))
    )
    deg = directed.groupBy("a").agg(F.count(F.lit(1)).alias("d"))
    e = new.join(deg.select(F.col("a").alias("lo"), F.col("d").alias("d_lo")), "lo").join(
        deg.select(F.col("a").alias("hi"), F.col("d").alias("d_hi")), "hi"
    )
    # Walk from the endpoint with fewer neighbours; look the closing edge up by its pair key.
    lo_small = F.col("d_lo") <= F.col("d_hi")
    walk = e.select(
        F.struct("lo", "hi").alias("key"),
        F.when(lo_small, F.col("lo")).otherwise(F.col("hi")).alias("u"),
        F.when(lo_small, F.col("hi")).otherwise(F.col("lo")).alias("v"),
    )
    first = walk.join(directed.select(F.col("a").alias("u"), F.col("b").alias("w"),
                                      F.col("is_new").alias("new_uw"), F.col("k").alias("k_uw")), "u")
    first = first.where(F.col("w") != F.col("v"))
    second = first.join(
        directed.select(F.col("a").alias("v"), F.col("b").alias("w"), F.col("is_new").alias("new_vw"),
                        F.col("k").alias("k_vw")),
        ["v", "w"],
    )
    credited = second.where(
        (~F.col("new_uw") | (F.col("k_uw") > F.col("key"))) & (~F.col("new_vw") | (F.col("k_vw") > F.col("key")))
    )
    return credited.agg(F.count(F.lit(1)).alias("triangles"))


def count_triangles(
    spark: SparkSession,
    source: str,
    state_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the triangle count of all received edge lines current.

    Below ``state_path``: ``edges`` (distinct edges per batch), ``deltas``
    (triangles closed per batch) and ``rejects`` (bad lines per batch).
    """
    lines = parquet_stream(spark, source, max_files_per_trigger)
    edges_path = os.path.join(state_path, "edges")
    deltas_path = os.path.join(state_path, "deltas")
    rejects_path = os.path.join(state_path, "rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_edge_lines(batch)
        write_batch(parsed.rejects, rejects_path, batch_id)
        simple = G.simple_edges(parsed.rows).where(F.col("lo") != F.col("hi"))
        known = read_batches(spark, edges_path, "lo bigint, hi bigint")
        old = known.where(F.col("batch_id") < F.lit(batch_id)).select("lo", "hi")
        new = simple.join(old, ["lo", "hi"], "left_anti").checkpoint()
        # A new triangle's stored edges all touch a vertex of a new edge.
        touched = stored(new.select(F.explode(F.array("lo", "hi")).alias("vertex")).distinct(), "touched-vertices")
        near = [old.join(touched.withColumnRenamed("vertex", end), end, "left_semi").select("lo", "hi") for end in ("lo", "hi")]
        delta = _new_triangles(new, near[0].union(near[1]).distinct())
        write_batch(new, edges_path, batch_id)
        write_batch(delta, deltas_path, batch_id)

    run_foreach_batch(lines, handle, checkpoint)


def read_triangle_count(spark: SparkSession, state_path: str) -> DataFrame:
    """One row ``(triangles)``: the sum of all per-batch deltas."""
    deltas = read_batches(spark, os.path.join(state_path, "deltas"), "triangles bigint")
    return deltas.agg(F.coalesce(F.sum("triangles"), F.lit(0)).cast("bigint").alias("triangles"))


# ---------------------------------------------------------------- raster merge


def merge_grid_cells(
    spark: SparkSession,
    source: str,
    layers: DataFrame,
    table_path: str,
    rejects_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Upsert raster readings into the merged cell table as they arrive."""
    readings = parquet_stream(spark, source, max_files_per_trigger)
    shape = layers.select("layer", "n_i", "n_j").checkpoint()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(W.out_of_range_cells(batch, shape), rejects_path, batch_id)
        add_to_cell_table(spark, table_path, batch, shape)

    run_foreach_batch(readings, handle, checkpoint)
    publish_cell_table(spark, table_path)


# ---------------------------------------------------------------- route scoring


def score_route_stream(
    spark: SparkSession,
    source: str,
    locations: DataFrame,
    log_path: str,
    rejects_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Validate and score routes as they are submitted.

    Each batch logs its passing candidates ``(route_id, batch, itinerary,
    n_stops, length)``; ``read_scored_routes`` keeps the least route id per
    itinerary. Routes failing the per-route rules are logged with a reason.
    """
    submitted = parquet_stream(spark, source, max_files_per_trigger)
    locs = locations.checkpoint()

    def handle(batch: DataFrame, batch_id: int) -> None:
        routes = batch.dropDuplicates(["route_id"]).select("route_id", "batch", route_stops_column().alias("stops"))
        scored = stored(R.score_routes(routes, locs), "scored-routes")
        passing = (F.col("n_stops") > 0) & ~F.col("repeated") & (F.col("unknown") == 0)
        write_batch(scored.where(passing).select("route_id", "batch", "itinerary", "n_stops", "length"),
                    log_path, batch_id)
        failing = scored.where(~passing).select(
            "route_id", "batch",
            F.when(F.col("n_stops") == 0, F.lit(R.REJECT_EMPTY))
            .when(F.col("repeated"), F.lit(R.REJECT_REPEATED))
            .otherwise(F.lit(R.REJECT_UNKNOWN)).alias("reason"),
        )
        write_batch(failing, rejects_path, batch_id)

    run_foreach_batch(submitted, handle, checkpoint)


def read_scored_routes(spark: SparkSession, log_path: str) -> DataFrame:
    """Current scored table ``(route_id, batch, n_stops, length)``: one valid route per itinerary."""
    log = read_batches(
        spark, log_path, "route_id bigint, batch int, itinerary string, n_stops int, length double"
    )
    best = log.groupBy("itinerary").agg(F.min(F.struct("route_id", "batch", "n_stops", "length")).alias("m"))
    return best.select("m.route_id", "m.batch", "m.n_stops", "m.length")

"""Planar point operators: extents, equal-count stripes, distance joins and closest pairs.

Points are ``(id, x, y)`` rows with integer coordinates. Distances are
compared as exact squared distances ``d2`` (longs); ``distance`` is its square
root. A pair is always reported with ``a`` before ``b`` in ``(x, y, id)``
order, and ties between pairs go to the least
``(d2, x_a, y_a, x_b, y_b, id_a, id_b)``.

Scaling notes:

* Distance joins never compare all pairs. Points are bucketed into square
  cells at least as wide as the search radius and each cell is joined with
  itself and four of its neighbours (a half neighbourhood, so every pair of
  adjacent cells is visited once) -- a range join expressed as an equi-join.
* The closest pair first takes an upper bound from real pairs: points are
  range-partitioned along three shifted Z-order curves, so that no group or
  hot region lands in one task, and each is compared with the next one of its
  partition. The grid join then runs at
  that radius, so only near pairs are ever formed. Coincident points are
  handled by grouping on ``(x, y)`` first, which keeps a location shared by
  many points from turning into a quadratic cell.
* The k closest pairs take the side of their cells from how many pairs the cells
  hold, and each point's nearest neighbour from a place near the point along a
  Z-order curve, so that the pairs formed grow with the number of points, however
  unevenly these lie.
* Global ranks (equal-count stripes) come from range partitioning plus
  per-partition offsets; no window ever spans the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from frameops.functions.columns import euclidean, floor_div, morton_key, squared_distance
from frameops.session import default_parallelism, stored, stored_by

PAIR_COLUMNS = ["id_a", "x_a", "y_a", "id_b", "x_b", "y_b", "d2", "distance"]

# Offsets of a cell's half neighbourhood: itself and four of its eight neighbours.
HALF_NEIGHBOURHOOD = [(0, 0), (1, -1), (1, 0), (1, 1), (0, 1)]
MOORE_OFFSETS = [(-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)]
VON_NEUMANN_OFFSETS = [(-1, 0), (1, 0), (0, -1), (0, 1)]


def _pt(prefix: str) -> Column:
    return F.struct(
        F.col(f"{prefix}x").alias("x"), F.col(f"{prefix}y").alias("y"), F.col(f"{prefix}id").alias("id")
    )


def _pair_columns(p: Column, q: Column) -> list[Column]:
    """Order two ``struct(x, y, id)`` points into the ``a``/``b`` pair columns."""
    a = F.least(p, q)
    b = F.greatest(p, q)
    d2 = squared_distance(a["x"], a["y"], b["x"], b["y"])
    return [
        a["id"].alias("id_a"), a["x"].alias("x_a"), a["y"].alias("y_a"),
        b["id"].alias("id_b"), b["x"].alias("x_b"), b["y"].alias("y_b"),
        d2.alias("d2"), euclidean(a["x"], a["y"], b["x"], b["y"]).alias("distance"),
    ]


def _min_pair(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """The least pair per group by ``(d2, x_a, y_a, x_b, y_b, id_a, id_b)``."""
    best = pairs.groupBy(*by).agg(
        F.min(F.struct("d2", "x_a", "y_a", "x_b", "y_b", "id_a", "id_b", "distance")).alias("m")
    )
    return best.select(*by, *[F.col(f"m.{c}").alias(c) for c in PAIR_COLUMNS])


# ---------------------------------------------------------------- extents and stripes


def point_extent(points: DataFrame) -> DataFrame:
    """One row ``(n, max_x, max_y)``; with no points ``n`` is 0 and the maxima are null."""
    return points.agg(
        F.count(F.lit(1)).alias("n"), F.max("x").alias("max_x"), F.max("y").alias("max_y")
    )


def zone_extents(points: DataFrame) -> DataFrame:
    """Per zone (null zone included): ``(zone, n, min_x, max_x, min_y, max_y)``."""
    return points.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"),
    )


def coincident_points(points: DataFrame) -> DataFrame:
    """Locations held by two or more points: ``(x, y, n, ids)`` with ids ascending."""
    loc = points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))
    shared = loc.where(F.col("n") >= 2).select("x", "y", "n")
    ids = points.join(shared.select("x", "y"), ["x", "y"], "left_semi").groupBy("x", "y").agg(
        F.array_sort(F.collect_list("id")).alias("ids")
    )
    return shared.join(ids, ["x", "y"]).select("x", "y", "n", "ids")


def global_rank(spark: SparkSession, df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (from 0) in ascending ``order``, which must be a total order.

    Rows are range-partitioned on ``order`` and numbered inside each sorted
    partition; each partition's offset is the number of rows before it. The
    partitioned data is checkpointed so that the counts and the numbering
    read the same rows.
    """
    parts = partitions or default_parallelism(spark)
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    pid = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = ranged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so both the window and the broadcast are small.
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    ranked = ranged.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
    return ranked.select(*df.columns, (F.col("_offset") + local).cast("bigint").alias("rank"))


def x_stripes(spark: SparkSession, points: DataFrame, size: int = 3) -> DataFrame:
    """``(id, x, y, stripe)``: rank in ``(x, y, id)`` order, divided by ``size``."""
    if size < 1:
        raise ValueError("stripe size must be at least 1")
    ranked = global_rank(spark, points.select("id", "x", "y"), ["x", "y", "id"])
    return ranked.select("id", "x", "y", F.floor(F.col("rank") / F.lit(size)).cast("bigint").alias("stripe"))


def stripe_closest_pairs(spark: SparkSession, points: DataFrame, size: int = 3) -> DataFrame:
    """Closest pair inside each equal-count x stripe: ``stripe + pair``."""
    if size < 2:
        raise ValueError("stripe size must be at least 2")
    stripes = x_stripes(spark, points, size)
    p = stripes.select("stripe", *[F.col(c).alias(f"p{c}") for c in ("id", "x", "y")])
    q = stripes.select("stripe", *[F.col(c).alias(f"q{c}") for c in ("id", "x", "y")])
    pairs = p.join(q, "stripe").where(_pt("p") < _pt("q")).select("stripe", *_pair_columns(_pt("p"), _pt("q")))
    return _min_pair(pairs, ["stripe"])


def approx_quantiles(df: DataFrame, col: str, probabilities: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """``(q, <col>)``: approximate quantiles, each within ``n / accuracy`` ranks of exact."""
    probs = [float(q) for q in probabilities]
    values = df.agg(F.percentile_approx(col, probs, accuracy).alias("v"))
    return values.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in probs]).alias("q"), F.col("v").alias(col)))
    ).where(F.col(col).isNotNull())


# ---------------------------------------------------------------- distance joins


def _cells(points: DataFrame, side: Column | int, keep: Sequence[str] = ()) -> DataFrame:
    return points.select(
        *keep, "id", "x", "y", floor_div(F.col("x"), side).alias("cx"), floor_div(F.col("y"), side).alias("cy")
    )


def _near_pairs(cells: DataFrame, by: Sequence[str], max_d2: Column) -> DataFrame:
    """Pairs in the same or adjacent cells with ``d2 <= max_d2``; each pair once.

    ``cells`` holds ``by + (id, x, y, cx, cy)`` plus any columns ``max_d2`` uses.
    """
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in HALF_NEIGHBOURHOOD])
    extra = [c for c in cells.columns if c not in (*by, "id", "x", "y", "cx", "cy")]
    probe = cells.select(
        *by, *extra,
        *[F.col(c).alias(f"p{c}") for c in ("id", "x", "y")],
        F.inline(F.transform(offsets, lambda o: F.struct(
            F.try_add(F.col("cx"), o["dx"]).alias("cx"), F.try_add(F.col("cy"), o["dy"]).alias("cy"), (
                (o["dx"] == 0) & (o["dy"] == 0)).alias("same")
        ))),
    )
    target = cells.select(*by, "cx", "cy", *[F.col(c).alias(f"q{c}") for c in ("id", "x", "y")])
    joined = probe.join(target, [*by, "cx", "cy"])
    d2 = squared_distance(F.col("px"), F.col("py"), F.col("qx"), F.col("qy"))
    kept = joined.where((~F.col("same") | (_pt("p") < _pt("q"))) & (d2 <= max_d2))
    return kept.select(*by, *_pair_columns(_pt("p"), _pt("q")))


def pairs_within(points: DataFrame, radius: float = 2) -> DataFrame:
    """Every pair of distinct points at most ``radius`` apart: ``pair`` rows, each once."""
    if radius < 0:
        raise ValueError("radius must be non-negative")
    side = max(1, math.ceil(radius))
    cells = _cells(points, side)
    return _near_pairs(cells, [], F.lit(radius * radius))


# ---------------------------------------------------------------- closest pairs


_BOUND_BITS = 30
# The greatest squared distance that a pair may have.
LARGEST_D2 = (1 << 63) - 1
_SHIFTS = 3


def _squared_length(dx: Column, dy: Column) -> Column:
    """Null above the range of 64 bits."""
    return F.try_add(F.try_multiply(dx, dx), F.try_multiply(dy, dy))


def pair_bounds(spark: SparkSession, points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group with two or more points: ``by + (bound)``, a squared distance of a real pair,
    so at least the closest pair's ``d2``."""
    by = list(by)
    ext = points.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if ext is None or ext[0] is None:
        return spark.createDataFrame([], StructType([*[points.schema[c] for c in by], StructField("bound", LongType())]))
    min_x, max_x, min_y, max_y = ext
    span = max(max_x - min_x, max_y - min_y, 1)
    shift = max(0, span.bit_length() - _BOUND_BITS)
    qx = F.shiftright("x", shift) - F.lit(min_x >> shift)
    qy = F.shiftright("y", shift) - F.lit(min_y >> shift)
    step = (1 << _BOUND_BITS) // _SHIFTS
    keyed = None
    for k in range(_SHIFTS):
        part = points.select(
            *by, "x", "y", F.lit(k).alias("_k"), morton_key(qx + F.lit(k * step), qy + F.lit(k * step)).alias("_z")
        )
        keyed = part if keyed is None else keyed.unionByName(part)
    parts = default_parallelism(spark) * _SHIFTS
    # Whichever part of a curve a point falls in, the next point there makes a real pair.
    curves = keyed.repartitionByRange(parts, "_k", *by, "_z").withColumn("_part", F.spark_partition_id())
    after = Window.partitionBy("_part", "_k", *by).orderBy("_z")
    steps = [F.try_subtract(F.lead(c).over(after), F.col(c)) for c in ("x", "y")]
    local = curves.select(*by, _squared_length(*steps).alias("bound")).where("bound IS NOT NULL")
    # Any two distinct points of a group also bound it; this covers groups split across partitions.
    ends = points.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct("x", "y"), F.col("id")).alias("_p"),
        F.max_by(F.struct("x", "y"), F.col("id")).alias("_q"),
    ).where(F.col("_n") >= 2)
    steps = [F.try_subtract(F.col(f"_p.{c}"), F.col(f"_q.{c}")) for c in ("x", "y")]
    fallback = ends.select(*by, F.coalesce(_squared_length(*steps), F.lit(LARGEST_D2)).alias("bound"))
    return local.unionByName(fallback).groupBy(*by).agg(F.min("bound").alias("bound"))


def closest_pairs(spark: SparkSession, points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The closest pair of distinct points per group (or overall): ``by + pair``.

    A group with fewer than two points has no row.
    """
    by = list(by)
    if not by:
        return _closest_pair_overall(spark, points.select("id", "x", "y"))
    group = by
    pts = points.select(*by, "id", "x", "y")

    # Coincident points: distance 0 at the least shared location, with its two least ids.
    loc = pts.groupBy(*group, "x", "y").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id1"))
    best_loc = (
        loc.where(F.col("n") >= 2)
        .groupBy(*group)
        .agg(F.min(F.struct("x", "y", "id1")).alias("m"))
        .select(*group, F.col("m.x").alias("x"), F.col("m.y").alias("y"), F.col("m.id1").alias("id1"))
    )
    best_loc = stored(best_loc, "coincident-points")
    second = (
        pts.join(best_loc, [*group, "x", "y"])
        .where(F.col("id") > F.col("id1"))
        .groupBy(*group, "x", "y", "id1")
        .agg(F.min("id").alias("id2"))
    )
    zero = second.select(
        *group,
        F.col("id1").alias("id_a"), F.col("x").alias("x_a"), F.col("y").alias("y_a"),
        F.col("id2").alias("id_b"), F.col("x").alias("x_b"), F.col("y").alias("y_b"),
        F.lit(0).cast("bigint").alias("d2"), F.lit(0.0).alias("distance"),
    )

    # Groups without coincident points: bound from near neighbours, then a grid join at that radius.
    rest = pts.join(best_loc.select(*group), group, "left_anti")
    bounds = stored(pair_bounds(spark, rest, group), "pair-bounds")
    sized = rest.join(bounds, group).withColumn(
        "side", F.greatest(F.lit(1).cast("bigint"), F.ceil(F.sqrt(F.col("bound").cast("double"))).cast("bigint") + 1)
    )
    cells = sized.select(
        *group, "id", "x", "y", "bound",
        floor_div(F.col("x"), F.col("side")).alias("cx"), floor_div(F.col("y"), F.col("side")).alias("cy"),
    )
    near = _near_pairs(cells, group, F.col("bound"))
    return _min_pair(near, group).unionByName(zero).select(*by, *PAIR_COLUMNS)


def _closest_pair_overall(spark: SparkSession, pts: DataFrame) -> DataFrame:
    """The closest pair of the whole table; the bound is a single number, so it travels
    to the executors as a literal instead of being joined to every point."""
    shared = (
        pts.groupBy("x", "y")
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id1"))
        .where(F.col("n") >= 2)
        .agg(F.min(F.struct("x", "y", "id1")).alias("m"))
        .first()["m"]
    )
    if shared is not None:
        # Coincident points: distance 0 at the least shared location, with its two least ids.
        x, y, id1 = shared["x"], shared["y"], shared["id1"]
        at = pts.where((F.col("x") == F.lit(x)) & (F.col("y") == F.lit(y)) & (F.col("id") > F.lit(id1)))
        return at.agg(F.min("id").alias("id_b")).select(
            F.lit(id1).cast("bigint").alias("id_a"), F.lit(x).cast("bigint").alias("x_a"),
            F.lit(y).cast("bigint").alias("y_a"), "id_b", F.lit(x).cast("bigint").alias("x_b"),
            F.lit(y).cast("bigint").alias("y_b"), F.lit(0).cast("bigint").alias("d2"), F.lit(0.0).alias("distance"),
        )
    bound = pair_bounds(spark, pts, []).first()
    if bound is None or bound["bound"] is None:
        return pts.select(*_pair_columns(_pt(""), _pt(""))).limit(0)
    side = max(1, math.isqrt(bound["bound"] - 1) + 1) if bound["bound"] > 0 else 1
    cells = pts.select(
        "id", "x", "y", floor_div(F.col("x"), side).alias("cx"), floor_div(F.col("y"), side).alias("cy")
    )
    near = _near_pairs(cells, [], F.lit(bound["bound"]))
    return _min_pair(near, []).select(*PAIR_COLUMNS).where("id_a IS NOT NULL")


# ---------------------------------------------------------------- k closest pairs, nearest neighbours

PAIR_ORDER = ["d2", "x_a", "y_a", "x_b", "y_b", "id_a", "id_b"]
# Points of one cell of this level may be too far apart for a squared distance of 64 bits.
TOP_LEVEL = 32
# Nearest points are searched at every third level: each level in use reads all places once, and wider steps compare more pairs.
LEVEL_STEP = 3
# Places on each side along the curve that a point takes its bound from.
CURVE_NEIGHBOURS = 3


def _crowded_level(points: DataFrame, pairs: int) -> int:
    """The least level, up to ``TOP_LEVEL``, at which cells hold ``pairs`` pairs of points between them.

    Cells of a level are squares with a side of two to that power.
    """

    def held(level: int) -> float:
        n = F.count(F.lit(1)).cast("double")
        cells = points.groupBy(F.shiftright("x", level), F.shiftright("y", level)).agg((n * (n - 1) / 2).alias("pairs"))
        return cells.agg(F.sum("pairs")).first()[0] or 0

    low, high = 0, TOP_LEVEL
    while low < high:
        middle = (low + high) // 2
        if held(middle) >= pairs:
            high = middle
        else:
            low = middle + 1
    return low


def _first_coincident_pairs(spark: SparkSession, points: DataFrame, k: int) -> DataFrame:
    """The first ``k`` pairs of coincident points, by location and then by ids.

    Each point is paired only with as many of those after it as still count,
    so a location that very many points share gives no more than ``k`` pairs.
    """
    n = F.col("n").cast("double")
    earlier = Window.orderBy("x", "y").rowsBetween(Window.unboundedPreceding, -1)
    # Every shared location has a pair, so k of them are enough.
    shared = points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")).where("n > 1").orderBy("x", "y").limit(k)
    shared = shared.select(
        "x", "y", "n",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"),
        F.coalesce(F.sum(n * (n - 1) / 2).over(earlier), F.lit(0.0)).alias("before"),
    ).where(F.col("before") < k)
    ranked = stored(
        global_rank(spark, points.join(stored(shared, "shared-locations"), ["x", "y"]), ["x", "y", "id"]), "coincident-points"
    )
    place = (F.col("rank") - F.col("first")).cast("double")
    open_pairs = F.lit(k) - F.col("before") - (place * n - place * (place + 1) / 2)
    partners = F.least(n - 1 - place, open_pairs).cast("bigint")
    a = ranked.select("id", "x", "y", "rank", partners.alias("partners")).where("partners > 0").select(
        F.struct("x", "y", "id").alias("a"), F.explode(F.sequence(F.col("rank") + 1, F.col("rank") + F.col("partners"))).alias("rank")
    )
    b = ranked.select("rank", F.struct("x", "y", "id").alias("b"))
    return a.join(b, "rank").select(*_pair_columns(F.col("a"), F.col("b")))


def k_closest_pairs(spark: SparkSession, points: DataFrame, k: int) -> DataFrame:
    """``rank + pair``: the ``k`` closest pairs of distinct points, or all pairs if there are fewer.

    A pair whose squared distance does not fit into 64 bits does not count.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    pts = stored(points.select("id", "x", "y"), "points")
    level = _crowded_level(pts, k)
    if level == 0:
        pairs = _first_coincident_pairs(spark, pts, k)
    else:
        # Points of one cell are at most its diagonal apart, so k pairs are within that distance.
        max_d2 = LARGEST_D2 if level == TOP_LEVEL else 2 * ((1 << level) - 1) ** 2
        pairs = _near_pairs(_cells(pts, math.isqrt(max_d2) + 1), [], F.lit(max_d2))
    ranked = global_rank(spark, stored(pairs, "near-pairs"), PAIR_ORDER)
    return ranked.where(F.col("rank") < k).select((F.col("rank") + 1).cast("int").alias("rank"), *PAIR_COLUMNS)


def _others_of_cells(cells: DataFrame, places: DataFrame, level: int) -> DataFrame:
    """``cells`` ``(id, x, y, cx, cy, ...)`` with every place ``near_id, near_x, near_y`` of their cell, and its ``d2``."""
    near = places.select(*[F.col(name).alias(f"near_{name}") for name in ("id", "x", "y")])
    # The places' cells are not columns, so that they are not shuffled along.
    in_cell = (F.col("cx") == F.shiftright("near_x", level)) & (F.col("cy") == F.shiftright("near_y", level))
    d2 = squared_distance(F.col("x"), F.col("y"), F.col("near_x"), F.col("near_y"))
    return cells.join(near, in_cell).withColumn("d2", d2)


def _bounds_along_curve(places: DataFrame) -> DataFrame:
    """``places`` with a ``bound``: the least squared distance to the places just before and after along a Z-order curve.

    The smallest cell that a place shares with another holds the one before or the one
    after, so few places of any cell have a bound as wide as the cell. Only the ends of
    a partition miss those on one side.
    """
    parts = default_parallelism(places.sparkSession)
    # The curve takes 31 bits of x and y at a time. The last two bits only order the places within cells of 4 x 4.
    high = [F.shiftright(axis, 33) + (1 << 30) for axis in "xy"]
    low = [F.shiftright(axis, 2).bitwiseAND(F.lit((1 << 31) - 1)) for axis in "xy"]
    curve = [morton_key(*high), morton_key(*low), F.col("x"), F.col("y")]
    ranges = places.repartitionByRange(parts, *curve).withColumn("part", F.spark_partition_id()).repartitionById(parts, "part")
    along = Window.partitionBy("part").orderBy(*curve)
    beside = [
        squared_distance(F.col("x"), F.col("y"), at("x", n).over(along), at("y", n).over(along))
        for at in (F.lag, F.lead) for n in range(1, CURVE_NEIGHBOURS + 1)
    ]
    return ranges.withColumn("bound", F.coalesce(F.least(*beside), F.lit(LARGEST_D2))).drop("part")


def _level_of_bound() -> Column:
    """The least level in use whose cells are at least as wide as the distance whose square is ``bound``."""
    bits = F.length(F.bin(F.col("bound") - 1))
    return F.least(LEVEL_STEP * F.ceil(bits / (2 * LEVEL_STEP)), F.lit(TOP_LEVEL)).cast("int")


def _reached_cells(points: DataFrame, level: int) -> DataFrame:
    """``(id, x, y, bound, cx, cy)``: the cells that hold places within the ``bound`` of each point ``(id, x, y, bound)``.

    No ``bound``, a squared distance, is above the squared side of a cell.
    """

    def gaps(axis: str) -> dict[int, Column]:
        """Squared distance to the cells before, at and after the point's own."""
        if level == TOP_LEVEL:
            return dict.fromkeys((-1, 0, 1), F.lit(0).cast("bigint"))
        inside = F.col(axis).bitwiseAND(F.lit((1 << level) - 1))
        return {-1: (inside + 1) * (inside + 1), 0: F.lit(0).cast("bigint"), 1: (F.lit(1 << level) - inside) * (F.lit(1 << level) - inside)}

    across, along = gaps("x"), gaps("y")
    reached = F.array(*[
        F.when(across[dx] <= F.col("bound") - along[dy], F.struct(
            (F.shiftright("x", level) + dx).alias("cx"), (F.shiftright("y", level) + dy).alias("cy")))
        for dx, dy in [(0, 0), *MOORE_OFFSETS]
    ])
    return points.select("id", "x", "y", "bound", F.inline(F.filter(reached, lambda cell: cell.isNotNull())))


def _nearest_within_bounds(points: DataFrame, places: DataFrame, level: int) -> DataFrame:
    """``(id, x, y, near_id, near_x, near_y, d2)``: the nearest other place of each point ``(id, x, y, bound)``."""
    near = _others_of_cells(_reached_cells(points, level), places, level).where("d2 > 0 AND d2 <= bound")
    nearest = near.groupBy("id", "x", "y").agg(F.min(F.struct("d2", "near_x", "near_y", "near_id")).alias("near"))
    return nearest.select("id", "x", "y", "near.near_id", "near.near_x", "near.near_y", "near.d2")


def nearest_neighbors(spark: SparkSession, points: DataFrame) -> DataFrame:
    """``(id, x, y, near_id, near_x, near_y, d2, distance)``: the nearest other point of every point.

    Ties go to the neighbour first in ``(x, y, id)`` order. A point has no row
    if no squared distance to another fits into 64 bits.

    A point first takes a bound from places near it along a curve, and then looks only
    into those cells around it that the bound reaches, which are as wide as the bound
    asks for. Cells may hold very many places, but few points look into any of them.
    """
    pts = stored(points.select("id", "x", "y"), "points")
    places = stored(pts.groupBy("x", "y").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")), "locations")
    shared = stored(places.where("n > 1").select("x", "y", F.col("id").alias("id1")), "shared-locations")
    at_shared = stored(pts.join(shared, ["x", "y"]), "coincident-points")
    second = stored(at_shared.where("id > id1").groupBy("x", "y").agg(F.min("id").alias("id2")), "second-points")
    near_id = F.when(F.col("id") == F.col("id1"), F.col("id2")).otherwise(F.col("id1"))
    found = at_shared.join(second, ["x", "y"]).select(
        "id", "x", "y", near_id.alias("near_id"), F.col("x").alias("near_x"), F.col("y").alias("near_y"),
        F.lit(0).cast("bigint").alias("d2"),
    )

    alone = _bounds_along_curve(places).where("n = 1").select("id", "x", "y", "bound", _level_of_bound().alias("level"))
    for level, bounded in stored_by(alone, "level", "neighbour-bounds").items():
        found = found.unionByName(_nearest_within_bounds(bounded, places, level))
    return found.withColumn("distance", F.sqrt(F.col("d2").cast("double")))



# ---------------------------------------------------------------- cell spreading


def neighbor_cells(points: DataFrame, kind: str = "moore", bounds: tuple[int, int] | None = None) -> DataFrame:
    """``(id, cx, cy)``: each point's adjacent cells, own cell excluded, within ``0..max``.

    ``kind`` is ``'moore'`` (8 cells) or ``'von_neumann'`` (4 cells). ``bounds``
    defaults to the greatest x and y of the points.
    """
    if kind == "moore":
        offsets = MOORE_OFFSETS
    elif kind == "von_neumann":
        offsets = VON_NEUMANN_OFFSETS
    else:
        raise ValueError("kind must be 'moore' or 'von_neumann'")
    return _spread(points, offsets, bounds)


def _spread(points: DataFrame, offsets, bounds) -> DataFrame:
    if bounds is None:
        row = points.agg(F.max("x"), F.max("y")).first()
        if row is None or row[0] is None:
            return points.select("id", F.col("x").alias("cx"), F.col("y").alias("cy")).limit(0)
        bounds = (row[0], row[1])
    max_x, max_y = bounds
    arr = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offsets])
    spread = points.select(
        "id", F.inline(F.transform(arr, lambda o: F.struct(
            F.try_add("x", o["dx"]).alias("cx"), F.try_add("y", o["dy"]).alias("cy"))))
    )  # a cell beyond the range is null, and outside any bounds
    return spread.where(
        (F.col("cx") >= 0) & (F.col("cx") <= F.lit(max_x)) & (F.col("cy") >= 0) & (F.col("cy") <= F.lit(max_y))
    )


def shared_cells(points: DataFrame, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Cells visited by two or more distinct points spreading one Moore step: ``(cx, cy, ids)``."""
    visits = _spread(points, [(0, 0), *MOORE_OFFSETS], bounds)
    return visits.groupBy("cx", "cy").agg(F.array_sort(F.collect_list("id")).alias("ids")).where(F.size("ids") >= 2)

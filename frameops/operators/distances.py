"""Least total weights over a weighted directed graph, held as edges ``(src, dst, weight)``.

* A search grows in rounds. Each round joins only the vertices that improved in
  the round before to their out-edges and keeps the least candidate per vertex
  (partial aggregation before the shuffle).
* What a round improves is written to the shared checkpoint folder, so a lost
  executor only repeats that round. The rows of each file are sorted by hash
  buckets of the vertices, and a round with few candidates reads only the pages
  that hold their buckets. Files of many rounds are merged in growing sizes, so
  long searches rewrite each distance a few times in all, not every round.
* The edges are hash-partitioned and sorted by source once and reused every round,
  with the out-edges of hub vertices salted over several partitions.
* Distances from several starts stand side by side in one row per vertex, so the
  edges out of a vertex are followed once for all of them.
* Asked for one target, two searches run towards each other, and each stops
  where the other one has been (``least_distance``, ``least_path``).

A distance above the 64-bit range counts as not reached. One below it fails.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frameops.operators.joins import hot_keys, with_salts
from frameops.session import default_parallelism, run_folder, stored

# Hash buckets that stored distances are sorted by.
BUCKETS = 1024
# Runs of files of one size that are merged into one of the next size.
MERGE_RUNS = 16
# Starts whose distances share a row.
STARTS_PER_ROW = 8
_LEAST, _GREATEST = -(1 << 63), (1 << 63) - 1


class NegativeCycleError(RuntimeError):
    """A cycle of negative total weight is reachable from a source."""


def least_weight_edges(rows: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` with parallel edges reduced to their least weight."""
    return (
        rows.where(F.col("dst").isNotNull())
        .groupBy("src", "dst")
        .agg(F.min("weight").alias("weight"))
    )


def named_vertices(rows: DataFrame) -> DataFrame:
    """Every name that starts a kept adjacency line or appears as a neighbour: ``(vertex)``."""
    return (
        rows.select(F.explode(F.array("src", "dst")).alias("vertex"))
        .where(F.col("vertex").isNotNull())
        .distinct()
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    """The same weighted edges with every direction reversed."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")


def unit_edges(edges: DataFrame) -> DataFrame:
    """Distinct directed edges with weight 1, for hop counts."""
    return edges.select("src", "dst").distinct().withColumn("weight", F.lit(1).cast("bigint"))


class _Search:
    """Vertices reached from some starts, with the least distances known so far.

    Stored rows are ``(pack, vertex, d0, d1, ..., bucket)``: a pack of starts, and for
    each of them the distance to the vertex, or null. With ``parents``, it is a struct of
    the distance and the vertex it came from. ``frontier`` holds what the last round improved.
    """

    def __init__(self, edges: DataFrame, starts: list[str], number: str, parents: bool = True):
        spark = edges.sparkSession
        parts = default_parallelism(spark)
        self.hot = hot_keys(edges, "src", parts)
        self.edges = (
            with_salts(edges, "src", self.hot)
            .select("src", "dst", "weight", F.pmod(F.xxhash64("dst"), "salts").cast("int").alias("salt"))
            .repartition(parts, "src", "salt")
            .sortWithinPartitions("src", "salt")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self.starts, self.number, self.parents = starts, number, parents
        self.folder, self.written, self.runs = run_folder(spark, "distances"), 0, []
        width = max(1, min(len(starts), STARTS_PER_ROW))
        self.columns = [f"d{i}" for i in range(width)]
        kind = f"struct<distance: {number}, parent: string>" if parents else number
        self.schema = f"pack int, vertex string, {', '.join(f'{name} {kind}' for name in self.columns)}, bucket int"
        at_start = spark.createDataFrame([(i // width, s, i % width) for i, s in enumerate(starts)], "pack int, vertex string, slot int")
        zero = self._reached(F.lit(0).cast(number), F.lit(None).cast("string"))
        self._keep(at_start.select("pack", "vertex", *[F.when(F.col("slot") == i, zero).alias(name) for i, name in enumerate(self.columns)], self._bucket()))

    @staticmethod
    def _bucket() -> Column:
        return F.pmod(F.xxhash64("vertex"), F.lit(BUCKETS)).cast("int").alias("bucket")

    def _reached(self, distance: Column, parent: Column) -> Column:
        return F.when(distance.isNotNull(), F.struct(distance.alias("distance"), parent.alias("parent"))) if self.parents else distance

    def distance(self, name: str) -> Column:
        """The distance in a column of stored rows."""
        return F.col(name)["distance"] if self.parents else F.col(name)

    def _nearest(self, rows: DataFrame) -> DataFrame:
        """One row per pack and vertex, with the least distance from each start."""
        return rows.groupBy("pack", "vertex", "bucket").agg(*[F.min(name).alias(name) for name in self.columns])

    def _write(self, distances: DataFrame) -> str:
        self.written += 1
        path = f"{self.folder}/{self.written}"
        distances.sortWithinPartitions("bucket").write.parquet(path)
        return path

    def _read(self, *paths: str) -> DataFrame:
        return self.edges.sparkSession.read.schema(self.schema).parquet(*paths)

    def _keep(self, improved: DataFrame) -> None:
        path = self._write(improved)
        self.frontier = self._read(path)
        self.runs.append((0, path))
        while len(self.runs) >= MERGE_RUNS and self.runs[-MERGE_RUNS][0] == self.runs[-1][0]:
            size, same = self.runs[-1][0], [path for _, path in self.runs[-MERGE_RUNS:]]
            self.runs[-MERGE_RUNS:] = [(size + 1, self._write(self._nearest(self._read(*same))))]

    def known(self, near: DataFrame, buckets: list[int]) -> DataFrame:
        """The least distances so far to the vertices of ``near`` ``(pack, vertex)``, which lie in ``buckets``."""
        reached = self._read(*[path for _, path in self.runs]).where(F.col("bucket").isin(buckets))
        return self._nearest(reached.join(near.select("pack", "vertex"), ["pack", "vertex"], "left_semi"))

    def advance(self, below: int | None = None) -> list[int]:
        """Follow the edges out of the frontier; what improves on the distances known, and is less than ``below``, is the next one.

        Returns the buckets of the vertices that the edges led to, none at the end of the search.
        """
        frontier = with_salts(self.frontier, "vertex", self.hot).select(
            "pack", "vertex", *self.columns, F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")
        )
        followed = frontier.join(self.edges, (F.col("vertex") == F.col("src")) & (frontier["salt"] == self.edges["salt"]))
        totals = {name: F.try_add(self.distance(name), F.col("weight")).cast(self.number) for name in self.columns}
        if below is not None:
            totals = {name: F.when(total < below, total) for name, total in totals.items()}
        any_reached = F.coalesce(*self.columns).isNotNull()
        steps = followed.select("pack", F.col("dst").alias("vertex"), *[self._reached(total, F.col("src")).alias(name) for name, total in totals.items()])
        # Stored, so that the planner can look up what was reached before without a shuffle when these are few.
        candidates = self._read(self._write(self._nearest(steps.where(any_reached).select("*", self._bucket()))))
        buckets = [row[0] for row in candidates.select("bucket").distinct().collect()]
        before = self.known(candidates, buckets).select("pack", "vertex", *[self.distance(name).alias(f"_{name}") for name in self.columns])
        nearer = [
            F.when(F.col(f"_{name}").isNull() | (self.distance(name) < F.col(f"_{name}")), F.col(name)).alias(name) for name in self.columns
        ]
        self._keep(candidates.join(before, ["pack", "vertex"], "left").select("pack", "vertex", *nearer, "bucket").where(any_reached))
        return buckets

    def narrow(self, below: int) -> None:
        """Follow only the vertices of the frontier that are nearer to the only start than ``below``."""
        self.frontier = self.frontier.where(self.distance("d0") < below)

    def by_source(self, rows: DataFrame) -> DataFrame:
        """Stored rows as ``(source, vertex, distance, parent)``, one for each start that reaches the vertex."""
        parent = (lambda name: F.col(name)["parent"]) if self.parents else (lambda _: F.lit(None).cast("string"))
        each = F.array(*[F.struct(self.distance(name).alias("distance"), parent(name).alias("parent")) for name in self.columns])
        source = F.get(F.array(*[F.lit(s) for s in self.starts]), F.col("pack") * len(self.columns) + F.col("slot"))
        return rows.select("pack", "vertex", F.posexplode(each).alias("slot", "at")).where("at.distance IS NOT NULL").select(
            source.alias("source"), "vertex", "at.distance", "at.parent"
        )

    def distances(self) -> DataFrame:
        """``(source, vertex, distance, parent)``: the least distance found for every vertex reached."""
        found = self.by_source(self._nearest(self._read(*[path for _, path in self.runs]))).where(F.col("distance") <= _GREATEST)
        too_low = F.raise_error(F.lit("a distance is below the 64-bit range")).cast("bigint")
        return found.select(
            "source", "vertex", F.when(F.col("distance") < _LEAST, too_low).otherwise(F.col("distance").cast("bigint")).alias("distance"), "parent"
        )

    def close(self) -> None:
        self.edges.unpersist()


def _longer_jumps(jumps: DataFrame) -> DataFrame:
    """``(source, vertex, parent)`` steps back along the paths, each twice as long; paths that end sooner drop out."""
    onward = jumps.select("source", F.col("vertex").alias("parent"), F.col("parent").alias("_far"))
    return stored(jumps.join(onward, ["source", "parent"]).select("source", "vertex", F.col("_far").alias("parent")), "jumps")


def _parents_form_a_cycle(reached: DataFrame) -> bool:
    """Whether going back from parent to parent never ends for some vertex, which only a negative cycle does."""
    jumps = stored(reached.where("parent IS NOT NULL").select("source", "vertex", "parent"), "jumps")
    steps, vertices = 1, jumps.count()
    while steps <= vertices and not jumps.isEmpty():
        jumps, steps = _longer_jumps(jumps), 2 * steps
    return not jumps.isEmpty()


def _weighted(edges: DataFrame) -> tuple[DataFrame, bool]:
    """The edges, persisted, and whether some weight is negative."""
    weighted = edges.select("src", "dst", F.col("weight").cast("bigint").alias("weight")).persist(StorageLevel.MEMORY_AND_DISK)
    return weighted, (weighted.agg(F.min("weight")).first()[0] or 0) < 0


def frontier_distances(
    spark: SparkSession,
    edges: DataFrame,
    sources: list[str],
    rounds: int | None = None,
    parents: bool = True,
) -> DataFrame:
    """Least path weights from each source: ``(source, vertex, distance, parent, active)``.

    ``parent`` is the vertex before ``vertex`` on a path of that weight; without
    ``parents`` it may be null, and the search moves and sorts less. With
    ``rounds`` set, exactly that many relaxation rounds run, so ``distance`` is
    the least weight over walks of at most ``rounds`` edges and ``active`` marks
    vertices improved in the last round. Otherwise rounds run until nothing
    improves. If some weight is negative, parents are searched for a cycle after
    8, 16, 32, ... rounds; one proves a reachable negative cycle and raises
    ``NegativeCycleError``.
    """
    weighted, negative = _weighted(edges)
    # A path may leave the 64-bit range and come back only by negative weights.
    search = _Search(weighted, sorted(set(sources)), "decimal(38,0)" if negative else "bigint", parents or negative)
    try:
        step = 0
        while step != rounds and search.advance():
            step += 1
            if negative and rounds is None and step >= 8 and step & (step - 1) == 0 and _parents_form_a_cycle(search.distances()):
                raise NegativeCycleError(f"a negative cycle is reachable: parents form a cycle after {step} rounds")
    finally:
        search.close()
        weighted.unpersist()
    if rounds is None:  # the last round improved nothing
        return search.distances().withColumn("active", F.lit(False))
    last = search.by_source(search.frontier).select("source", "vertex", F.lit(True).alias("_last"))
    return search.distances().join(last, ["source", "vertex"], "left").select(
        "source", "vertex", "distance", "parent", F.coalesce("_last", F.lit(False)).alias("active")
    )


def _searches_that_meet(weighted: DataFrame, source: str, target: str, parents: bool = True) -> tuple[int | None, str | None, _Search, _Search]:
    """``(distance, middle, from source, to target)``: two searches that found a least path through ``middle``.

    Weights must not be negative. The search with fewer vertices to follow goes
    next. Every vertex nearer than all that a search has yet to follow is
    settled in it. So a vertex is followed no further if the best path known is
    no longer than its distance and the other search's settled radius together:
    the rest of any better path is settled there. Both end when their radii add
    up to the best path.
    """
    ends = _Search(weighted, [source], "bigint", parents), _Search(reverse_edges(weighted), [target], "bigint", parents)
    best, middle = (0, source) if source == target else (None, None)
    follow, settled = [1, 1], [0, 0]
    try:
        while all(follow) and (best is None or sum(settled) < best):
            n = follow.index(min(follow))
            near, far = ends[n], ends[1 - n]
            if best is not None:
                near.narrow(best - settled[1 - n])
            buckets = near.advance(best)
            reached = near.frontier.select("pack", "vertex", near.distance("d0").alias("_d"))
            there = reached.join(far.known(reached, buckets), ["pack", "vertex"], "left").withColumn("total", F.try_add(F.col("_d"), far.distance("d0")))
            met = F.min(F.when(F.col("total").isNotNull(), F.struct("total", "vertex")))
            follow[n], settled[n], found = there.agg(F.count("*"), F.min("_d"), met).first()
            if found and (best is None or found["total"] < best):
                best, middle = found
    finally:
        for end in ends:
            end.close()
    return best, middle, *ends


def least_distance(spark: SparkSession, edges: DataFrame, source: str, target: str) -> DataFrame:
    """One row ``(source, target, distance)``: the least path weight, null if there is no path.

    Searches from both ends. Only graphs with a negative weight take the search
    over all vertices, which also finds reachable negative cycles.
    """
    weighted, negative = _weighted(edges)
    try:
        if negative:
            reached = frontier_distances(spark, weighted, [source], parents=False).where(F.col("vertex") == F.lit(target)).first()
            distance = reached and reached["distance"]
        else:
            distance, *_ = _searches_that_meet(weighted, source, target, parents=False)
    finally:
        weighted.unpersist()
    return spark.createDataFrame([(source, target, distance)], "source string, target string, distance bigint")


def least_path(spark: SparkSession, edges: DataFrame, source: str, target: str) -> DataFrame:
    """``(seq, vertex, distance)``: the vertices of a least path, none twice; no rows if there is no path.

    Searches as ``least_distance`` does.
    """
    weighted, negative = _weighted(edges)
    try:
        if negative:
            return path_to(frontier_distances(spark, weighted, [source]), target)
        distance, middle, ahead, back = _searches_that_meet(weighted, source, target)
    finally:
        weighted.unpersist()
    if distance is None:
        return spark.createDataFrame([], "seq int, vertex string, distance bigint")
    first = stored(path_to(ahead.distances(), middle), "path")
    second = stored(path_to(back.distances(), middle).withColumnRenamed("seq", "left"), "path")
    # Edges of weight 0 can lead both halves through other vertices than the middle: join them at the first one.
    joint = first.join(second.select("vertex", "left"), "vertex").agg(F.min(F.struct("seq", "left"))).first()[0]
    rest = second.where(F.col("left") < joint["left"]).select(
        (F.lit(joint["seq"] + joint["left"]) - F.col("left")).alias("seq"), "vertex", (F.lit(distance) - F.col("distance")).alias("distance")
    )
    return first.where(F.col("seq") <= joint["seq"]).union(rest)


def path_to(distances: DataFrame, target: str) -> DataFrame:
    """``(seq, vertex, distance)``: the vertices from the source to ``target``, for distances from one source.

    Steps back along the parents double in length each time, so a long path takes few joins.
    """
    reached = stored(distances.select("source", "vertex", "distance", "parent"), "reached")
    path = stored(reached.where(F.col("vertex") == F.lit(target)).select("vertex", F.lit(0).alias("back")), "path")
    jumps, steps = reached.where("parent IS NOT NULL").select("source", "vertex", "parent"), 1
    while True:
        earlier = stored(path.join(jumps, "vertex").select(F.col("parent").alias("vertex"), (F.col("back") + steps).alias("back")), "path")
        if earlier.isEmpty():
            break
        path, jumps, steps = path.union(earlier), _longer_jumps(jumps), 2 * steps
    length = path.agg(F.max("back")).first()[0] or 0
    return path.join(reached, "vertex").select((F.lit(length) - F.col("back")).alias("seq"), "vertex", "distance")

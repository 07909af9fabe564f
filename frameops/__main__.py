"""Command line for the entry jobs over text files; run it with ``spark-submit``
(shipping the package with ``--py-files``) or, in local mode, ``python -m frameops``.

    spark-submit --py-files frameops.zip frameops/__main__.py shortest-distance EDGES SOURCE TARGET
    spark-submit --py-files frameops.zip frameops/__main__.py triangles EDGES
    spark-submit --py-files frameops.zip frameops/__main__.py keyword-index CORPUS_DIR OUT_DIR KEYWORD [KEYWORD ...]
    spark-submit --py-files frameops.zip frameops/__main__.py closest-pair POINTS
    spark-submit --py-files frameops.zip frameops/__main__.py best-routes ROUTES PLACES [--k K] [--one-character-stops]

Each job prints its answer; ``--rejects DIR`` writes rejected input lines there.
The session's ``spark.checkpoint.dir`` must name a folder shared by all executors.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from frameops.plans import files


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="frameops", description="Graph, text, point and route jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("shortest-distance", help="least total weight from a source to a target")
    p.add_argument("edges")
    p.add_argument("source")
    p.add_argument("target")
    p.add_argument("--rejects")
    p = sub.add_parser("triangles", help="number of triangles of an undirected edge list")
    p.add_argument("edges")
    p.add_argument("--rejects")
    p = sub.add_parser("keyword-index", help="inverted index of keywords over a folder of documents")
    p.add_argument("corpus")
    p.add_argument("out")
    p.add_argument("keywords", nargs="+")
    p = sub.add_parser("closest-pair", help="the two closest points and their distance")
    p.add_argument("points")
    p.add_argument("--rejects")
    p = sub.add_parser("best-routes", help="the k shortest valid routes")
    p.add_argument("routes")
    p.add_argument("places")
    p.add_argument("--k", type=int, default=10)
    p.add_argument("--one-character-stops", action="store_true")
    return parser


def run(spark: SparkSession, args: argparse.Namespace):
    if args.job == "shortest-distance":
        return files.shortest_distance_from_file(spark, args.edges, args.source, args.target, args.rejects)
    if args.job == "triangles":
        return files.triangle_count_from_file(spark, args.edges, args.rejects)
    if args.job == "keyword-index":
        return files.keyword_index_from_files(spark, args.corpus, args.out, args.keywords)
    if args.job == "closest-pair":
        return files.closest_pair_from_file(spark, args.points, args.rejects)
    return files.best_routes_from_files(spark, args.routes, args.places, args.k, args.one_character_stops)


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"frameops-{args.job}").getOrCreate()
    result = run(spark, args)
    if args.job == "keyword-index":
        print(f"wrote {result.count()} keyword lines to {args.out}")
        return 0
    for row in result.collect():
        print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())

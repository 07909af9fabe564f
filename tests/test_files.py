"""Text-file inputs: the tables written out as plain files and read back through the
file readers give the same answers as the table-based queries."""

import os

import pytest

from helpers import duck_for, scale_dir
from frameops.__main__ import build_parser, run
from frameops.plans import files, graph, spatial, text, validation


@pytest.fixture(scope="module")
def written(tmp_path_factory):
    """The smallest scale's line tables as text files, and a DuckDB view of the same tables."""
    out = tmp_path_factory.mktemp("text-inputs")
    con = duck_for(scale_dir("sf0.001"))

    def dump(table, name, order="line_id"):
        rows = con.execute(f"SELECT coalesce(line, '') FROM {table} ORDER BY {order}").fetchall()
        path = out / name
        path.write_text("".join(r[0] + "\n" for r in rows), encoding="utf-8")
        return str(path)

    paths = {
        "edges": dump("edge_lines", "edges.txt"),
        "adjacency": dump("adjacency_lines", "adjacency.txt"),
        "points": dump("point_lines", "points.txt"),
        "places": dump("place_lines", "places.txt"),
        "routes": dump("route_lines", "routes.txt", "route_id"),
    }
    corpus = out / "corpus"
    corpus.mkdir()
    docs = {}
    for name, line in con.execute(
        "SELECT DISTINCT ON (file_name, line_no) file_name, coalesce(line, '') FROM corpus_lines "
        "ORDER BY file_name, line_no"
    ).fetchall():
        docs.setdefault(name, []).append(line)
    for name, lines in docs.items():
        (corpus / name).write_text("".join(line + "\n" for line in lines), encoding="utf-8")
    paths["corpus"] = str(corpus)
    return paths, con


def test_lines_with_separators_inside_stay_whole(written):
    paths, con = written
    with open(paths["edges"], encoding="utf-8") as f:
        assert sum(1 for _ in f) == con.execute("SELECT count(*) FROM edge_lines").fetchall()[0][0]


def test_triangles_from_file(spark, written):
    paths, con = written
    want = con.execute(graph.TRIANGLE_COUNT_SQL).fetchall()[0][0]
    assert files.triangle_count_from_file(spark, paths["edges"]).first().triangles == want


def test_shortest_distance_from_file(spark, written):
    paths, _ = written
    want = graph.shortest_distance_job(spark, scale_dir("sf0.001")).first()
    got = files.shortest_distance_from_file(spark, paths["adjacency"], want.source, want.target).first()
    assert (got.source, got.target, got.distance) == (want.source, want.target, want.distance)


def test_closest_pair_from_file(spark, written, tmp_path):
    paths, con = written
    want = con.execute(spatial.CLOSEST_PAIR_SQL).fetchall()[0]
    rejects = str(tmp_path / "rejects")
    got = files.closest_pair_from_file(spark, paths["points"], rejects).first()
    assert (got.x_a, got.y_a, got.x_b, got.y_b, got.d2) == (want[1], want[2], want[4], want[5], want[6])
    bad = con.execute(
        f"SELECT count(*) FROM ({validation.REJECTED_KEYS_SQL}) WHERE source_table = 'point_lines'"
    ).fetchall()[0][0]
    assert spark.read.parquet(rejects).count() == bad


def test_keyword_index_from_files_reads_awkward_file_names(spark, written, tmp_path):
    paths, con = written
    keywords = [r[0] for r in con.execute(
        f"SELECT DISTINCT keyword FROM keyword_lists WHERE list_id = {text.DEFAULT_LIST_ID}").fetchall() if r[0]]
    want = sorted(con.execute(text.KEYWORD_INDEX_JOB_SQL).fetchall())
    got = files.keyword_index_from_files(spark, paths["corpus"], str(tmp_path / "index"), keywords)
    assert sorted((r.keyword, r.line) for r in got.collect()) == want


def test_command_line_runs_a_job(spark, written):
    paths, con = written
    args = build_parser().parse_args(["triangles", paths["edges"]])
    assert run(spark, args).first().triangles == con.execute(graph.TRIANGLE_COUNT_SQL).fetchall()[0][0]
    assert os.path.exists(paths["edges"])

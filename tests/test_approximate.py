"""Queries whose answer may be approximate, checked against exact answers within their
stated tolerances, and route evolution checked against its invariants."""

import math

import pytest

from helpers import duck_for, scale_dir
from frameops.plans import graph, spatial, text

SCALES = ["odd", "sf0.001", "sf0.01"]


def _position_ok(sorted_values, value, q, slack=0.01):
    """Some 1-based position holding ``value`` lies within ``slack * n`` of ``q * n``."""
    n = len(sorted_values)
    lo = math.ceil(q * n - slack * n)
    hi = math.floor(q * n + slack * n)
    return any(sorted_values[p - 1] == value for p in range(max(1, lo), min(n, hi) + 1))


@pytest.mark.parametrize("scale", SCALES)
def test_keyword_file_counts_within_two_percent(spark, scale):
    tables = scale_dir(scale)
    exact = {k: (m, f) for k, m, f in duck_for(tables).execute(text.KEYWORD_FILE_COUNTS_SQL).fetchall()}
    got = {r.keyword: (r.matches, r.files) for r in text.approx_keyword_file_counts(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, (matches, files) in got.items():
        assert matches == exact[k][0]
        assert files <= matches
        assert abs(files - exact[k][1]) <= 0.02 * exact[k][1]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_closest_pair_within_ten_percent(spark, scale):
    tables = scale_dir(scale)
    exact = duck_for(tables).execute(spatial.CLOSEST_PAIR_SQL).fetchall()
    rows = spatial.approx_closest_pair(spark, tables).collect()
    assert len(rows) == len(exact) <= 1
    if rows:
        r = rows[0]
        assert r.id_a != r.id_b
        assert (r.x_a, r.y_a, r.id_a) < (r.x_b, r.y_b, r.id_b)
        assert r.d2 == (r.x_a - r.x_b) ** 2 + (r.y_a - r.y_b) ** 2
        assert r.distance == pytest.approx(math.sqrt(r.d2))
        assert r.distance <= 1.1 * exact[0][7] + 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_x_quantiles_within_one_percent_of_rank(spark, scale):
    tables = scale_dir(scale)
    xs = [r[0] for r in duck_for(tables).execute(
        f"WITH {spatial.POINTS_CTE} SELECT x FROM pts ORDER BY x").fetchall()]
    got = spatial.approx_x_quantiles(spark, tables).collect()
    if not xs:
        assert got == []
        return
    assert sorted(r.q for r in got) == sorted(spatial.DEFAULT_QUANTILES)
    for r in got:
        assert _position_ok(xs, r.x, r.q), (r.q, r.x)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_triangle_estimate_within_five_percent(spark, scale):
    tables = scale_dir(scale)
    exact = duck_for(tables).execute(graph.TRIANGLE_COUNT_SQL).fetchall()[0][0]
    got = graph.approx_triangle_count(spark, tables).first().triangles
    assert abs(got - exact) <= 0.05 * exact

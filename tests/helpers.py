"""Input folders, DuckDB views and row comparison for the tests."""

import math
import os

import duckdb

TABLES = [
    "corpus_lines", "keyword_lists", "edge_lines", "adjacency_lines", "point_lines",
    "place_lines", "route_lines", "grid_cells", "grid_layers",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck_for(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    def coarse(v):
        if isinstance(v, float):
            return ("f", round(v, 3)) if not math.isnan(v) else ("nan",)
        if isinstance(v, tuple):
            return tuple(coarse(x) for x in v)
        return (type(v).__name__, v) if v is not None else ("none",)
    return repr(tuple(coarse(v) for v in row))


def normalized_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(b))
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rows, float_tol=1e-6):
    rows = spark_df.collect() if hasattr(spark_df, "collect") else spark_df
    got = normalized_rows(rows)
    want = normalized_rows(duck_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        assert _close(g, w, float_tol), (g, w)

"""Building blocks for the DuckDB statements that state what each query returns."""


def trim_ws(expr: str) -> str:
    """DuckDB: remove leading and trailing white space (space, tab, LF, CR, FF, VT)."""
    return f"regexp_replace({expr}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"


def is_int(expr: str) -> str:
    """DuckDB: the text is an optionally signed integer that fits 64 bits."""
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND TRY_CAST({expr} AS BIGINT) IS NOT NULL)"

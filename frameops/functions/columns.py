"""Column expressions shared by the parsers and operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so it
stays inside whole-stage code generation; nothing runs as a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from every parsed field: space, tab, LF, CR, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"
# A run of that white space, as a Java regular expression.
WHITESPACE_RUN = "[ \\t\\n\\r\\f\\u000B]+"
# Token separators of the keyword jobs: space, tab, LF, CR and form feed (vertical tab does not split).
TOKEN_SEPARATOR_RUN = "[ \\t\\n\\r\\f]+"
# An optionally signed decimal integer; the cast then rejects values beyond 64 bits.
INTEGER_PATTERN = "^[+-]?[0-9]+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (all six characters above)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def parse_long(col: Column) -> Column:
    """A signed 64-bit integer from an already trimmed string, or null.

    Decimal points, exponents, stray characters and out-of-range values give null.
    """
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def is_blank(col: Column) -> Column:
    """True for a null line or one holding only white space."""
    return col.isNull() | (strip_ws(col) == F.lit(""))


def squared_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Exact squared planar distance of two integer points, as a long; null if it does not fit."""
    dx = F.try_subtract(x1, x2)
    dy = F.try_subtract(y1, y2)
    return F.try_add(F.try_multiply(dx, dx), F.try_multiply(dy, dy))


def euclidean(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Planar distance of two points, rounded only once unless they are very far apart."""
    exact = F.sqrt(squared_distance(x1, y1, x2, y2).cast("double"))
    return F.coalesce(exact, F.hypot(x1.cast("double") - x2.cast("double"), y1.cast("double") - y2.cast("double")))


def floor_div(x: Column, size: Column | int) -> Column:
    """Integer division rounding toward minus infinity, exact for negative ``x``."""
    s = F.lit(size) if isinstance(size, int) else size
    return F.call_function("div", x, s) - F.when(x % s < 0, 1).otherwise(0)


def _interleave_bits(v: Column) -> Column:
    """Spread the low 31 bits of ``v`` to the even bit positions."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))
    return v


def morton_key(x: Column, y: Column) -> Column:
    """Z-order key of two non-negative coordinates below 2**31."""
    return _interleave_bits(x).bitwiseOR(F.shiftleft(_interleave_bits(y), 1))


def format_g(col: Column) -> Column:
    """Format a double like C's ``printf("%g")``: six significant digits, no trailing zeros.

    Numbers whose decimal exponent lies in -4..5 are printed in fixed notation,
    others as ``d.ddddde+XX``; ``5.0`` prints as ``5`` and zero as ``0``.
    """
    sci = F.format_string("%.5e", col)
    exponent = F.split(sci, "e").getItem(1).cast("int")
    mantissa = F.split(sci, "e").getItem(0)
    trimmed_mantissa = F.regexp_replace(F.regexp_replace(mantissa, "0+$", ""), "\\.$", "")
    exp_abs = F.abs(exponent)
    exp_text = F.concat(
        F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(exp_abs.cast("string"), 2, "0"),
    )
    scientific = F.concat(trimmed_mantissa, F.lit("e"), exp_text)
    fixed = F.lit(None).cast("string")
    for e in range(-4, 6):
        fixed = F.when(exponent == e, F.format_string(f"%.{5 - e}f", col)).otherwise(fixed)
    fixed_trimmed = F.when(
        F.instr(fixed, ".") > 0,
        F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), "\\.$", ""),
    ).otherwise(fixed)
    text = F.when((exponent < -4) | (exponent >= 6), scientific).otherwise(fixed_trimmed)
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(col == 0, F.lit("0"))
        .when(F.isnan(col), F.lit("nan"))
        .when(col == float("inf"), F.lit("inf"))
        .when(col == float("-inf"), F.lit("-inf"))
        .otherwise(text)
    )

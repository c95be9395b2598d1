"""Chi-square and score formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

D_FORMULAS = ("textbook", "as_written")


def fourth_cell(n: Column, a: Column, b: Column, c: Column, d_formula: str = "textbook") -> Column:
    """Documents outside the category and without the term.

    ``textbook`` gives n - a - b - c, so the four cells sum to n. ``as_written``
    gives n - (a - b - c), a variant that is larger by 2(b + c); it is kept for
    compatibility with reports produced that way.
    """
    if d_formula == "textbook":
        return n - a - b - c
    if d_formula == "as_written":
        return n - (a - b - c)
    raise ValueError(f"d_formula must be one of {D_FORMULAS}, got {d_formula!r}")


def chi_square(n: Column, a: Column, b: Column, c: Column, d: Column) -> Column:
    """n (ad - bc)^2 / ((a+b)(a+c)(b+d)(c+d)) as a double; null when the divisor is 0.

    ad - bc is computed exactly in DECIMAL(38,0), which holds products of counts
    far beyond 64 bits, then squared in double. The divisor is a product of
    doubles. The evaluation order is fixed so results are reproducible.
    """
    dec = "decimal(38,0)"
    x = (a.cast(dec) * d.cast(dec) - b.cast(dec) * c.cast(dec)).cast("double")
    num = n.cast("double") * x * x
    den = (a + b).cast("double") * (a + c).cast("double") * (b + d).cast("double") * (c + d).cast("double")
    return F.when(den != 0, num / den)


def round_half_up(x: Column, decimals: int = 6) -> Column:
    scale = float(10**decimals)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def format_score(x: Column, decimals: int = 6) -> Column:
    """A score rounded half up and written with exactly ``decimals`` digits ("2.400000")."""
    return F.format_string(f"%.{decimals}f", round_half_up(x, decimals))

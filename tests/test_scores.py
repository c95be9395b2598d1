"""The chi-square formula against exact fractions, including counts beyond 64-bit products."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from termsift.functions.stats import chi_square, fourth_cell

CASES = [
    (100, 50, 40, 1),
    (100, 50, 25, 20),
    (20000, 10000, 10000, 10000),
    (80000000, 4000000, 1000000, 900000),
    (5_000_000_000, 2_000_000_000, 1_500_000_000, 700_000_000),
]


def exact(n, nc, nt, a, written):
    b, c = nt - a, nc - a
    d = n - (a - b - c) if written else n - a - b - c
    den = (a + b) * (a + c) * (b + d) * (c + d)
    return None if den == 0 else float(Fraction(n * (a * d - b * c) ** 2, den))


@pytest.mark.parametrize("formula", ["textbook", "as_written"])
def test_scores_match_fractions(spark, formula):
    df = spark.createDataFrame(CASES, "n bigint, nc bigint, nt bigint, a bigint")
    n, a = F.col("n"), F.col("a")
    b, c = F.col("nt") - a, F.col("nc") - a
    d = fourth_cell(n, a, b, c, formula)
    got = [r["chi2"] for r in df.select(chi_square(n, a, b, c, d).alias("chi2")).collect()]
    for (nn, nc, nt, aa), value in zip(CASES, got):
        assert value == pytest.approx(exact(nn, nc, nt, aa, formula == "as_written"), rel=1e-12)


def test_known_values(spark):
    df = spark.createDataFrame(CASES[:4], "n bigint, nc bigint, nt bigint, a bigint")
    n, a = F.col("n"), F.col("a")
    b, c = F.col("nt") - a, F.col("nc") - a
    got = [r[0] for r in df.select(chi_square(n, a, b, c, fourth_cell(n, a, b, c))).collect()]
    assert got == pytest.approx([60.166666666666664, 12.0, 20000.0, 15403064.623584278], rel=1e-12)
    written = [r[0] for r in df.select(chi_square(n, a, b, c, fourth_cell(n, a, b, c, "as_written"))).collect()]
    assert written == pytest.approx([2.786275686215689, 21.25287356321839, 20000.0, 15462749.823787544], rel=1e-12)


def test_zero_divisor_gives_null(spark):
    df = spark.createDataFrame([(10, 10, 3, 3)], "n bigint, nc bigint, nt bigint, a bigint")
    n, a = F.col("n"), F.col("a")
    b, c = F.col("nt") - a, F.col("nc") - a
    assert df.select(chi_square(n, a, b, c, fourth_cell(n, a, b, c))).first()[0] is None

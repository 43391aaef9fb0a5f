"""Rounded ratios and percentages used by the marts.

``ratio(a, b)`` is ``a / b`` and ``pct(a, b)`` is ``a / b * 100``, each
rounded to two places, halves up on the shortest decimal form of the double
(so 1.025 gives 1.03), and NULL when ``b`` is zero.  Spark's ``round`` on a
double already rounds that way; ``try_divide`` gives NULL for a zero divisor
even with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c) -> Column:
    return F.round(_col(c).cast("double"), 2)


def ratio(a, b) -> Column:
    return F.round(F.try_divide(_col(a).cast("double"), _col(b)), 2)


def pct(a, b) -> Column:
    return F.round(F.try_divide(_col(a).cast("double"), _col(b)) * 100, 2)


# DuckDB forms for DuckDB SQL: DuckDB's own round() works on the binary
# value, so the double is first written in its shortest form and rounded as
# a decimal, which matches Spark.
def round2_sql(x: str) -> str:
    return f"CAST(round(CAST(CAST(({x}) AS DOUBLE) AS VARCHAR)::DECIMAL(38,18), 2) AS DOUBLE)"


def ratio_sql(a: str, b: str) -> str:
    return round2_sql(f"CAST({a} AS DOUBLE) / NULLIF({b}, 0)")


def pct_sql(a: str, b: str) -> str:
    return round2_sql(f"CAST({a} AS DOUBLE) / NULLIF({b}, 0) * 100")


# Prices are summed as decimals and cast back to double, so a total (and any
# ratio or rounding of it) does not depend on the order in which partitions are
# combined.  What a decimal cannot hold (huge, tiny and non-finite values) is
# summed as double and added.
MONEY = "decimal(38,10)"


def money_sum(c) -> Column:
    """Sum of the numeric values; one that is not a number (text in a raw landing) counts as NULL."""
    exact, value = _col(c).try_cast(MONEY), _col(c).try_cast("double")
    rest = F.sum(value - F.coalesce(exact.cast("double"), F.lit(0.0)))
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + rest


def money_avg(c) -> Column:
    """Mean of the numeric values: their sum over their count; NULL when there are none."""
    return F.try_divide(money_sum(c), F.count(_col(c).try_cast("double")))


# DuckDB's decimal-to-double cast is not always correctly rounded, so the
# DuckDB SQL converts the exact sum through its decimal text.
def money_sum_sql(x: str) -> str:
    return f"CAST(CAST(sum(CAST({x} AS DECIMAL(38,10))) AS VARCHAR) AS DOUBLE)"


def money_avg_sql(x: str) -> str:
    return f"({money_sum_sql(x)} / NULLIF(count({x}), 0))"

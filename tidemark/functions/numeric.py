"""Aggregate expressions with exact decimal sums and NaN-aware minimums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Temperatures carry one decimal; six keep any reasonable sensor value exact.
EXACT_DECIMAL = "decimal(38,6)"
NAN = float("nan")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


# Names of the parts of an exact average, in the order of ``average_part_aggs``.
AVERAGE_PARTS = ["_n", "_s", "_ds", "_w", "_nan", "_pi", "_ni"]


def average_part_aggs(x: Column) -> list[Column]:
    """Aggregates whose sums give an exact average of ``x``.

    Count, decimal sum of finite values, double sum of finite values, count
    of finite values that the decimal type does not hold exactly, and counts of NaN, +inf
    and -inf.  Every part is a sum, so partial results merge in any order.
    """
    dec = x.try_cast(EXACT_DECIMAL)
    finite = is_finite(x)
    return [
        F.count(x),
        F.sum(F.when(finite, dec)),
        F.sum(F.when(finite, x)),
        F.count(F.when(finite & ~F.coalesce(dec.cast("double") == x, F.lit(False)), 1)),
        F.count(F.when(F.isnan(x), 1)),
        F.count(F.when(x == F.lit(float("inf")), 1)),
        F.count(F.when(x == F.lit(float("-inf")), 1)),
    ]


def average_value(n, s, ds, w, nan, pi, ni) -> tuple[Column, Column]:
    """(exact quotient or null, double average) from the parts.

    The double is derived from the exact quotient alone, so equal averages
    always give bit-identical doubles, whatever the order of summation.
    NaN if any value is NaN (or both infinities occur), otherwise an
    infinity if one occurs.
    """
    q = s.try_cast("decimal(25,6)") / n.cast("decimal(19,0)")
    special = (nan > 0) | (pi > 0) | (ni > 0) | (w > 0) | q.isNull()
    dbl = (
        F.when(n == 0, F.lit(None).cast("double"))
        .when((nan > 0) | ((pi > 0) & (ni > 0)), F.lit(NAN))
        .when(pi > 0, F.lit(float("inf")))
        .when(ni > 0, F.lit(float("-inf")))
        .when(w > 0, ds / n.cast("double"))
        .when(q.isNull(), F.coalesce(ds, F.lit(0.0)) / n.cast("double"))
        .otherwise(q.cast("double"))
    )
    return F.when(special, F.lit(None).cast("decimal(38,19)")).otherwise(q), dbl


def exact_average(c: Column | str) -> Column:
    """Average of the non-null values: exact decimal sum, NaN if any value is NaN."""
    return average_value(*average_part_aggs(_col(c)))[1]


def nan_aware_min(c: Column | str) -> Column:
    """Minimum of the non-null values that is NaN as soon as one value is NaN.

    Spark orders NaN above every number, so a plain ``min`` would skip it.
    """
    x = _col(c)
    return F.when(F.max(F.isnan(x)), F.lit(NAN)).otherwise(F.min(x))

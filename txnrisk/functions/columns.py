"""Scalar column expressions used by the per-account features.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def smoothed_ratio(num: Column, den: Column) -> Column:
    """``num / (den + 1)``: every ratio feature adds one to its denominator.

    With negative amounts the denominator can still be 0; the ratio is then 0
    rather than an error or infinity.
    """
    return ratio(num, den + F.lit(1))


def differs_or_null(col: Column, value) -> Column:
    """True unless ``col`` equals ``value`` exactly; a null counts as different."""
    return ~col.eqNullSafe(F.lit(value))


def unbiased_skew(values: Column) -> Column:
    """Aggregate: bias-adjusted sample skewness (Fisher-Pearson G1).

    Spark's ``skewness`` is the population form g1 = m3 / m2^1.5; the sample
    form scales it by sqrt(n(n-1)) / (n-2). Fewer than three values or equal
    ones give 0; that is judged by their extremes, since moments merged from
    several partitions carry rounding noise.
    """
    n = F.count(values).cast("double")
    g1 = F.skewness(values)
    adjusted = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when((n >= 3) & (F.max(values) > F.min(values)), adjusted).otherwise(F.lit(0.0))


def fill_zero(col: Column, sql_type: str) -> Column:
    """Null becomes 0 of the column's type."""
    return F.coalesce(col.cast(sql_type), F.lit(0).cast(sql_type))

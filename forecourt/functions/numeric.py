"""Numeric expressions that handle null, NaN and infinite values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnLike, column, holds, total

FLOATING_TYPES = ("double", "float")


def is_finite(value: ColumnLike) -> Column:
    """Check for a finite value, preserving nulls. NaN fails as Spark orders it above infinity."""
    return F.abs(column(value).cast("double")) < math.inf


def finite(value: ColumnLike) -> Column:
    """Cast the value to double, replacing NaN and infinities with null."""
    as_double = column(value).cast("double")
    return F.when(F.abs(as_double) < math.inf, as_double)


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to double, replacing NaN and infinities with null."""
    return df.withColumns({name: finite(name) for name in columns})


def is_missing(df: DataFrame, col_name: str) -> Column:
    """Check whether a value is null or, in a floating-point column, NaN or infinite."""
    if df.schema[col_name].dataType.typeName() in FLOATING_TYPES:
        return ~holds(is_finite(col_name))
    return F.isnull(col_name)


def missing_cells(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the missing values in each row across the given columns."""
    return total(is_missing(df, name).cast("int") for name in columns)


def safe_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def has_multiple_values(value: ColumnLike) -> Column:
    """Return an aggregate that checks whether a group has at least two distinct values.

    Variance is unreliable here: merging partial aggregates can leave it slightly above 0 for
    constant values.
    """
    return F.min(value) < F.max(value)


def deviation(value: ColumnLike, *, sample: bool = False) -> Column:
    """Return a standard deviation aggregate: exactly 0 for constant values, null for no values."""
    stddev = F.stddev_samp(value) if sample else F.stddev_pop(value)
    return F.when(~has_multiple_values(value), 0.0).otherwise(stddev)

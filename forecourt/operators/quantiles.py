"""Exact quantiles, linearly interpolated at position p * (n - 1) of the sorted finite values.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. Both
operators in this module avoid that.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.frames import collect_records
from forecourt.functions.columns import ColumnLike
from forecourt.functions.numeric import finite
from forecourt.operators.ordering import add_running_totals

QUARTILES = (0.25, 0.5, 0.75)

# The initial histogram covers all doubles in under 450,000 bins (grid cells). It is fine enough
# to separate integers up to the thousands, so most columns need no second pass.
_COARSE_CELLS_PER_UNIT = 1 << 15
_CELLS_PER_OCTAVE = 32
_FINE_CELLS = 1 << 12


class _ValueRange(NamedTuple):
    """A range from ``low`` to ``high`` holding ``count`` of a column's values; unbounded by default.

    ``before`` is the number of values below the range, and ``size`` is the column's total.
    """

    column: str
    low: float = -math.inf
    high: float = math.inf
    before: int = 0
    count: int = 0
    size: int = 0

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank in this range, or ``None`` if the bounds don't determine it."""
        if rank == self.before or self.low == self.high:
            return self.low
        return self.high if rank == self.before + self.count - 1 else None

    def _grid(self, value: Column) -> Column:
        """Apply a monotonically increasing transform whose floor is the value's bin index."""
        if math.isinf(self.low):
            return (
                F.signum(value)
                * F.log1p(F.log1p(F.abs(value)))
                * _COARSE_CELLS_PER_UNIT
            )
        min_abs, max_abs = sorted([abs(self.low), abs(self.high)])
        if max_abs > 2 * min_abs:
            log_magnitude = F.log2(F.abs(value) + math.ulp(0))
            return log_magnitude * (
                -_CELLS_PER_OCTAVE if self.low < 0 else _CELLS_PER_OCTAVE
            )
        return (value - self.low) / (self.high - self.low) * _FINE_CELLS

    def gridded(self) -> Column:
        """Return a struct of a row's value and bin index, both null outside the range."""
        value = finite(self.column)
        if math.isfinite(self.low):
            value = F.when(value.between(self.low, self.high), value)
        return F.struct(value.alias("value"), F.floor(self._grid(value)).alias("cell"))


def _filter_quantile_neighbors(
    counts: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Keep the sorted runs of ``n`` values containing a rank adjacent to a quantile's ``position``."""
    indexed_probabilities = F.posexplode(F.lit(np.array(probabilities, float))).alias(
        "p_no", "p"
    )
    return (
        counts.select("*", indexed_probabilities)
        .withColumn("position", F.expr("p * (n_total - 1)"))
        .filter("position > n_upto - n - 1 AND position < n_upto")
    )


def _refine_ranges(
    df: DataFrame, ranges: Sequence[_ValueRange], probabilities: Sequence[float]
) -> set[_ValueRange]:
    """Build a histogram of each range in one pass and return the bins needed for the quantiles."""
    rank_offset = F.lit(np.array([value_range.before for value_range in ranges]))[
        F.col("pos")
    ]
    total_count = F.lit(np.array([value_range.size for value_range in ranges]))[
        F.col("pos")
    ]
    running_window = Window.partitionBy("pos").orderBy("cell")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        df.select(
            F.posexplode(F.array(*(value_range.gridded() for value_range in ranges)))
        )
        .filter("col.value IS NOT NULL")
        .groupBy("pos", "col.cell")
        .agg(
            *map(
                F.expr,
                ("min(col.value) AS low", "max(col.value) AS high", "count(*) AS n"),
            )
        )
        .withColumns(
            {
                "n_upto": rank_offset + F.sum("n").over(running_window),
                "n_total": F.greatest(total_count, F.sum("n").over(full_window)),
            }
        )
    )
    target_bins = _filter_quantile_neighbors(histogram, probabilities).selectExpr(
        "pos", "low", "high", "n_upto - n AS before", "n AS count", "n_total AS size"
    )
    records = collect_records(target_bins, limit=2 * len(ranges) * len(probabilities))
    return {
        _ValueRange(ranges[record.pop("pos")].column, **record) for record in records
    }


def compute_column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles per column, using ``None`` for columns with no finite values.

    Each pass builds a histogram to find the bin containing each target rank. Bins that don't
    yet determine the value are subdivided in the next pass. This typically takes two passes
    and at most six. Only counts are shuffled, and ties cause no skew.
    """
    total_counts: dict[str, int] = {}
    values_by_rank: dict[tuple[str, int], float | None] = {}

    def get_adjacent_ranks(name: str, p: float) -> tuple[int, int]:
        position = p * (total_counts[name] - 1)
        return math.floor(position), math.ceil(position)

    unresolved = {_ValueRange(name) for name in columns}
    while unresolved:
        ranges = _refine_ranges(df, sorted(unresolved), probabilities)
        unresolved = set()
        for value_range in ranges:
            total_counts[value_range.column] = value_range.size
            target_ranks = {
                rank
                for p in probabilities
                for rank in get_adjacent_ranks(value_range.column, p)
            }
            for rank in target_ranks:
                if value_range.before <= rank < value_range.before + value_range.count:
                    values_by_rank[value_range.column, rank] = value_range.value_at(
                        rank
                    )
                    if values_by_rank[value_range.column, rank] is None:
                        unresolved.add(value_range)

    def interpolate_quantile(name: str, p: float) -> float | None:
        if name not in total_counts:
            return None
        lower, upper = (
            values_by_rank[name, rank] for rank in get_adjacent_ranks(name, p)
        )
        return lower + (p * (total_counts[name] - 1) % 1) * (upper - lower)

    return {
        name: [interpolate_quantile(name, p) for p in probabilities] for name in columns
    }


def compute_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnLike,
    probabilities: Sequence[float],
) -> DataFrame:
    """Return the keys and ``quantiles``, one per probability, of each group with finite values."""
    counts = df.select(*keys, finite(value).alias("value")).dropna(subset="value")
    counts = counts.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    lower = F.min("value")
    upper = F.max("value")
    fraction = F.first("position") % 1
    return (
        _filter_quantile_neighbors(
            add_running_totals(counts, keys, ["value"], ["n"]), probabilities
        )
        .groupBy(*keys, "p_no")
        .agg((lower + fraction * (upper - lower)).alias("quantile"))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("p_no", "quantile"))).alias("ordered")
        )
        .select(*keys, F.col("ordered.quantile").alias("quantiles"))
    )

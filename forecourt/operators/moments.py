"""Per-fold column means and co-moments, computed in a single pass.

These are sufficient statistics for least squares. Correlations, model fitting, cross-validation
and recursive feature elimination therefore reduce to small matrix operations after one scan,
rather than requiring a scan per fit.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import all_of
from forecourt.functions.numeric import FLOATING_TYPES, is_finite

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NO_FOLD = -1
# Merge partial results into this many buckets to bound the rows collected to the driver.
_MERGE_BUCKETS = 32
_PARTIAL_SCHEMA = (
    "lane long, fold long, count long, "
    "mean array<double>, scatter array<double>, low array<double>, high array<double>"
)


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, means, minima, maxima and the scatter matrix (sums of centered products)."""

    columns: tuple[str, ...]
    count: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> "Moments":
        k = len(columns)
        infinity = np.full(k, np.inf)
        return cls(
            tuple(columns), 0, np.zeros(k), np.zeros((k, k)), infinity, -infinity
        )

    @classmethod
    def of(cls, columns: Sequence[str], values: np.ndarray) -> "Moments":
        """Compute moments from a non-empty array of shape (columns, observations)."""
        # Shift by the first observation so a constant column has a scatter of exactly 0.
        shifted = values - values[:, :1]
        offset = shifted.mean(axis=1)
        centered = shifted - offset[:, None]
        min_max = values.min(axis=1), values.max(axis=1)
        mean = values[:, 0] + offset
        return cls(
            tuple(columns), values.shape[1], mean, centered @ centered.T, *min_max
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        return Moments(
            self.columns,
            count,
            self.mean + delta * (other.count / count),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def positions(self, names: Sequence[str]) -> np.ndarray:
        index = {name: i for i, name in enumerate(self.columns)}
        return np.array([index[name] for name in names], dtype=int)

    def covariance(self, a: str, b: str) -> float | None:
        """Return the population covariance, or ``None`` if there are no rows."""
        i = self.columns.index(a)
        j = self.columns.index(b)
        return float(self.scatter[i, j] / self.count) if self.count else None

    def correlation(self, a: str, b: str) -> float | None:
        """Return the Pearson correlation, or ``None`` if either column is constant."""
        i = self.columns.index(a)
        j = self.columns.index(b)
        scale = np.sqrt(self.scatter[i, i]) * np.sqrt(self.scatter[j, j])
        return float(np.clip(self.scatter[i, j] / scale, -1, 1)) if scale else None

    def describe(self, name: str) -> dict[str, float | None]:
        """Return a column's count, mean, sample standard deviation, min and max."""
        if not self.count:
            return {"rows": 0}
        i = self.columns.index(name)
        std = (
            float(np.sqrt(self.scatter[i, i] / (self.count - 1)))
            if self.count > 1
            else None
        )
        min_value = float(self.low[i])
        max_value = float(self.high[i])
        mean = float(self.mean[i])
        return {
            "rows": self.count,
            "mean": mean,
            "std": std,
            "min": min_value,
            "max": max_value,
        }


@dataclass(frozen=True)
class FoldMoments:
    """Moments for each non-empty fold and for the test set, which belongs to no fold."""

    folds: dict[int, Moments]
    test: Moments

    def train(self, without: int | None = None) -> Moments:
        """Merge the moments of all folds, optionally excluding fold ``without``."""
        train_moments = (
            moments for fold, moments in self.folds.items() if fold != without
        )
        return sum(train_moments, Moments.empty(self.test.columns))


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows where all ``columns`` are non-null and finite."""
    float_cols = [
        name for name, dtype in df.dtypes if name in columns and dtype in FLOATING_TYPES
    ]
    nullable_cols = [name for name in columns if df.schema[name].nullable]
    return df.dropna(subset=nullable_cols).filter(all_of(map(is_finite, float_cols)))


def _merge_by_fold(partials: Iterator[tuple[int, Moments]]) -> dict[int, Moments]:
    merged: dict[int, Moments] = {}
    for fold, moments in partials:
        merged[fold] = merged[fold] + moments if fold in merged else moments
    return merged


def _moments_from_rows(
    columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, Moments]]:
    for batch in batches:
        folds, *arrays = (
            array.to_numpy(zero_copy_only=False) for array in batch.columns
        )
        values = np.array(arrays, dtype=float)
        for fold in np.unique(folds):
            yield int(fold), Moments.of(columns, values.compress(folds == fold, axis=1))


def _deserialize_partials(
    columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, Moments]]:
    for batch in batches:
        for row in batch.to_pylist():
            mean, minima, maxima = (
                np.array(row[name]) for name in ("mean", "low", "high")
            )
            scatter = np.reshape(row["scatter"], (len(columns), len(columns)))
            yield row["fold"], Moments(
                tuple(columns), row["count"], mean, scatter, minima, maxima
            )


def _serialize_partials(
    partials: Iterator[tuple[int, Moments]],
) -> Iterator[pa.RecordBatch]:
    bucket = TaskContext.get().partitionId() % _MERGE_BUCKETS
    for fold, m in _merge_by_fold(partials).items():
        arrays = {
            "mean": m.mean,
            "scatter": m.scatter.ravel(),
            "low": m.low,
            "high": m.high,
        }
        yield pa.RecordBatch.from_pylist(
            [{"lane": bucket, "fold": fold, "count": m.count, **arrays}]
        )


def compute_fold_moments(
    df: DataFrame, columns: Sequence[str], fold: Column
) -> FoldMoments:
    """Compute moments of complete rows per ``fold`` (a small integer, or null for test rows)."""
    columns = tuple(columns)
    partials = (
        filter_complete_rows(df, columns)
        .select(F.coalesce(fold, F.lit(_NO_FOLD)).alias("_fold"), *columns)
        .mapInArrow(
            lambda batches: _serialize_partials(_moments_from_rows(columns, batches)),
            _PARTIAL_SCHEMA,
        )
        .repartition("lane")
        .mapInArrow(
            lambda batches: _serialize_partials(
                _deserialize_partials(columns, batches)
            ),
            _PARTIAL_SCHEMA,
        )
        .toArrow()
        .sort_by([("fold", "ascending"), ("lane", "ascending")])
    )
    moments_by_fold = _merge_by_fold(
        _deserialize_partials(columns, partials.to_batches())
    )
    test_moments = moments_by_fold.pop(_NO_FOLD, Moments.empty(columns))
    return FoldMoments(moments_by_fold, test_moments)


def compute_table_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments over all complete rows."""
    return compute_fold_moments(df, columns, F.lit(0)).train()

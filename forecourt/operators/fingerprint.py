"""Order-independent table fingerprints and change detection."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.frames import collect_records
from forecourt.functions.columns import first_match
from forecourt.functions.numeric import deviation, finite

TRIGGER_COOLDOWN = timedelta(hours=6)


def _hash_sums(columns: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that sum two independent 64-bit row hashes.

    Unlike XOR, a sum doesn't cancel out duplicate rows. Null flags are hashed too, because
    Spark's hash skips nulls and would miss a value that moves to an adjacent column.
    """
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), name)]
    return [
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in (1, 2)
    ]


def content_hash(columns: Sequence[str]) -> Column:
    """Return an order-independent aggregate hash of all rows, including duplicates."""
    return F.sha2(F.concat_ws(":", F.count("*"), *_hash_sums(columns)), 256)


def statistics_hash(columns: Sequence[str]) -> Column:
    """Return an aggregate hash of the mean, stddev, min and max of numeric columns.

    Mean and stddev are cast to single precision because their low-order bits depend on row order.
    """
    stats = []
    for value in map(finite, columns):
        moments = [F.avg(value), deviation(value, sample=True)]
        stats += [
            *(moment.cast("float") for moment in moments),
            F.min(value),
            F.max(value),
        ]
    # Adding 0.0 normalizes -0.0 to 0.0.
    return F.sha2(
        F.to_json(F.array(*(stat.cast("double") + 0.0 for stat in stats))), 256
    )


class _Spread(NamedTuple):
    """Mergeable summary statistics for one column."""

    n: int = 0
    mean: float = 0.0
    squares: float = 0.0
    low: float = math.inf
    high: float = -math.inf

    def merge(self, other: "_Spread") -> "_Spread":
        if not other.n or not self.n:
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        sum_squares = (
            self.squares + other.squares + delta * delta * self.n * other.n / n
        )
        mean = self.mean + delta * other.n / n
        return _Spread(
            n, mean, sum_squares, min(self.low, other.low), max(self.high, other.high)
        )

    def summary(self) -> str:
        if not self.n:
            return ""
        std = math.sqrt(self.squares / max(self.n - 1, 1))
        return f"{self.mean:.9g} {std:.9g} {self.low} {self.high}"


class _Tally(NamedTuple):
    """Partial aggregate for a fingerprint: row count, hash sums and column statistics."""

    sums: list[int]
    spreads: list[_Spread]

    def merge(self, other: "_Tally") -> "_Tally":
        return _Tally(
            [a + b for a, b in zip(self.sums, other.sums, strict=True)],
            [a.merge(b) for a, b in zip(self.spreads, other.spreads, strict=True)],
        )


class Fingerprint(NamedTuple):
    """Row count, content hash and statistics hash of a table snapshot."""

    row_count: int
    content: str
    statistics: str

    def differences(self, previous: "Fingerprint") -> list[str]:
        """List the changed fields. If content matches, ignore rounding noise in the statistics."""
        if self.content == previous.content:
            return []
        comparisons = zip(self._fields, self, previous, strict=True)
        return [f"{field}_changed" for field, new, old in comparisons if new != old]


def _digest(parts: Sequence[object]) -> str:
    return hashlib.sha256(":".join(map(str, parts)).encode()).hexdigest()


def compute_fingerprints_as_of(
    df: DataFrame,
    columns: Sequence[str],
    numeric_columns: Sequence[str],
    arrival_col: str,
    cutoffs: Sequence[datetime],
) -> list[Fingerprint]:
    """Fingerprint the rows that had arrived by each of the ascending ``cutoffs``.

    Uses a single scan: each row is aggregated under the earliest cutoff that includes it,
    and the partial aggregates are then merged cumulatively.
    """
    if not cutoffs:
        return []
    stats_exprs = [
        F.struct(
            F.count(v), F.avg(v), F.var_pop(v) * F.count(v), F.min(v), F.max(v)
        ).cast("struct<n:bigint,mean:double,squares:double,low:double,high:double>")
        for v in map(finite, numeric_columns)
    ]
    arrived_at = F.col(arrival_col)
    cutoff_index = first_match(
        {i: arrived_at <= cutoff for i, cutoff in enumerate(cutoffs)}
    )
    partials_df = (
        df.filter(arrived_at <= cutoffs[-1])
        .groupBy(cutoff_index.alias("slot"))
        .agg(
            F.array(F.count("*"), *_hash_sums(columns)).alias("sums"),
            F.array(*stats_exprs).alias("spreads"),
        )
    )
    partials = [_Tally([0, 0, 0], [_Spread()] * len(numeric_columns))] * len(cutoffs)
    for row in collect_records(partials_df, len(cutoffs)):
        sums = [int(value) for value in row["sums"]]
        partials[row["slot"]] = _Tally(
            sums, [_Spread(**stats) for stats in row["spreads"]]
        )
    return [
        Fingerprint(
            agg.sums[0], _digest(agg.sums), _digest([s.summary() for s in agg.spreads])
        )
        for agg in accumulate(partials, _Tally.merge)
    ]


@dataclass(frozen=True)
class WatchState:
    """Change detection state: the baseline fingerprint and the last trigger time."""

    fingerprint: Fingerprint | None = None
    last_trigger_at: datetime | None = None


class ChangeCheckResult(NamedTuple):
    """The decision of a change check, its reasons and the resulting state."""

    decision: str
    reasons: list[str]
    state: WatchState

    @property
    def triggered(self) -> bool:
        return self.decision in ("first", "forced", "trigger")


def check_for_change(
    state: WatchState,
    current: Fingerprint,
    checked_at: datetime,
    cooldown: timedelta = TRIGGER_COOLDOWN,
    force: bool = False,
    defer: bool = False,
) -> ChangeCheckResult:
    """Decide whether the ``current`` fingerprint should trigger the feature job.

    The baseline is the fingerprint from the previous check. With ``defer`` it is the one from
    the last trigger, so a change detected during the cooldown triggers once the cooldown ends.
    """
    if not current.row_count:
        return ChangeCheckResult("empty", [], state)
    if state.fingerprint is None:
        return ChangeCheckResult(
            "first", ["first_check"], WatchState(current, checked_at)
        )
    changes = current.differences(state.fingerprint)
    if force:
        return ChangeCheckResult(
            "forced", ["forced", *changes], WatchState(current, checked_at)
        )
    if changes and checked_at - state.last_trigger_at >= cooldown:
        return ChangeCheckResult("trigger", changes, WatchState(current, checked_at))
    decision = "cooling" if changes else "unchanged"
    return ChangeCheckResult(
        decision,
        changes,
        state if defer else WatchState(current, state.last_trigger_at),
    )

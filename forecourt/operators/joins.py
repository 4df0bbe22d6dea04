"""Skew-aware joins of per-group results back to their source rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.frames import materialize, collect_single_record
from forecourt.functions.columns import total

BROADCAST_BYTES = 16 << 20
# No key outside the 1,000 most frequent can account for more than 0.1% of the rows.
HEAVY_KEYS = 1000


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is at most ``BROADCAST_BYTES``.

    Each value counts as eight bytes; string and nested values add their byte length as a string.
    """
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype == "string" or "<" in dtype
    ]
    variable_bytes = total(
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in variable_width_cols
    )
    total_bytes = F.sum(variable_bytes + 8 * (len(df.columns) + 1))
    return (
        collect_single_record(df.agg(total_bytes.alias("size")))["size"] or 0
    ) <= BROADCAST_BYTES


class Lookup:
    """A materialized lookup table with one row per key and a size-based join strategy.

    A small table is broadcast. For a large table, only the rows for the most frequent keys
    are broadcast, and the remaining, unskewed keys use a shuffle join.
    """

    def __init__(self, table: DataFrame, small: bool | None = None):
        self._table = table
        self._small = can_broadcast(table) if small is None else small

    def narrowed(self, condition: Column, columns: Mapping[str, str]) -> "Lookup":
        """Filter and select columns (new name -> old), reusing the size check as an upper bound."""
        aliased_cols = [F.col(old).alias(new) for new, old in columns.items()]
        return Lookup(self._table.filter(condition).select(*aliased_cols), self._small)

    def attach_to(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Left-join the lookup table to ``rows``."""
        keys = list(keys)
        if self._small:
            return rows.join(F.broadcast(self._table), keys, "left")
        key_counts_df = rows.groupBy(*keys).count().orderBy(F.desc("count"))
        hot_keys_df = F.broadcast(
            materialize(key_counts_df.limit(HEAVY_KEYS).select(*keys))
        )
        hot_lookup_df = F.broadcast(self._table.join(hot_keys_df, keys, "left_semi"))
        skewed_df = rows.join(hot_keys_df, keys, "left_semi").join(
            hot_lookup_df, keys, "left"
        )
        unskewed_df = rows.join(hot_keys_df, keys, "left_anti").join(
            self._table, keys, "left"
        )
        return skewed_df.unionByName(unskewed_df)


def join_summary(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Materialize ``summary_df``, which has one row per key, and left-join it to ``rows``."""
    return Lookup(materialize(summary_df)).attach_to(rows, keys)


def merge_by_key(
    stored: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``changes_df`` into ``stored``; ``merge_fn`` must leave unmatched stored rows as is.

    If the changed keys are small enough to broadcast, the stored rows are split without a
    shuffle, and only the matching rows are shuffled for the merge. Keys must not be null.
    """
    changes_df = materialize(changes_df)
    changed_keys_df = changes_df.select(*keys)
    if not can_broadcast(changed_keys_df):
        return merge_fn(stored, changes_df)
    matched_df, unmatched_df = (
        stored.join(F.broadcast(changed_keys_df), list(keys), how)
        for how in ("left_semi", "left_anti")
    )
    return merge_fn(matched_df, changes_df).unionByName(unmatched_df)

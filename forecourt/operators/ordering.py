"""Skew-resistant ranking, running totals and deduplication within groups.

``Window.partitionBy(key)`` sends all rows for a key to one task, which fails on heavily
skewed keys. These operators produce the same results while splitting such keys across tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.frames import materialize
from forecourt.functions.columns import alias_columns
from forecourt.operators.joins import join_summary

_BLOCK_COL = "_block"
_GROUP_COL = "_group"
_ROW_COL = "_row"
_SEGMENT_KEYS = [_BLOCK_COL, _GROUP_COL]
# Number of partial top-N lists merged by one task.
_FAN_IN = 64
# Use more salts than partitions to even out hash collisions.
_SALTS_PER_PARTITION = 4


def _partition_sorted_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Range-partition rows into sorted, evenly sized blocks; return them and the block count.

    A large group spans many blocks; its rows within one block form a segment. The result is
    checkpointed because range boundaries are sampled and must be the same for every consumer.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    position_cols = {
        # A struct makes the join null-safe and yields a single group when there are no keys.
        _GROUP_COL: F.struct(*keys),
        _BLOCK_COL: F.spark_partition_id(),
        _ROW_COL: F.monotonically_increasing_id(),
    }
    blocks_df = materialize(sorted_df.withColumns(position_cols))
    return blocks_df, max(blocks_df.rdd.getNumPartitions(), 1)


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group (globally if no keys) by a unique ascending ``order``.

    Row IDs are consecutive within a block, so a row number is the ID plus a per-segment offset.
    """
    blocks_df, block_count = _partition_sorted_blocks(df, keys, order)
    if block_count == 1:
        row_number = F.row_number().over(
            Window.partitionBy(*_SEGMENT_KEYS).orderBy(_ROW_COL)
        )
        return blocks_df.select(
            *df.columns, row_number.cast("bigint").alias(output_col)
        )

    preceding_count = F.sum("_rows").over(
        Window.partitionBy(_GROUP_COL).orderBy(_BLOCK_COL)
    ) - F.col("_rows")
    offsets_df = (
        blocks_df.groupBy(*_SEGMENT_KEYS)
        .agg(F.count("*").alias("_rows"), F.min(_ROW_COL).alias("_first"))
        .select(*_SEGMENT_KEYS, (preceding_count + 1 - F.col("_first")).alias("_shift"))
    )
    row_number = (F.col(_ROW_COL) + F.col("_shift")).alias(output_col)
    return join_summary(blocks_df, offsets_df, _SEGMENT_KEYS).select(
        *df.columns, row_number
    )


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_upto`` (inclusive running total) and ``<weight>_total`` (group total).

    ``order`` must be unique within a group, and weights must be non-null. Each segment is
    summed independently, then offset by the totals of its group's preceding segments.
    """
    blocks_df, block_count = _partition_sorted_blocks(df, keys, order)
    segment_window = Window.partitionBy(_BLOCK_COL, *keys).orderBy(_ROW_COL)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name in weight_cols:
        sums |= {
            f"{name}_upto": F.sum(name).over(running_window),
            f"{name}_total": F.sum(name).over(full_window),
        }
    # Repartition by ID, because hash partitioning would distribute the blocks unevenly.
    summed_df = blocks_df.repartitionById(block_count, _BLOCK_COL).withColumns(sums)
    if block_count == 1:
        return summed_df.select(*df.columns, *sums)

    group_window = Window.partitionBy(_GROUP_COL)
    running_group_window = group_window.orderBy(_BLOCK_COL)
    # Only the first and last groups in a block can span other blocks, which limits this
    # broadcast to two rows per block.
    offsets_df = (
        blocks_df.groupBy(*_SEGMENT_KEYS)
        .agg(*(F.sum(name).alias(name) for name in weight_cols))
        .select(
            *_SEGMENT_KEYS,
            F.count("*").over(group_window).alias("_pieces"),
            *(
                (F.sum(w).over(running_group_window) - F.col(w)).alias(f"_{w}_before")
                for w in weight_cols
            ),
            *(F.sum(w).over(group_window).alias(f"_{w}_all") for w in weight_cols),
        )
        .filter("_pieces > 1")
    )
    adjusted_sums = {}
    for name in weight_cols:
        adjusted_sums[f"{name}_upto"] = F.col(f"{name}_upto") + F.zeroifnull(
            f"_{name}_before"
        )
        adjusted_sums[f"{name}_total"] = F.coalesce(f"_{name}_all", f"{name}_total")
    return summed_df.join(F.broadcast(offsets_df), _SEGMENT_KEYS, "left").select(
        *df.columns, *alias_columns(adjusted_sums)
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_col: str,
    *,
    descending: bool = False,
) -> DataFrame:
    """Return the first ``limit`` rows per group by a unique ``order``, ranked from 1.

    Groups are salted and their partial top-N lists are merged in stages, so no task ranks
    more than ``_FAN_IN`` lists for one group. For small limits, Spark's window group limit
    optimization ranks within each input partition before the shuffle, replacing the first stage.
    """
    conf = df.sparkSession.conf
    partition_count = int(conf.get("spark.sql.shuffle.partitions"))
    uses_group_limit = limit <= int(
        conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    salt_count = (
        math.ceil(partition_count / _FAN_IN)
        if uses_group_limit
        else partition_count * _SALTS_PER_PARTITION
    )
    sort_exprs = [F.desc(name) if descending else F.asc(name) for name in order]

    def filter_top_n(input_df: DataFrame, *partition_cols) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_exprs)
        )
        return input_df.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    while salt_count > 1:
        df = filter_top_n(df, *keys, F.pmod(F.xxhash64(*order), F.lit(salt_count)))
        salt_count = math.ceil(salt_count / _FAN_IN)
    return filter_top_n(df, *keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` (nulls sort lowest).

    Uses an aggregation, so each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_newest")
    return (
        df.groupBy(*keys)
        .agg(latest_record)
        .select(*keys, "_newest.*")
        .select(*df.columns)
    )

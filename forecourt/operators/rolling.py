"""Rolling statistics over the last N rows, at a constant cost per row."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.clock import floor_div
from forecourt.operators.ordering import add_row_numbers

# Target number of rows sorted per task, including rows replicated from the previous chunk.
ROWS_PER_TASK = 250_000


def add_rolling_mean_and_std(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, size: int
) -> DataFrame:
    """Add ``window_size``, rolling ``mean`` and population ``std`` over the last ``size`` rows.

    A sliding window frame would put all rows for a key in one task and sum ``size`` values per
    row. Instead, each key's rows are split into chunks of ``size``. A row's window is a prefix
    of its own chunk plus a suffix of the previous one, both computed with expanding frames.
    They are merged without subtraction, so a huge value causes no precision loss after it
    leaves the window.

    The partition count scales with the row count to bound memory per task. Spark would size
    partitions by compressed shuffle bytes, which underestimates the memory the two sorts need.
    """
    numbered_df = add_row_numbers(df, keys, order, "_position")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(2 * numbered_df.count() / ROWS_PER_TASK), parallelism
    )
    position = F.col("_position") - 1
    is_replica = F.col("_lent")
    # Replicate each row into the next chunk, whose windows overlap this one.
    chunked_df = (
        numbered_df.withColumn("_lent", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("_chunk", floor_div(position, size) + is_replica.cast("int"))
        .withColumn("_slot", position % size)
        .repartition(num_partitions, *keys, "_chunk")
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def compute_partial_stats(condition: Column, *order_by: Column | str) -> Column:
        masked_value = F.when(condition, F.col(value))
        window = chunk_window.orderBy(*order_by)
        n = F.count(masked_value).over(window)
        mean, variance = (
            F.zeroifnull(agg(masked_value).over(window)) for agg in (F.avg, F.var_pop)
        )
        return F.struct(
            n.alias("n"), mean.alias("mean"), (variance * n).alias("squares")
        )

    chunked_df = chunked_df.withColumns(
        {
            "_head": compute_partial_stats(~is_replica, "_slot"),
            "_tail": compute_partial_stats(is_replica, F.desc("_slot"), "_lent"),
        }
    )
    head, tail = F.col("_head"), F.col("_tail")
    n = head["n"] + tail["n"]
    delta = tail["mean"] - head["mean"]
    ss_between = F.when(
        tail["n"] > 0, delta * delta * head["n"] * tail["n"] / n
    ).otherwise(0.0)
    return chunked_df.filter(~is_replica).select(
        *df.columns,
        n.cast("int").alias("window_size"),
        ((head["mean"] * head["n"] + tail["mean"] * tail["n"]) / n).alias("mean"),
        F.sqrt((head["squares"] + tail["squares"] + ss_between) / n).alias("std"),
    )

"""Pack examples into training sequences under multiple capacity limits.

This is vector bin packing with the dot-product heuristic. An example's demand vector holds its
tokens, one segment and its loss tokens, each normalized by the corresponding limit. The open
sequence repeatedly takes the example whose demand best aligns with its remaining capacity, until
none fits. Dimensions are weighted by the total demand of pending examples, so the scarcest
resource dominates.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.frames import materialize
from forecourt.operators.joins import join_summary

# Demand vectors are divided by their norm raised to this power. Direction then dominates and size
# only breaks near ties, which avoids leaving only small examples for the last sequences.
_LENGTH_POWER = 0.9
_SCARCITY_POWER = 4


class PackingLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 4096
    loss_tokens: int = 4096


def place(demands: np.ndarray, limits: PackingLimits) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's sequence index and token offset, or -1 if it can never fit.

    ``demands`` has one row per limit and one column per example. Ties go to the first example.
    """
    capacity = np.array(limits, float)
    demands = np.ascontiguousarray(demands, float)
    relative_demands = demands / capacity[:, None]
    directions = (
        relative_demands / np.linalg.norm(relative_demands, axis=0) ** _LENGTH_POWER
    )
    pending = ((demands >= 0) & (demands <= capacity[:, None])).all(axis=0)
    sequence_ids, offsets = np.full((2, demands.shape[1]), -1)
    sequence_id = 0
    while pending.any():
        remaining, fits = capacity.copy(), pending
        total_demand = relative_demands @ pending
        weights = (total_demand / total_demand.max()) ** _SCARCITY_POWER / capacity
        while fits.any():
            best = np.where(fits, (weights * remaining) @ directions, -1).argmax()
            sequence_ids[best], offsets[best] = (
                sequence_id,
                limits.tokens - remaining[0],
            )
            pending[best] = False
            remaining -= demands[:, best]
            fits = pending & (demands <= remaining[:, None]).all(axis=0)
        sequence_id += 1
    return sequence_ids, offsets


def pack_examples(
    examples: DataFrame,
    tokens: Column,
    loss_tokens: Column,
    limits: PackingLimits = PackingLimits(),
    *,
    pool_size: int = 2000,
) -> DataFrame:
    """Add each example's ``sequence_id`` and token ``offset``, packing contiguously from 0.

    Examples are hash-partitioned on their columns into pools of about ``pool_size``. Pools are
    packed independently, and each leaves one partially filled sequence. Duplicate rows are all
    packed, and heavily duplicated rows are salted across pools. An example whose counts are null,
    negative or over a limit gets a null sequence id and offset. Sequence ids are not consecutive.
    """
    row = F.struct("*").dropFields("sequence_id", "offset")
    sized_examples = materialize(
        examples.select(
            row.alias("row"),
            F.xxhash64(row.cast("string")).alias("draw"),
            F.coalesce(tokens.cast("bigint"), F.lit(-1)).alias("tokens"),
            F.coalesce(loss_tokens.cast("bigint"), F.lit(-1)).alias("loss_tokens"),
            F.monotonically_increasing_id().alias("turn"),
        )
    )
    n_pools = max(math.ceil(sized_examples.count() / pool_size), 1)
    hot_keys = (
        sized_examples.groupBy("draw").count().filter(F.col("count") > pool_size // 10)
    )
    pool_hash = F.when(F.col("count").isNull(), F.col("draw")).otherwise(
        F.xxhash64("turn")
    )
    pooled = join_summary(sized_examples, hot_keys, ["draw"]).withColumn(
        "pool", F.pmod(pool_hash, F.lit(n_pools))
    )

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        order = np.argsort(pool["draw"].to_numpy())
        demands = [
            pool["tokens"].to_numpy(),
            np.ones(len(pool)),
            pool["loss_tokens"].to_numpy(),
        ]
        sequence_ids, offsets = np.array(place(np.array(demands)[:, order], limits))[
            :, order.argsort()
        ]
        columns = (sequence_ids * n_pools + key[0].as_py(), offsets)
        masked_columns = [pa.array(column, mask=sequence_ids < 0) for column in columns]
        return pa.table(
            [pool["row"], *masked_columns], ["row", "sequence_id", "offset"]
        )

    schema = (
        StructType([sized_examples.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = pooled.groupBy("pool").applyInArrow(pack_pool, schema)
    return packed.select("row.*", "sequence_id", "offset")


def concat_token_ids(parts: Column | str) -> Column:
    """Concatenate an array of binary-packed token ids into a single binary value."""
    return F.aggregate(parts, F.lit(b""), lambda acc, part: F.concat(acc, part))


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Aggregate packed segments into ``sequence_id``, ``ids`` and ``segment_lengths`` for masking.

    The packing limits bound each sequence, and therefore the size of each ``collect_list``.
    """
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("parts")
    ids = concat_token_ids("parts.ids")
    return (
        segments.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("parts.length").alias("segment_lengths"),
        )
    )

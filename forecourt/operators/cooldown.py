"""Rate-limit requests per key: grant one, then suppress the rest until the cooldown expires.

Each grant depends on the previous one, so this can't be a window function, and a key may have
far too many requests for one task. However, a period of one cooldown length contains at most
one grant, so only a small page of each period's earliest requests is replayed. If a key's
cooldown expires past the end of a full page, the key stalls and resumes in another pass, with
periods aligned to that expiry time. Low-volume keys need one pass and keys with uniformly high
volume need two; every additional pass grants at least one request.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.frames import materialize, union_all
from forecourt.functions.clock import floor_div, to_micros
from forecourt.functions.columns import alias_columns
from forecourt.operators.joins import Lookup
from forecourt.operators.ordering import get_top_n_per_group

PAGE_SIZE = 256


def _apply_cooldown(requests: Column, cooldown_micros: int) -> Column:
    """Reduce a key's sorted requests to its granted IDs, cooldown expiry and stalled flag."""

    def build_state(granted: Column, free_at: Column, stalled: bool = False) -> Column:
        return F.struct(
            *alias_columns(
                {"granted": granted, "free_at": free_at, "stalled": F.lit(stalled)}
            )
        )

    def update_state(acc: Column, request: Column) -> Column:
        granted, free_at = acc["granted"], acc["free_at"]
        granted_state = build_state(
            F.array_append(granted, request["id"]), request["at"] + cooldown_micros
        )
        return (
            F.when(acc["stalled"], acc)
            .when(free_at.isNull() | (request["at"] >= free_at), granted_state)
            .when(
                free_at < request["unseen_until"],
                build_state(granted, free_at, stalled=True),
            )
            .otherwise(acc)
        )

    initial_state = build_state(
        F.array().cast("array<bigint>"), F.lit(None).cast("bigint")
    )
    return F.aggregate(requests, initial_state, update_state)


def get_granted_requests(
    requests: DataFrame,
    key_col: str,
    time_col: str,
    id_col: str,
    cooldown: timedelta,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the integer ``id_col`` of each granted request, breaking timestamp ties by ID."""
    cooldown_micros = to_micros(cooldown)
    all_requests = requests.select(
        key_col, F.unix_micros(time_col).alias("at"), F.col(id_col).alias("id")
    )
    pending = all_requests.withColumn("free_at", F.lit(0))
    period = floor_div(F.col("at") - F.col("free_at"), cooldown_micros)
    unseen_until = F.when(F.col("place") == page_size, F.col("period_end")).alias(
        "unseen_until"
    )
    sorted_requests = F.sort_array(F.collect_list(F.struct("at", "id", unseen_until)))

    pass_results = []
    while True:
        pending = pending.withColumn(
            "period_end", F.col("free_at") + (period + 1) * cooldown_micros
        )
        pages = get_top_n_per_group(
            pending, [key_col, "period_end"], ["at", "id"], page_size, "place"
        )
        replayed = pages.groupBy(key_col).agg(
            _apply_cooldown(sorted_requests, cooldown_micros).alias("replay")
        )
        pass_results.append(materialize(replayed))
        stalled_keys = (
            pass_results[-1].filter("replay.stalled").select(key_col, "replay.free_at")
        )
        if stalled_keys.isEmpty():
            return union_all(pass_results).select(
                F.explode("replay.granted").alias(id_col)
            )
        pending = (
            Lookup(stalled_keys)
            .attach_to(all_requests, [key_col])
            .filter(F.col("at") >= F.col("free_at"))
        )

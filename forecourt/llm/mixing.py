"""Mix sources to target weights by systematic sampling.

Within a source, a running total of expected copies assigns each document an interval, and all
intervals are shifted by the same random offset. A document is emitted once per integer in its
interval, so its copy count is the expected value rounded up or down. Documents are ordered by
size, which keeps each source's sampled word count within one document of its target.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.frames import materialize, collect_single_record
from forecourt.llm.words import extract_words
from forecourt.operators.joins import join_summary
from forecourt.operators.ordering import add_row_numbers, add_running_totals

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Fixed-point scale for copy counts, so that prefix sums are exact.
_COPY_SCALE = 1 << 24


def weights_by_source(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name; unlisted sources get 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights to sources round-robin.

    Sources are ordered by code point, nulls last.
    """

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", F.col("source").isNull())
        ranked = add_row_numbers(flagged, [], ["is_null", "source"], "rank")
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("rank") - 1) % len(weights)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def _row_key() -> Column:
    """Build the key that joins documents to a plan. Using a struct makes the join null-safe."""
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias(
        "row_key"
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * max_copies
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = F.sum(size) * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        next_scale = collect_single_record(sources.agg(next_scale.alias("level")))[
            "level"
        ]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", F.least(weight * scale, cap).cast("double")
            )
        scale = next_scale


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to sample, without shuffling any text.

    The budget is ``share`` of the total word count, and each source is capped at ``max_copies``
    times its own word count. Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    the source's ``target``, ``copies``, ``taken`` (sampled words) and the ``row_key`` for
    ``apply_mix``.

    Null is treated as a separate source, and a null or empty text has size 0 and no copies. Ties
    in size are broken by a hash of id and text, so the plan is deterministic for a given seed even
    with null or duplicate ids. Duplicate rows are sampled individually.
    """
    size = F.size(extract_words("text")).cast("bigint").alias("size")
    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct("source").alias("key")
    doc_sizes = materialize(documents.select(_row_key(), join_key, size))
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        weight_fn(source_sizes.select("key", "key.source", "source_size"))
    )
    expected_copies = F.round(F.try_divide("target", "source_size") * _COPY_SCALE).cast(
        "bigint"
    )
    with_expected = join_summary(
        doc_sizes, _with_targets(sources, share, max_copies), ["key"]
    ).withColumns(
        {
            "expected": F.when(F.col("size") > 0, expected_copies).otherwise(0),
            "draw": F.xxhash64("row_key", F.lit(seed)),
        }
    )
    running_totals = add_running_totals(
        with_expected, ["source"], ["size", "draw"], ["expected"]
    )
    end = F.col("expected_upto") + F.pmod(
        F.xxhash64("source", F.lit(seed)), F.lit(_COPY_SCALE)
    )
    scale_bits = _COPY_SCALE.bit_length() - 1
    copies = F.shiftright(end, scale_bits) - F.shiftright(
        end - F.col("expected"), scale_bits
    )
    return running_totals.select(
        *("row_key.doc_id", "source", "size", "source_size", "target"),
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "row_key",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to ``plan``, preserving its id and all other columns.

    Rows with null or duplicate ids still get their own copy counts. Rows with the same id, source
    and text are first deduplicated to one deterministic representative. Each task selects its
    candidate before the shuffle, so duplicates do not cause skew.
    """
    copy_counts = (
        plan.groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    dedup_window = Window.partitionBy("row_key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        documents.select(_row_key(), F.struct("*").alias("row"))
        .withColumn("nth", F.row_number().over(dedup_window))
        .filter("nth = 1")
        .join(copy_counts, "row_key")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )

"""One-hot vocabularies and feature scaling, fitted once and then applied to any DataFrame."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.frames import materialize, collect_records
from forecourt.functions.columns import labels
from forecourt.functions.numeric import deviation, finite, is_finite
from forecourt.functions.text import safe_name, add_occurrence_suffix
from forecourt.operators.joins import Lookup
from forecourt.operators.ordering import add_row_numbers
from forecourt.operators.profiling import cells


def rank_categories(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each field's categories with row counts and 0-based ordinals in code point order."""
    counts_df = (
        cells(df, fields).groupBy("field", F.col("value").alias("category")).count()
    )
    return add_row_numbers(counts_df, ["field"], ["category"], "place").select(
        "field",
        "category",
        (F.col("place") - 1).cast("int").alias("ordinal"),
        F.col("count").alias("row_count"),
    )


def fit_vocabulary(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Rank categories and assign each a unique ``feature_name``, null for baseline categories."""
    base_name = F.when(
        F.col("ordinal") > 0, safe_name(F.concat_ws("_", "field", "category"))
    )
    ranked_df = rank_categories(df, fields).withColumn("name", base_name)
    unique_name = F.when(
        F.isnotnull("name"), add_occurrence_suffix("name", "occurrence")
    )
    return add_row_numbers(
        ranked_df, ["name"], ["ordinal", "field"], "occurrence"
    ).select(
        "field", "category", "ordinal", unique_name.alias("feature_name"), "row_count"
    )


def get_indicator_mapping(
    vocabulary_df: DataFrame, fields: Sequence[str]
) -> dict[str, tuple[str, str]]:
    """Collect a model's indicator name -> (field, category) mapping, in model feature order."""
    rows = vocabulary_df.filter("ordinal > 0").collect()
    rows.sort(key=lambda row: (fields.index(row["field"]), row["ordinal"]))
    return {row["feature_name"]: (row["field"], row["category"]) for row in rows}


def encode_one_hot(
    df: DataFrame, categories_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """One-hot encode with ranked categories, adding ``indicators`` and ``unseen_fields`` arrays.

    The categories are joined, so the plan size is independent of their cardinality.
    """
    categories_df = materialize(categories_df)
    cardinalities = {
        row["field"]: row["count"]
        for row in collect_records(categories_df.groupBy("field").count())
    }
    ordinal_lookup = Lookup(categories_df.select("field", "category", "ordinal"))

    def zeros(count: Column | int) -> Column:
        return F.array_repeat(F.lit(0), count)

    encoded_df, blocks, unseen_flags = df, [], {}
    for field in fields:
        ordinal = F.col(f"_{field}_ordinal")
        width = max(cardinalities.get(field, 0) - 1, 0)
        field_lookup = ordinal_lookup.narrowed(
            F.col("field") == field, {field: "category", f"_{field}_ordinal": "ordinal"}
        )
        encoded_df = field_lookup.attach_to(encoded_df, [field])
        one_hot = F.concat(
            zeros(ordinal - 1), F.array(F.lit(1)), zeros(width - ordinal)
        )
        blocks.append(F.when(ordinal > 0, one_hot).otherwise(zeros(width)))
        unseen_flags[field] = F.isnotnull(field) & ordinal.isNull()
    return encoded_df.select(
        *df.columns,
        F.concat(*blocks).alias("indicators"),
        labels(unseen_flags).alias("unseen_fields"),
    )


class ScalingParams(NamedTuple):
    """A feature's mean and standard deviation; both are ``None`` if it had no finite values."""

    feature: str
    mean: float | None
    deviation: float | None


def fit_scaling(df: DataFrame, features: Sequence[str]) -> list[ScalingParams]:
    """Compute each feature's mean and population stddev over finite values; constants get stddev 1."""
    values_df = df.select(F.posexplode(F.array(*features).cast("array<double>")))
    stats_df = (
        values_df.filter(is_finite("col"))
        .groupBy("pos")
        .agg(F.avg("col"), deviation("col"))
    )
    scaling = [ScalingParams(name, None, None) for name in features]
    for position, mean, stddev in map(dict.values, collect_records(stats_df)):
        scaling[position] = ScalingParams(features[position], mean, stddev or 1.0)
    return scaling


def standardize(df: DataFrame, scaling: Sequence[ScalingParams]) -> DataFrame:
    """Replace each feature with its z-score."""
    return df.withColumns(
        {s.feature: (finite(s.feature) - s.mean) / s.deviation for s in scaling}
    )

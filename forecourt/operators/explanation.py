"""Model explanations: per-row contributions, feature importance and partial dependence."""

import operator
from collections.abc import Collection, Sequence

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import lookup
from forecourt.functions.numeric import deviation
from forecourt.functions.text import sanitize_names
from forecourt.operators.linear import Features, LinearModel
from forecourt.operators.profiling import cells, aggregate_per_column
from forecourt.operators.quantiles import compute_column_quantiles


def compute_contributions(
    df: DataFrame, model: LinearModel, features: Features, key_col: str
) -> DataFrame:
    """Return each row's base value and per-term contributions, which sum to the predicted price."""
    contributions = [
        (term.feature, term.contribution(features)) for term in model.terms
    ]
    return build_contribution_table(df, model.intercept, contributions, key_col)


def build_contribution_table(
    df: DataFrame,
    base_value: float,
    contributions: Collection[tuple[str, Column]],
    key_col: str,
) -> DataFrame:
    """Select the key, the base value and one column per named contribution."""
    names = sanitize_names(f"contribution_{name}" for name, _ in contributions)
    contributions_df = df.select(
        key_col, F.lit(base_value), *(expr for _, expr in contributions)
    )
    return contributions_df.toDF(key_col, "base_value", *names)


def get_top_contributions(
    df: DataFrame, model: LinearModel, features: Features, key_col: str, top_n: int
) -> DataFrame:
    """Return each row's predicted price and ``top_n`` contributions by magnitude, then feature name.

    Only the scalar magnitudes are sorted, which is many times faster than sorting structs.
    """
    terms = sorted(model.terms)
    names = F.array(*(F.lit(term.feature) for term in terms)).cast("array<string>")
    contributions = F.array(*(term.contribution(features) for term in terms)).cast(
        "array<double>"
    )
    magnitude = F.abs("contribution")
    preceding_ties = F.col("i") - F.size(
        F.array_remove(F.slice("sizes", 1, F.col("i")), magnitude)
    )
    rank = (F.array_position("largest", magnitude) + preceding_ties).cast("int")
    return (
        df.select(key_col, contributions.alias("parts"))
        .withColumn(
            "predicted_price",
            F.aggregate("parts", F.lit(model.intercept), operator.add),
        )
        .withColumn("sizes", F.transform("parts", F.abs))
        .withColumn("largest", F.slice(F.reverse(F.sort_array("sizes")), 1, top_n))
        .select("*", F.posexplode("parts").alias("i", "contribution"))
        .filter(F.array_contains("largest", magnitude))
        .withColumns({"place": rank, "feature": names[F.col("i")]})
        .filter(F.col("place") <= top_n)
        .select(key_col, "place", "feature", "contribution", "predicted_price")
    )


def compute_mean_abs_contributions(
    df: DataFrame, terms_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the mean absolute contribution of each stored term, ranked within its model.

    An absolute contribution is proportional to the distance between the feature value and the
    term's mean. Value counts are pre-aggregated, so a single scan serves all models.
    """
    # Position 0 is a placeholder for model features missing from the input; they default to 0.
    values = F.array(F.lit(0.0), *(F.col(name).cast("double") for name in features))
    counts_df = (
        df.select(F.posexplode(values).alias("pos", "value"))
        .groupBy("pos", "value")
        .count()
    )
    position = F.array_position(F.lit(list(features)), F.col("feature")).cast("int")
    scale = F.when(F.col("feature_std") != 0, F.col("feature_std")).otherwise(1.0)
    magnitude = F.abs(F.col("coef") * (F.col("value") - F.col("feature_mean")) / scale)
    weighted_mean = F.sum(magnitude * F.col("count")) / F.sum("count")
    means_df = (
        counts_df.join(terms_df.withColumn("pos", position), "pos")
        .groupBy("model_id", "feature")
        .agg(weighted_mean.alias("mean_abs_contribution"))
    )
    model_window = Window.partitionBy("model_id")
    rank = F.row_number().over(
        model_window.orderBy(F.desc("mean_abs_contribution"), "feature")
    )
    return (
        terms_df.select("model_id", "feature")
        .join(means_df, ["model_id", "feature"], "left")
        .withColumns(
            {
                "place": rank,
                "model_mean": F.avg("mean_abs_contribution").over(model_window),
            }
        )
    )


def compute_linear_partial_dependence(
    df: DataFrame, model: LinearModel, features: Features, grid_features: Sequence[str]
) -> DataFrame:
    """Compute the mean and stddev of the predicted price with a feature fixed at each observed value.

    The model is additive, so changing the fixed value shifts all predictions equally. This avoids
    scoring every row per value: predictions with the feature at 0 are aggregated once, then shifted.
    """

    def predict_at_zero(name: str) -> Column:
        return model.price({**features, name: F.lit(0)}).alias(name)

    def agg_exprs(name: str) -> dict[str, Column]:
        return {"at_zero": F.avg(name), "std_price": deviation(name)}

    baselines_df = aggregate_per_column(
        df.select(*map(predict_at_zero, grid_features)), grid_features, agg_exprs
    )
    slopes = {term.feature: term.slope for term in model.terms}
    slope = lookup("field", {name: slopes.get(name, 0.0) for name in grid_features})
    grid_df = cells(
        df.select(*(features[n].cast("bigint").alias(n) for n in grid_features)),
        grid_features,
    )
    # Safe to broadcast: one row per grid feature.
    return (
        grid_df.groupBy("field", "value")
        .count()
        .join(F.broadcast(baselines_df), "field")
        .select(
            F.col("field").alias("feature"),
            F.col("value").alias("grid_value"),
            F.col("count").alias("row_count"),
            (F.col("at_zero") + slope * F.col("value")).alias("mean_price"),
            "std_price",
        )
    )


def compute_partial_dependence_by_scoring(
    df: DataFrame, model: Transformer, grid_features: Sequence[str], num_points: int
) -> DataFrame:
    """Like ``compute_linear_partial_dependence``, for any model that adds a ``prediction`` column.

    Every row must be scored at every grid value, so each feature's grid is limited to
    ``num_points`` evenly spaced quantiles, rounded to the nearest integer.
    """
    quantiles = compute_column_quantiles(
        df, grid_features, [i / (num_points - 1) for i in range(num_points)]
    )
    grid_points = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(value).cast("bigint").alias("grid_value"),
        )
        for name in grid_features
        for value in sorted({round(quantile or 0) for quantile in quantiles[name]})
    ]
    feature = F.col("feature")
    grid_value = F.col("grid_value")
    overrides = {
        name: F.when(feature == name, grid_value).otherwise(F.col(name).cast("double"))
        for name in grid_features
    }
    return (
        model.transform(
            df.select("*", F.inline(F.array(*grid_points))).withColumns(overrides)
        )
        .groupBy("feature", "grid_value")
        .agg(
            F.avg("prediction").alias("mean_price"),
            deviation("prediction").alias("std_price"),
        )
    )

"""Filter URLs by rule, falling back to the likelihood ratio of two character n-gram models.

One Markov model is trained on the URLs that the rules allow and another on those they block.
Both interpolate contexts of every length up to ``order`` with Witten-Bell smoothing. A URL's
score is its per-character log-likelihood ratio, and a logistic curve fitted on held-out URLs
converts the score to the probability that the URL should be blocked.

All executor-side work uses Spark SQL expressions.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.frames import materialize
from forecourt.operators.joins import join_summary

ALLOW, BLOCK = "allow", "block"

_START, _END = "\x02", "\x03"
# Unseen characters back off to a uniform distribution over an alphabet of this size.
_ALPHABET_SIZE = 256
_CALIBRATION_FOLDS = 5
_LOG_UNIT = 2.0**-32
# Histogram bin width for calibration, and the magnitude at which scores are clipped.
_SCORE_STEP, _SCORE_LIMIT = 0.005, 20.0


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (or nulls).

    Ties on length go to the rule listed first.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    parsed_df = pages.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    rule_names, verdicts = [], []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        in_domain = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        is_match = in_domain & F.col("path").startswith(rule.path)
        rule_names.append(F.when(is_match, rule.host + rule.path))
        verdicts.append(F.when(is_match, rule.verdict))
    null_string = F.lit(None).cast("string")
    return parsed_df.withColumns(
        {
            "rule": F.coalesce(*rule_names, null_string),
            "verdict": F.coalesce(*verdicts, null_string),
        }
    )


def _explode_ngrams(
    urls_df: DataFrame, order: int, *passthrough_cols: str
) -> DataFrame:
    """Return one n-gram per URL character and end marker, with ``order`` characters of context."""
    padded = F.concat(F.lit(_START * order), F.col("url"), F.lit(_END))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    return urls_df.select(*passthrough_cols, F.explode(ngrams).alias("gram"))


def _log_likelihood_ratios(counts_df: DataFrame, order: int) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each n-gram's last character.

    Probabilities are interpolated starting from the empty context. The fewer distinct characters
    follow a context, the more weight its own counts get.
    """
    labels = (ALLOW, BLOCK)
    suffix = F.explode(
        F.array(*(F.right("gram", F.lit(size + 1)) for size in range(order + 1)))
    )
    suffixes_df = materialize(
        counts_df.select(suffix.alias("gram"), *labels)
        .groupBy("gram")
        .agg(*(F.sum(label).alias(label) for label in labels))
        .withColumn("context", F.left("gram", F.length("gram") - 1))
    )
    contexts_df = suffixes_df.groupBy("context").agg(
        *(F.sum(label).alias(f"{label}_total") for label in labels),
        *(F.count_if(F.col(label) > 0).alias(f"{label}_kinds") for label in labels),
    )

    def build_smoothing_terms(label: str) -> Column:
        denominator = F.col(f"{label}_total") + F.col(f"{label}_kinds")
        discounted_prob = F.coalesce(F.try_divide(label, denominator), F.lit(0.0))
        backoff_weight = F.coalesce(
            F.try_divide(f"{label}_kinds", denominator), F.lit(1.0)
        )
        return F.struct(
            discounted_prob.alias("own"), backoff_weight.alias("passed_on")
        ).alias(label)

    def interpolate_prob(label: str) -> Column:
        return F.aggregate(
            "steps",
            F.lit(1 / _ALPHABET_SIZE),
            lambda acc, terms: terms[label]["own"] + terms[label]["passed_on"] * acc,
        )

    terms_df = suffixes_df.join(contexts_df, "context").select(
        F.col("gram").alias("suffix"),
        F.struct(F.length("gram"), *map(build_smoothing_terms, labels)).alias("step"),
    )
    return (
        join_summary(
            counts_df.select("gram", suffix.alias("suffix")), terms_df, ["suffix"]
        )
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select(
            "gram",
            F.log(interpolate_prob(BLOCK) / interpolate_prob(ALLOW)).alias("log_ratio"),
        )
    )


def score_urls(urls_df: DataFrame, order: int) -> DataFrame:
    """Return ``key`` and ``score`` for each input row of ``key``, ``url`` and ``label``.

    The models are trained on rows labelled allow or block; all rows are scored. A positive score
    means the URL is more likely under the block model.
    """
    label_counts = [
        F.count_if(F.col("label") == label).alias(label) for label in (ALLOW, BLOCK)
    ]
    counts_df = materialize(
        _explode_ngrams(urls_df, order, "label").groupBy("gram").agg(*label_counts)
    )
    # Fixed-point sums are order-independent, so a verdict can't depend on partitioning.
    fixed_point_ratio = (
        F.rint(F.col("log_ratio") / _LOG_UNIT).cast("bigint").alias("units")
    )
    ratios_df = _log_likelihood_ratios(counts_df, order).select(
        "gram", fixed_point_ratio
    )
    scored_ngrams_df = join_summary(
        _explode_ngrams(urls_df, order, "key"), ratios_df, ["gram"]
    )
    return scored_ngrams_df.groupBy("key").agg(
        (F.sum("units") * _LOG_UNIT / F.count("*")).alias("score")
    )


def _fit_platt_scaling(held_out_df: DataFrame) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using Newton's method on a score histogram."""
    clipped_score = F.greatest(
        F.least("score", F.lit(_SCORE_LIMIT)), F.lit(-_SCORE_LIMIT)
    )
    binned = held_out_df.groupBy(F.round(clipped_score / _SCORE_STEP) * _SCORE_STEP)
    bins = sorted(
        binned.agg(F.count_if(F.col("verdict") == BLOCK), F.count("*")).collect()
    )
    slope = intercept = 0.0
    # Weak L2 regularization keeps the coefficients finite when the classes are perfectly separable.
    l2_penalty = 0.01
    for _ in range(100):
        grad_slope = -l2_penalty * slope
        grad_intercept = -l2_penalty * intercept
        hess_slope = l2_penalty
        hess_cross = 0.0
        hess_intercept = l2_penalty
        for x, blocked_count, count in bins:
            prob = (1 + math.tanh((slope * x + intercept) / 2)) / 2
            residual = blocked_count - count * prob
            variance = count * prob * (1 - prob)
            grad_slope += residual * x
            grad_intercept += residual
            hess_slope += variance * x * x
            hess_cross += variance * x
            hess_intercept += variance
        determinant = hess_slope * hess_intercept - hess_cross * hess_cross
        slope += (
            (grad_slope * hess_intercept - grad_intercept * hess_cross)
            / determinant
            / 2
        )
        intercept += (
            (grad_intercept * hess_slope - grad_slope * hess_cross) / determinant / 2
        )
    return slope, intercept


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    order: int = 4,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score``, ``block_probability`` and ``verdict``.

    A matching rule takes precedence; other URLs are blocked if their probability is strictly
    greater than ``block_threshold``. URLs that match a rule are deduplicated and split by hash:
    80% for training and 20% for calibration. Without calibration data, every probability is 0.5.
    A null URL is treated as an empty string, and a URL without ``://`` has an empty host and
    path. Identical URLs get identical results.
    """
    url = F.coalesce("url", F.lit(""))
    key = F.unhex(F.md5(url)).alias("key")
    with_rules_df = apply_rules(pages, rules)
    # Set the partition count explicitly: Spark would size partitions by URLs, not by their n-grams.
    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls_df = with_rules_df.select(key, url.alias("url"), "verdict").distinct()
    urls_df = materialize(urls_df.repartition(num_partitions, "key"))
    is_held_out = F.pmod(F.xxhash64("key"), F.lit(_CALIBRATION_FOLDS)) == 0
    scores_df = score_urls(
        urls_df.withColumn("label", F.when(~is_held_out, F.col("verdict"))), order
    )
    scores_df = materialize(scores_df)
    held_out_df = urls_df.filter(is_held_out & F.col("verdict").isNotNull()).join(
        scores_df, "key"
    )
    slope, intercept = _fit_platt_scaling(held_out_df)

    block_prob = (1 + F.tanh((F.col("score") * slope + intercept) / 2)) / 2
    verdict = F.coalesce(
        "verdict", F.when(block_prob > block_threshold, BLOCK).otherwise(ALLOW)
    )
    row = F.struct("*").dropFields("score", "block_probability", "verdict").alias("row")
    return join_summary(
        with_rules_df.select(key, row, "verdict"), scores_df, ["key"]
    ).select(
        "row.*",
        "score",
        block_prob.alias("block_probability"),
        verdict.alias("verdict"),
    )

"""Tail probabilities for the drift tests, evaluated once per test rather than per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark SQL has no incomplete gamma function, but every Spark distribution bundles this class.
_GAMMA_CLASS = "org.apache.commons.math3.special.Gamma"
_SERIES_TERMS = 100
# Below this scaled statistic the Kolmogorov series converges too slowly, and its value is 1.
_SERIES_START = 0.2


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the probability that a chi-square variable exceeds ``statistic``."""
    p_value = F.reflect(
        F.lit(_GAMMA_CLASS), F.lit("regularizedGammaQ"), dof / 2, statistic / 2
    )
    return F.when(statistic == 0, 1.0).when(statistic > 0, p_value.cast("double"))


def normal_two_sided_tail(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return chi_square_tail(z * z, F.lit(1))


def kolmogorov_tail(statistic: Column, n: Column, m: Column) -> Column:
    """Return the asymptotic two-sample KS test p-value, with the Stephens (1970) correction."""
    sqrt_effective_n = F.sqrt(F.try_divide(n.cast("double") * m, n + m))
    scaled = (
        sqrt_effective_n + 0.12 + F.try_divide(F.lit(0.11), sqrt_effective_n)
    ) * statistic
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_SERIES_TERMS)),
        F.lit(0.0),
        lambda acc, j: acc + (2 * (j % 2) - 1) * F.exp(-2 * F.pow(j * scaled, 2)),
    )
    p_value = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * series))
    return F.when(scaled < _SERIES_START, 1.0).when(scaled.isNotNull(), p_value)

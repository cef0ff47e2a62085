"""Upper-tail probabilities of the chi-square and F distributions as SQL expressions.

Spark SQL has no distribution functions, but Spark ships Apache Commons Math,
whose regularized gamma and beta functions can be called per row through
``try_reflect``. The result stays a lazy JVM-side expression; ``try_reflect``
returns NULL for a NULL argument instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Q(a, x), the regularized upper incomplete gamma function."""
    return F.try_reflect(
        F.lit(_GAMMA), F.lit("regularizedGammaQ"), a.cast("double"), x.cast("double")
    ).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I(x; a, b), the regularized incomplete beta function."""
    return F.try_reflect(
        F.lit(_BETA), F.lit("regularizedBeta"), x.cast("double"), a.cast("double"), b.cast("double")
    ).cast("double")


def chi2_sf(statistic: Column, dof: Column) -> Column:
    """P(X >= statistic) for X ~ chi-square(dof); 1 when dof is 0."""
    return (
        F.when(statistic.isNull() | dof.isNull(), F.lit(None).cast("double"))
        .when(dof == 0, F.lit(1.0))
        .when(statistic <= 0, F.lit(1.0))
        .otherwise(regularized_gamma_q(dof / F.lit(2.0), statistic / F.lit(2.0)))
    )


def f_sf(f_stat: Column, d1: Column, d2: Column) -> Column:
    """P(X >= f_stat) for X ~ F(d1, d2), through I(d2 / (d2 + d1 f); d2 / 2, d1 / 2)."""
    inf = F.lit(float("inf"))
    d1 = d1.cast("double")
    d2 = d2.cast("double")
    return (
        F.when(f_stat.isNull(), F.lit(None).cast("double"))
        .when(f_stat == inf, F.lit(0.0))
        .when(f_stat <= 0, F.lit(1.0))
        .otherwise(regularized_beta(d2 / (d2 + d1 * f_stat), d2 / F.lit(2.0), d1 / F.lit(2.0)))
    )


def poisson_at_least(observed: Column, mean: Column) -> Column:
    """P(X >= observed) for X ~ Poisson(mean), from the distribution itself at every size."""
    tail = F.try_reflect(F.lit(_GAMMA), F.lit("regularizedGammaP"), F.greatest(observed, F.lit(1)).cast("double"), mean.cast("double"))
    return F.when(observed <= 0, F.lit(1.0)).otherwise(tail.cast("double"))


def binomial_two_sided(successes: Column, trials: Column, share: Column) -> Column:
    """Twice the smaller tail of a binomial(trials, share) at ``successes``, at most 1; 1 without trials.

    Both tails hold the observed number and come from the distribution itself at every size.
    """
    at_least = F.when(successes <= 0, 1.0).otherwise(regularized_beta(share, F.greatest(successes, F.lit(1)), trials - F.greatest(successes, F.lit(1)) + 1))
    at_most = F.when(successes >= trials, 1.0).otherwise(regularized_beta(1 - share, F.greatest(trials - successes, F.lit(1)), successes + 1))
    p = F.when(share <= 0, F.when(successes <= 0, 1.0).otherwise(0.0)).when(share >= 1, F.when(successes >= trials, 1.0).otherwise(0.0))
    return F.when(trials == 0, F.lit(1.0)).otherwise(F.coalesce(p, F.least(F.lit(1.0), 2 * F.least(at_least, at_most))))

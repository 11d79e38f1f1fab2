"""Location and normality tests.

Both need the rank of every value. Tied values are pre-aggregated and ranked with a distributed
running total, so neither a large column nor a heavily skewed value ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.probability import normal_cdf, student_p_value
from statloom.functions.sql import quoted
from statloom.operators.descriptive import summary_stats
from statloom.operators.joins import join_aggregates, join_groups
from statloom.operators.ordering import running_totals
from statloom.operators.reshape import unpivot_numeric, summarize
from statloom.runtime import materialize

# Fitted probabilities are clipped this far from 0 and 1 to keep their logarithms finite.
_PROBABILITY_MARGIN = 1e-12


def location_tests(
    df: DataFrame,
    columns: Sequence[str],
    centres: Sequence[float] = (0,),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute Student's ``t``, the sign statistic and the Wilcoxon signed-rank statistic.

    Returns one row per ``variable`` and hypothesized location ``mu0``. The last two statistics use
    the ``n_nonzero`` values that differ from ``mu0``; tied absolute differences get their mean rank.
    """
    keys = [*by, "variable", "mu0"]
    mu0 = F.explode(F.lit(list(centres)))
    differences = (
        unpivot_numeric(df, columns, by)
        .withColumn("mu0", mu0)
        .filter("value != mu0")
        .withColumn("distance", F.expr("abs(value - mu0)"))
    )
    tie_counts = summarize(
        differences,
        [*keys, "distance"],
        tied="count(*)",
        balance="sum(signum(value - mu0))",
    )
    rank_sums = summarize(
        running_totals(
            materialize(tie_counts), ["distance"], {"last_rank": "tied"}, keys
        ),
        keys,
        n_nonzero="sum(tied)",
        sign_m="sum(balance) / 2",
        signed_rank_s="sum(balance * (last_rank - (tied - 1) / 2)) / 2",
    )
    t_tests = (
        summary_stats(df, columns, by)
        .withColumn("mu0", mu0)
        .selectExpr(
            *map(quoted, keys), "n", "try_divide(mean - mu0, sd) * sqrt(n) AS t"
        )
        .withColumn("t_p_value", student_p_value("t", "n - 1"))
    )
    joined = join_groups(t_tests, rank_sums, keys, "left")
    return joined.fillna(0, ["n_nonzero", "sign_m", "signed_rank_s"])


def normality_tests(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's goodness of fit to its fitted normal distribution (Stephens 1974).

    ``ks_d`` is the Kolmogorov-Smirnov, ``cvm_w2`` the Cramer-von Mises and ``ad_a2`` the
    Anderson-Darling statistic. All are null for a column with fewer than two distinct values.
    """
    keys = [*by, "variable"]
    normal_params = materialize(
        summary_stats(df, columns, by).select(*keys, "n", "mean", "sd")
    )
    values = unpivot_numeric(df, columns, by)
    tie_counts = summarize(values, [*keys, "value"], tied="count(*)")
    ranked = running_totals(
        tie_counts, ["value"], {"last_rank": "tied"}, keys, keys_like=values
    )
    margin = F.lit(_PROBABILITY_MARGIN)
    cdf_values = (
        join_aggregates(ranked, normal_params.filter("sd > 0"), keys)
        .selectExpr(
            "*", "(value - mean) / sd AS z", "(last_rank - tied / 2) / n AS middle"
        )
        .withColumn("p", F.least(F.greatest(normal_cdf("z"), margin), 1 - margin))
    )
    # Sum the terms for each group of tied values in closed form around its midrank.
    statistics = summarize(
        cdf_values,
        keys,
        ks_d="max(abs(p - middle) + tied / n / 2)",
        cvm_w2="sum(tied * (pow(p - middle, 2) + pow(tied / n, 2) / 12))",
        ad_a2="sum(tied * (-1 - 2 * (middle * ln(p) + (1 - middle) * ln(1 - p))))",
    )
    return join_groups(normal_params.select(*keys, "n"), statistics, keys, "left")

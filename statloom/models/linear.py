"""Ordinary least squares (OLS) regression with an intercept.

The table's moments are aggregated once and reused to solve any number of models over the same
columns. A rank-deficient model reports nulls rather than an arbitrary solution.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.probability import student_p_value
from statloom.functions.sql import quoted, sql_double, sql_string
from statloom.models.moments import MAX_TERMS, Moments, group_moments, table_moments
from statloom.operators.ordering import descending_sort_key
from statloom.operators.quantiles import quantile_columns
from statloom.operators.ranking import with_rank
from statloom.operators.reshape import unpivot_numeric
from statloom.runtime import collect_at_most
from statloom.sources.tables import literal_table

INTERCEPT = "intercept"

# A predictor is collinear if the others leave less than this fraction of its variance unexplained.
_VARIANCE_TOLERANCE = 1e-10

# A residual sum of squares below this fraction of the total is rounding error from a perfect fit.
_ERROR_TOLERANCE = 1e-12

_RESIDUAL_PERCENTILES = {
    "resid_min": 0,
    "resid_q1": 25,
    "resid_median": 50,
    "resid_q3": 75,
    "resid_max": 100,
}


@dataclass(frozen=True)
class LinearModel:
    """A linear model fitted on ``n`` rows.

    The first term is the intercept. Estimates and fit statistics are None if the model is
    rank-deficient.
    """

    target: str
    n: int
    terms: tuple[str, ...]
    target_mean: float | None = None
    estimates: tuple[float, ...] | None = None
    std_errors: tuple[float, ...] | None = None
    ss_total: float | None = None
    ss_error: float | None = None

    @property
    def df_model(self) -> int:
        """The model degrees of freedom: the number of terms excluding the intercept."""
        return len(self.terms) - 1

    @property
    def df_error(self) -> int:
        """The residual degrees of freedom."""
        return self.n - len(self.terms)

    @property
    def adj_r2(self) -> float | None:
        """The adjusted R-squared, or None if it is undefined."""
        if not self.ss_total or self.df_error < 1:
            return None
        return 1 - self.ss_error / self.ss_total * (self.n - 1) / self.df_error

    @property
    def coefficients(self) -> dict[str, float | None]:
        """The coefficient estimates, keyed by term."""
        return dict(zip(self.terms, self.estimates or [None] * len(self.terms)))

    def prediction(self) -> Column:
        """Return a column expression that predicts the target."""
        return linear_prediction(self.coefficients)

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as a DataFrame with ``term`` and ``estimate`` columns."""
        return literal_table(
            spark, self.coefficients.items(), "term string, estimate double"
        )


def fit_linear(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    categories: Sequence[str] = (),
    **limits,
) -> LinearModel:
    """Regress ``target`` on ``predictors``, dropping rows where any of them is null.

    Predictors in ``categories`` are one-hot encoded, dropping the first level in code point order.
    ``limits`` on the model size are passed to :func:`~statloom.models.moments.table_moments`.
    """
    return fit_linear_models(df, target, {"only": predictors}, categories, **limits)[
        "only"
    ]


def fit_linear_models(
    df: DataFrame,
    target: str,
    predictor_sets: Mapping[str, Sequence[str]],
    categories: Sequence[str] = (),
    **limits,
) -> dict[str, LinearModel]:
    """Fit one model per predictor set, using only the rows that are complete for every model."""
    all_predictors = dict.fromkeys(
        name for predictors in predictor_sets.values() for name in predictors
    )
    numeric_cols = [
        target,
        *(name for name in all_predictors if name not in categories),
    ]
    moments = table_moments(
        df,
        numeric_cols,
        [name for name in all_predictors if name in categories],
        **limits,
    )
    return {
        name: _solve_least_squares(moments, target, predictors)
        for name, predictors in predictor_sets.items()
    }


def best_by_adjusted_r2(models: Mapping[str, LinearModel]) -> str | None:
    """Return the name of the model with the highest adjusted R-squared.

    Ties go to the first model. Return None if no model has an adjusted R-squared.
    """
    scores = {
        name: model.adj_r2 for name, model in models.items() if model.adj_r2 is not None
    }
    return max(scores, key=scores.get, default=None)


def linear_prediction(coefficients: Mapping[str, float | None]) -> Column:
    """Build the linear predictor expression, matching terms to columns by name.

    A level without an indicator, such as one unseen in training, is scored as the reference level.
    """

    def term_to_sql(term: str) -> str:
        column, is_indicator, level = term.partition("=")
        if is_indicator:
            return f"int(string({quoted(column)}) = {sql_string(level)})"
        return "1" if term == INTERCEPT else quoted(column)

    products = (
        f"{sql_double(coef)} * {term_to_sql(term)}"
        for term, coef in coefficients.items()
    )
    return F.expr(" + ".join(products))


def score_from_table(
    df: DataFrame, coefficients_df: DataFrame, output_col: str
) -> DataFrame:
    """Add predictions as ``output_col``, using a model stored as a table of terms and estimates."""
    rows = collect_at_most(
        coefficients_df.select("term", "estimate"), MAX_TERMS, "model terms"
    )
    return df.withColumn(
        output_col, linear_prediction(dict(sorted(rows, key=lambda row: row.term)))
    )


def inference_table(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return ``estimate``, ``std_error``, ``t`` and two-sided ``p_value`` per model and term.

    All four are null if the model is rank-deficient or has no residual degrees of freedom.
    """
    rows = []
    for name, model in models.items():
        nulls = [None] * len(model.terms)
        term_stats = (
            (model.estimates, model.std_errors) if model.std_errors else (nulls, nulls)
        )
        rows += [(name, *row, model.df_error) for row in zip(model.terms, *term_stats)]
    schema = (
        "model string, term string, estimate double, std_error double, freedom bigint"
    )
    return (
        literal_table(spark, rows, schema)
        .withColumn("t", F.try_divide("estimate", "std_error"))
        .withColumn("p_value", student_p_value("t", "freedom"))
        .drop("freedom")
    )


def fit_statistics(df: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Return ANOVA statistics, residual quartiles and rank (``place``) per ``model``.

    Models are ranked by adjusted R-squared. ``df`` must be the data they were fitted on.
    """
    stats_df = literal_table(
        df.sparkSession,
        [
            (name, m.n, m.df_model, m.ss_total, m.ss_error, m.adj_r2)
            for name, m in models.items()
        ],
        "model string, n bigint, df_model int, ss_total double, ss_error double, adj_r2 double",
    )
    residuals_df = df.select(
        *(
            (F.col(model.target) - model.prediction()).alias(name)
            for name, model in models.items()
        )
    )
    unpivoted_df = unpivot_numeric(residuals_df, list(models)).withColumnRenamed(
        "variable", "model"
    )
    quantiles_df = quantile_columns(
        unpivoted_df, "value", _RESIDUAL_PERCENTILES, ["model"]
    ).drop("n")
    error_variance = "try_divide(ss_error, n - df_model - 1)"
    report_df = stats_df.join(F.broadcast(quantiles_df), "model", "left").selectExpr(
        "model",
        "n",
        "df_model",
        "ss_total - ss_error AS ss_model",
        "ss_error",
        "try_divide(ss_total - ss_error, ss_total) AS r2",
        "adj_r2",
        f"sqrt({error_variance}) AS residual_se",
        f"try_divide(ss_total - ss_error, df_model * {error_variance}) AS f",
        *_RESIDUAL_PERCENTILES,
    )
    return with_rank(report_df, [descending_sort_key("adj_r2"), "model"])


def fit_linear_by_group(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    group_cols: Sequence[str],
    min_rows: int,
) -> DataFrame:
    """Fit a regression per group, returning ``n``, ``intercept``, ``b_<predictor>`` and ``adj_r2``.

    Groups that are rank-deficient or have fewer than ``min_rows`` rows get null estimates.
    Groups are reduced to their moments before the shuffle and solved by Gaussian elimination in
    column expressions, so there is no limit on group size or count.
    """
    y = len(predictors)
    pairs = list(combinations_with_replacement(range(y + 1), 2))
    cross_products = {pair: f"products[{index}]" for index, pair in enumerate(pairs)}
    a = {(i, j): f"_a{i}_{j}" for i, j in pairs}

    equations_df = group_moments(df, [*predictors, target], group_cols).selectExpr(
        "*",
        *(
            f"if(n >= {min_rows}, {cross_products[pair]}, NULL) AS {a[pair]}"
            for pair in pairs
        ),
    )
    for k in range(y):
        pivot = f"if({a[k, k]} > {_VARIANCE_TOLERANCE} * {cross_products[k, k]}, {a[k, k]}, NULL)"
        below_pivot = [(i, j) for i, j in pairs if i > k]
        equations_df = equations_df.withColumns(
            {
                a[i, j]: F.expr(f"{a[i, j]} - {a[k, i]} * {a[k, j]} / {pivot}")
                for i, j in below_pivot
            }
        )
    # After elimination, the target's diagonal entry is the residual sum of squares. It is null if
    # any pivot failed the tolerance check.
    ss_error = a[y, y]
    slope_cols = [quoted(f"b_{name}") for name in predictors]
    for k in reversed(range(y)):
        numerator = " - ".join(
            [a[k, y], *(f"{a[k, j]} * {slope_cols[j]}" for j in range(k + 1, y))]
        )
        slope = f"if({ss_error} IS NULL, NULL, ({numerator}) / {a[k, k]})"
        equations_df = equations_df.selectExpr("*", f"{slope} AS {slope_cols[k]}")
    intercept = " - ".join(
        [f"means[{y}]", *(f"{b} * means[{k}]" for k, b in enumerate(slope_cols))]
    )
    return equations_df.selectExpr(
        *map(quoted, group_cols),
        "n",
        f"{intercept} AS {INTERCEPT}",
        *slope_cols,
        f"1 - try_divide({ss_error} * (n - 1), {cross_products[y, y]} * (n - {y + 1})) AS adj_r2",
    )


def _solve_least_squares(
    moments: Moments, target: str, predictors: Sequence[str]
) -> LinearModel:
    term_indices = moments.terms_of(predictors)
    terms = (INTERCEPT, *term_indices)
    x = list(term_indices.values())
    y = moments.terms_of([target])[target]
    unfitted_model = LinearModel(
        target, moments.n, terms, float(moments.means[y]) if moments.n else None
    )
    norms = np.sqrt(moments.products[x, x])
    if moments.n < len(terms) or not norms.all():
        return unfitted_model
    # Use the correlation matrix so the collinearity check is independent of the columns' units.
    scale = np.outer(norms, norms)
    correlations = moments.products[np.ix_(x, x)] / scale
    if (np.linalg.eigvalsh(correlations) < _VARIANCE_TOLERANCE).any():
        return unfitted_model

    inverse = np.linalg.inv(correlations) / scale
    slopes = np.linalg.solve(correlations, moments.products[x, y] / norms) / norms
    x_means = moments.means[x]
    estimates = (float(moments.means[y] - x_means @ slopes), *slopes.tolist())
    ss_total = float(moments.products[y, y])
    ss_error = ss_total - float(slopes @ moments.products[x, y])
    if ss_error < _ERROR_TOLERANCE * ss_total:
        ss_error = 0.0
    std_errors = None
    if moments.n > len(terms):
        variance_factors = np.array(
            [1 / moments.n + x_means @ inverse @ x_means, *np.diag(inverse)]
        )
        std_errors = tuple(
            np.sqrt(variance_factors * ss_error / (moments.n - len(terms))).tolist()
        )
    return replace(
        unfitted_model,
        estimates=estimates,
        std_errors=std_errors,
        ss_total=ss_total,
        ss_error=ss_error,
    )

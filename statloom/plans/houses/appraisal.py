"""Correlation analysis and regression models for appraised home values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.models import linear
from statloom.operators import correlation
from statloom.operators.distributions import scatter_grids
from statloom.plans.houses.tables import (
    APPRAISAL,
    load_houses,
    with_price_per_square_foot,
)
from statloom.runtime import parallel_map
from statloom.sources.store import TableStore
from statloom.sources.tables import literal_table

# Candidate predictors of the appraised value.
CANDIDATE_PREDICTORS = (
    "bathrooms",
    "bedrooms",
    "totalrooms",
    "finishedsqft",
    "lastsolddate",
    "lastsoldprice",
    "yearbuilt",
    "zipcode",
    "price_per_square_foot",
)

# Predictors for the two standard models.
MODEL_PREDICTORS = {
    "three": ("lastsoldprice", "finishedsqft", "bathrooms"),
    "five": ("lastsoldprice", "finishedsqft", "bathrooms", "bedrooms", "yearbuilt"),
}

MIN_SALES_PER_MODEL = 10


def with_numeric_candidates(houses: DataFrame) -> DataFrame:
    """Add price per square foot and convert the sale date to days since the Unix epoch."""
    return with_price_per_square_foot(houses).withColumn(
        "lastsolddate", F.unix_date("lastsolddate")
    )


def fit_appraisal_models(
    houses: DataFrame, predictor_sets: Mapping[str, Sequence[str]]
) -> dict:
    """Fit one regression per predictor set, each on the rows with no nulls in its variables."""
    models = parallel_map(
        houses.sparkSession,
        lambda predictors: linear.fit_linear(houses, APPRAISAL, predictors),
        predictor_sets.values(),
    )
    return dict(zip(predictor_sets, models))


def correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate predictors by the strength of their correlation with the appraised value."""
    houses = with_numeric_candidates(load_houses(spark, data_dir))
    ranking = correlation.rank_correlations(houses, CANDIDATE_PREDICTORS, APPRAISAL)
    return ranking.withColumn("p_value", F.round("p_value", 4))


def candidate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the candidate predictors to reveal collinearity."""
    houses = with_numeric_candidates(load_houses(spark, data_dir))
    return correlation.correlation_matrix(houses, CANDIDATE_PREDICTORS).drop("p_value")


def candidate_scatter_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of each candidate predictor against the appraised value."""
    return scatter_grids(
        with_numeric_candidates(load_houses(spark, data_dir)),
        CANDIDATE_PREDICTORS,
        APPRAISAL,
    )


def top_correlated_models(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (3, 5)
) -> DataFrame:
    """Fit regressions on the most correlated predictors and flag the best by adjusted R-squared."""
    houses = with_numeric_candidates(load_houses(spark, data_dir))
    ranked = correlation.rank_by_correlation(houses, CANDIDATE_PREDICTORS, APPRAISAL)
    models = fit_appraisal_models(
        houses, {size: ranked[:size] for size in sorted(sizes)}
    )
    best_size = linear.best_by_adjusted_r2(models) or min(sizes)
    rows = [
        (size, term, position, estimate, model.n, model.adj_r2, size == best_size)
        for size, model in models.items()
        for position, (term, estimate) in enumerate(model.coefficients.items())
    ]
    schema = "model_size int, term string, place int, estimate double, n bigint, adj_r2 double"
    return literal_table(spark, rows, f"{schema}, best boolean")


def appraisal_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients, standard errors and p-values of the two standard models."""
    models = fit_appraisal_models(load_houses(spark, data_dir), MODEL_PREDICTORS)
    return linear.inference_table(spark, models).withColumn(
        "p_value", F.round("p_value", 4)
    )


def appraisal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two standard models by ANOVA, residuals and adjusted R-squared."""
    houses = load_houses(spark, data_dir)
    return linear.fit_statistics(houses, fit_appraisal_models(houses, MODEL_PREDICTORS))


def estimated_appraisals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the five-predictor model as a table, score all houses with it and export the result."""
    store = TableStore(spark, output_dir)
    houses = load_houses(spark, data_dir)
    model = linear.fit_linear(houses, APPRAISAL, MODEL_PREDICTORS["five"])
    coefficients = store.replace("coefficients", model.coefficient_table(spark))
    predictions = linear.score_from_table(houses, coefficients, "predicted_zestimate")
    estimates = predictions.select("house_id", APPRAISAL, "predicted_zestimate")
    store.export("estimates", estimates)
    return estimates


def zipcode_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three-predictor regression separately for each zip code with enough sales."""
    houses = load_houses(spark, data_dir).filter(F.col("zipcode").isNotNull())
    return linear.fit_linear_by_group(
        houses, APPRAISAL, MODEL_PREDICTORS["three"], ["zipcode"], MIN_SALES_PER_MODEL
    )

"""Linear regression of log charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.models import linear
from statloom.operators.metrics import mean_squared_error
from statloom.operators.splits import TEST, TRAIN, train_and_test
from statloom.plans.insurance.tables import (
    CATEGORICAL_COLUMNS,
    PREDICTORS,
    TARGET,
    load_members,
    split_members,
)


def fit_cost_regression(train: DataFrame) -> linear.LinearModel:
    """Fit a linear regression of log charges on all predictors."""
    return linear.fit_linear(train, TARGET, PREDICTORS, CATEGORICAL_COLUMNS)


def cost_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression coefficients with their significance statistics."""
    train, _ = train_and_test(split_members(load_members(spark, data_dir)))
    coefficients = linear.inference_table(spark, {"costs": fit_cost_regression(train)})
    return coefficients.drop("model").withColumn("p_value", F.round("p_value", 4))


def cost_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression's goodness-of-fit statistics: ANOVA and residual quartiles."""
    train, _ = train_and_test(split_members(load_members(spark, data_dir)))
    statistics = linear.fit_statistics(train, {"costs": fit_cost_regression(train)})
    return statistics.drop("model", "place")


def cost_regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MSE and RMSE per split, plus the MSE of a baseline that predicts the training mean."""
    members = split_members(load_members(spark, data_dir))
    train, _ = train_and_test(members)
    model = fit_cost_regression(train)
    predicted = model.prediction()
    baseline = F.lit(model.target_mean)

    def build_metrics(split: str) -> Column:
        actual = F.when(F.col("split") == split, F.col(TARGET))
        mse = mean_squared_error(actual, predicted)
        return F.struct(
            F.lit(split).alias("split"),
            F.count(actual).alias("n"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            mean_squared_error(actual, baseline).alias("baseline_mse"),
        )

    return members.agg(
        F.array(build_metrics(TRAIN), build_metrics(TEST)).alias("sets")
    ).select(F.inline("sets"))

"""End-to-end house price study, plus standalone price distribution and valuation jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.models import linear
from statloom.operators.aggregates import frequency_tables
from statloom.operators.correlation import rank_correlations
from statloom.operators.reshape import summarize
from statloom.plans.houses import appraisal, averages, prices
from statloom.plans.houses.loading import parse_sales, to_curated_houses
from statloom.plans.houses.tables import APPRAISAL, PRICES, load_houses, load_lines
from statloom.sources.delimited import read_delimited, read_lines
from statloom.sources.store import TableStore
from statloom.sources.tables import literal_table

# Default houses to score when the caller provides none.
NEW_HOUSE_SCHEMA = (
    "house_no int, yearbuilt double, bedrooms double, bathrooms double, finishedsqft double, "
    "lastsoldprice double"
)
NEW_HOUSES = (
    (1, 1972, 3, 2, 1400, 175000),
    (2, 2000, 4, 4.5, 2500, 325000),
    (3, 1983, 2, 1.5, 975, 99000),
    (4, 1948, 3, 1, 1100, 75000),
)


def house_price_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delimited: bool = False,
    new_houses: DataFrame | str | None = None,
) -> DataFrame:
    """Load raw sales, write the descriptive reports, and score new houses with the best model.

    Returns the estimates, which are also exported as text. They are null if no model can be fitted.
    If ``delimited`` is true, ``data_dir`` contains CSV files instead of a table of raw lines.
    ``new_houses`` is a DataFrame or a path to CSV files, with ``house_no`` and the predictors as
    named columns.
    """
    store = TableStore(spark, output_dir)
    sales, key = _load_sales(spark, data_dir, delimited)
    houses = store.replace("house_prices", to_curated_houses(sales))
    models = appraisal.fit_appraisal_models(houses, appraisal.MODEL_PREDICTORS)
    best_name, best_model = _select_best_model(models)
    candidates = appraisal.with_numeric_candidates(houses)
    reports = store.replace_all(
        {
            **prices.distribution_reports(houses, key),
            "model_fit": partial(linear.fit_statistics, houses, models),
            "coefficients": partial(best_model.coefficient_table, spark),
            "correlations": partial(
                rank_correlations, candidates, appraisal.CANDIDATE_PREDICTORS, APPRAISAL
            ),
            "zipcode_averages": partial(averages.sale_price_means, houses, ["zipcode"]),
            "type_room_averages": partial(
                averages.sale_price_means, houses, averages.TYPE_AND_ROOMS
            ),
            "class_averages": partial(
                averages.class_report, houses, averages.CLASS_MEASURES
            ),
            "frequencies": partial(frequency_tables, houses, averages.COUNTED_COLUMNS),
        }
    )

    if new_houses is None:
        new_houses = literal_table(spark, NEW_HOUSES, NEW_HOUSE_SCHEMA)
    elif not isinstance(new_houses, DataFrame):
        new_houses = read_delimited(spark, str(new_houses))
    scored = linear.score_from_table(
        new_houses, reports["coefficients"], "predicted_zestimate"
    )
    estimates = scored.select(
        "house_no",
        F.lit(best_name).cast("string").alias("model"),
        F.lit(best_model.n if best_name else None).cast("bigint").alias("rows_used"),
        F.lit(best_model.adj_r2).cast("double").alias("adj_r2"),
        "predicted_zestimate",
    )
    store.export("estimates", estimates)
    return estimates


def price_distribution_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delimited: bool = False,
) -> DataFrame:
    """Write all price distribution reports and return one summary row per price column.

    The histogram and skewness are null for a constant column. If ``delimited`` is true,
    ``data_dir`` contains CSV files instead of a table of raw lines.
    """
    store = TableStore(spark, output_dir)
    sales, key = _load_sales(spark, data_dir, delimited)
    parsed_prices = store.replace("prices", sales.select(key, *PRICES))
    reports = store.replace_all(prices.distribution_reports(parsed_prices, key))
    group_cols = ["variable"]
    ranges = summarize(
        reports["price_quantiles"],
        group_cols,
        min_value="min(quantile)",
        max_value="max(quantile)",
    )
    histograms = summarize(
        reports["price_histograms"],
        group_cols,
        histogram="sort_array(collect_list((bin, n))).n",
    )
    box_cols = (
        "min_value",
        "lower_whisker",
        "q1",
        "median",
        "q3",
        "upper_whisker",
        "max_value",
    )
    return (
        reports["price_box_plots"]
        .join(ranges, group_cols)
        .join(histograms, group_cols, "left")
        .join(reports["price_moments"].select(*group_cols, "skewness"), group_cols)
        .select(*group_cols, "n", *box_cols, "n_outliers", "histogram", "skewness")
    )


def home_valuations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    homes: str | None = None,
) -> DataFrame:
    """Save the best model fitted on historical sales, score homes, and export the estimates.

    ``homes`` is a path to raw sale files and defaults to the table of raw lines in ``data_dir``.
    A home with null predictors gets a null estimate, and those predictors are listed in
    ``missing_predictors``. If no model can be fitted, both columns are null.
    """
    store = TableStore(spark, output_dir)
    best_name, best_model = _select_best_model(
        appraisal.fit_appraisal_models(
            load_houses(spark, data_dir), appraisal.MODEL_PREDICTORS
        )
    )
    coefficients = store.replace("coefficients", best_model.coefficient_table(spark))

    homes_to_score, key = _load_sales(
        spark, homes or data_dir, delimited=homes is not None
    )
    null_names = (F.when(F.col(name).isNull(), name) for name in best_model.terms[1:])
    missing = (
        F.array_compact(F.array(*null_names).cast("array<string>"))
        if best_name
        else F.lit(None)
    )
    scored = linear.score_from_table(
        homes_to_score, coefficients, "predicted_zestimate"
    ).select(
        key,
        F.lit(best_name).cast("string").alias("model"),
        missing.cast("array<string>").alias("missing_predictors"),
        "predicted_zestimate",
    )
    valuations = store.replace("valuations", scored)
    missing_str = F.array_join("missing_predictors", " ")
    store.export("estimates", valuations.withColumn("missing_predictors", missing_str))
    return valuations


def _load_sales(
    spark: SparkSession, path: str, delimited: bool
) -> tuple[DataFrame, str]:
    """Return parsed sales and the name of the column identifying each source line (ID or text)."""
    loader, key = (read_lines, "line") if delimited else (load_lines, "line_id")
    return parse_sales(loader(spark, str(path)), keep=[key]), key


def _select_best_model(
    models: dict[str, linear.LinearModel],
) -> tuple[str | None, linear.LinearModel]:
    best_name = linear.best_by_adjusted_r2(models)
    return best_name, (
        models[best_name]
        if best_name
        else linear.LinearModel(APPRAISAL, 0, (linear.INTERCEPT,))
    )

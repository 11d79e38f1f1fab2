"""Test operators on small inputs with known results, focusing on degenerate cases."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from statloom.operators import (
    aggregates,
    correlation,
    descriptive,
    distributions,
    metrics,
    profiling,
    reshape,
    series,
    significance,
)
from statloom.operators.encoding import FeatureEncoding
from statloom.operators.scaling import min_max_scale
from statloom.plans.inventory.columns import MODELLING_TABLES, modelling_column_profile
from tests.support import assert_same_rows, read_pandas


@pytest.fixture
def flat(table):
    """Return a DataFrame with constant, single-observation, all-null and increasing columns."""
    rows = [(0.1, 5.0 if i == 0 else None, None, i) for i in range(30)]
    return table(
        "same double, one double, none double, rising double", rows
    ).repartition(4)


def test_strict_and_decimal_means(table):
    groups = {
        "gap": [10, None, 20],
        "half": [0.01, 0.02],
        "negative": [-0.01, -0.02],
        "large": [1e13],
        "huge": [1e40, 1],
    }
    df = table(
        "g string, x double", [(g, x) for g, values in groups.items() for x in values]
    )
    actual = df.groupBy("g").agg(
        aggregates.strict_mean("x"), aggregates.decimal_mean("x")
    )
    expected = [
        ("gap", None, Decimal("15.00")),
        ("half", 0.015, Decimal("0.02")),
        ("negative", -0.015, Decimal("-0.02")),
        ("large", 1e13, None),
        ("huge", 5e39, None),
    ]
    assert_same_rows(actual, expected)


def test_class_means_exclude_rows_with_null_class(table):
    df = table(
        "c string, x double", [("a", 10), ("a", 20), ("b", 60), ("b", None), (None, 99)]
    )
    expected = [(False, "a", 2, 15.0), (False, "b", 2, 60.0), (True, None, 4, 30.0)]
    assert_same_rows(aggregates.class_means(df, "c", "x"), expected)
    assert aggregates.class_means(df.where("c IS NULL"), "c", "x").isEmpty()


def test_mode_tie_resolves_to_first_level(table):
    actual = aggregates.frequencies_with_mode(
        table("c string", zip([*"baba", None])), "c"
    )
    assert_same_rows(actual, [("a", 2, True), ("b", 2, False)])


def test_sample_skewness_and_kurtosis(table):
    row = descriptive.moments(table("x int", zip([1, 2, 3, 10])), ["x"]).first()
    assert (row.skewness, row.kurtosis) == pytest.approx((1.763633, 3.228))


def test_moments_on_degenerate_columns(flat):
    expected = [
        ("same", 30, 3.0, 0.1, 0.3, 0.0, 0.0, 0.0, 0.0, 0.0, None, None),
        ("one", 1, 5.0, 5.0, 25.0, 0.0, *[None] * 6),
        ("none", 0, *[None] * 10),
    ]
    assert_same_rows(descriptive.moments(flat, ["same", "one", "none"]), expected)


def test_significance_on_degenerate_columns(flat):
    columns = ["same", "one", "none"]
    expected_location = [
        ("same", 5, 30, None, None, 30, -15.0, -232.5),
        ("one", 5, 1, None, None, 0, 0.0, 0.0),
        ("none", 5, 0, None, None, 0, 0.0, 0.0),
    ]
    assert_same_rows(significance.location_tests(flat, columns, [5]), expected_location)
    expected_normality = [
        (name, n, None, None, None) for name, n in zip(columns, (30, 1, 0))
    ]
    assert_same_rows(significance.normality_tests(flat, columns), expected_normality)


def test_trend_lines_and_correlations_on_degenerate_columns(flat):
    stat_columns = ["r", "r2", "slope", "intercept"]
    horizontal_fit = correlation.trend_lines(flat, "rising", "same").select(
        stat_columns
    )
    assert tuple(horizontal_fit.first()) == (None, None, 0, 0.1)
    assert set(
        correlation.trend_lines(flat, "same", "rising").select(stat_columns).first()
    ) == {None}
    anticorrelated_df = flat.withColumn("falling", F.expr("-rising / 3"))
    ranked = correlation.rank_correlations(
        anticorrelated_df, ["same", "one", "none", "falling"], "rising"
    )
    expected = [
        ("falling", 30, -1.0, 0.0, 1),
        ("none", 0, None, None, 2),
        ("one", 1, None, None, 3),
        ("same", 30, None, None, 4),
    ]
    assert_same_rows(ranked, expected)


@pytest.mark.parametrize("name", ["same", "one", "none"])
def test_density_estimates_are_empty_for_degenerate_columns(flat, name):
    assert distributions.density_histogram(flat, name).isEmpty()
    assert distributions.kernel_density(flat, name).isEmpty()


def test_grouped_statistics_match_single_group_statistics(table):
    rows = [
        (g, (i * i * step) % 17) for g, step in (("a", 1), (None, 3)) for i in range(25)
    ]
    df = table("g string, x double", rows).selectExpr("*", "-x AS id")
    extremes = partial(descriptive.extreme_values, key="id")
    for describe in (
        descriptive.numeric_summary,
        significance.normality_tests,
        extremes,
    ):
        grouped = describe(df, ["x"], by=["g"]).where("g IS NULL").drop("g")
        assert_same_rows(grouped, describe(df.where("g IS NULL"), ["x"]).collect())


def test_histogram_edges(table):
    df = table(
        "g string, x double", [*zip("aaaaa", [-1, 0, 50, 100, 101]), ("outside", 500)]
    )
    actual = distributions.histogram(df, "x", distributions.Bins(0, 100, 2), ["g"])
    expected = [("a", 1, 1), ("a", 2, 2), ("outside", 1, 0), ("outside", 2, 0)]
    assert_same_rows(actual.select("g", "bin", "n"), expected)


def test_histogram_bins_include_lower_edge(table):
    bins = distributions.Bins(-0.7, 2.3, 30)
    edges = table("x double", [(bins.lowest + i * bins.width,) for i in range(30)])
    assert {row.n for row in distributions.histogram(edges, "x", bins).collect()} == {1}


def test_value_on_box_plot_fence_is_not_an_outlier(table):
    df = table("x double", zip([-1.5, 2, 3, 4, 7, None]))
    assert_same_rows(
        distributions.box_plots(df, "x"), [(5, 2.0, 2.0, 3.0, 4.0, 7.0, 1)]
    )


def test_min_max_scaling(flat):
    scaled = min_max_scale(flat, flat.columns, fit_on=flat.where("rising <= 10"))
    assert_same_rows(scaled, [(None, None, None, i / 10) for i in range(30)])


def test_prices_and_yields(table):
    rows = [(1, 2, -0.02), (1, 1, 0.01), (1, 1, 0.01), (1, 0, 9.0), (2, 0, 1.0)]
    returns = table("s int, step bigint, log_return double", rows)
    paths = series.compound_prices(returns, ["s"], F.lit(100))
    assert [row.price for row in paths.orderBy("step").collect()] == [100, 101.01, 99]
    assert_same_rows(series.annual_yields(paths, ["s"]), [(1, 2, 100.0, 99.0, -1.2663)])


def test_outcome_rates_and_call_payoffs(table):
    threshold_prices = table("final_price double", zip([100, 150, 151, 99]))
    assert_same_rows(
        series.threshold_rates(threshold_prices, 150, 100), [(4, 1, 1, 0.25, 0.25)]
    )
    underlying_prices = table("final_price double", zip([200, 225, 255, None]))
    assert_same_rows(series.call_payoffs(underlying_prices, 225), [(3, 1, 10.0)])
    unpaired = table(
        "side string, id int, final_price double", [("A", 1, 5), ("B", 2, 4)]
    )
    assert_same_rows(
        series.paired_win_rate(unpaired, "side", "A", "B", "id"), [(0, 0, 0, None)]
    )


def test_classification_reports(table):
    rows = [("a", "a")] * 5 + [("a", "b")] + [("b", "a")] * 3 + [("b", "b")]
    matrix = metrics.confusion_matrix(
        table("y string, p string", rows), "y", "p", "abc"
    )
    ranked = metrics.rank_misclassifications(matrix)
    assert ranked.count() == 9
    expected_errors = [("b", "a", 3, 4, 0.6, 1), ("a", "b", 1, 6, 0.6, 2)]
    assert_same_rows(ranked.where("error_place IS NOT NULL"), expected_errors)
    expected_metrics = [
        ("a", 6, 8, 5, 5 / 8, 5 / 6, 5 / 8 - 5 / 6),
        ("b", 4, 2, 1, 0.5, 0.25, 0.25),
        ("c", 0, 0, 0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(metrics.precision_recall(matrix), expected_metrics)


def test_encoding_handles_unseen_levels_and_round_trips(spark, table):
    train = table("x double, soil int", [(1, 2), (1, 10), (1, 7), (1, 7), (1, None)])
    encoding = FeatureEncoding.fit(train, ["soil", "x"], ["soil"])
    assert encoding.levels == {"soil": ("7", "10", "2")}
    assert FeatureEncoding.from_table(encoding.to_table(spark)) == encoding
    encoded = table("x double, soil int", [(4, 10), (5, 99)]).select(
        encoding.code("soil"),
        encoding.with_indicators(),
        encoding.with_indicators(drop_first=True),
    )
    assert_same_rows(
        encoded, [(1, [0, 1, 0, 4], [1, 0, 4]), (-1, [0, 0, 0, 5], [0, 0, 5])]
    )


def test_profile_treats_signed_zeros_as_equal_and_empty_strings_as_non_null(table):
    df = table("x double, t string", [(0.0, ""), (-0.0, " "), (None, None)])
    expected = [
        ("x", 1, "double", "numeric", 1, 1),
        ("t", 2, "string", "categorical", 1, 2),
    ]
    assert_same_rows(profiling.profile_columns(df), expected)
    empty_profile = profiling.profile_columns(df.limit(0))
    assert_same_rows(empty_profile, [(*row[:4], 0, 0) for row in expected])


def test_modelling_column_profile(spark, awkward_dir):
    actual = (
        modelling_column_profile(spark, awkward_dir)
        .toPandas()
        .set_index(["table_name", "column_name"])
    )
    expected = {
        (name, column): [position, values.isna().sum(), values.nunique()]
        for name in MODELLING_TABLES
        for position, (column, values) in enumerate(
            read_pandas(awkward_dir, name).items(), start=1
        )
    }
    assert actual[["position", "n_null", "n_distinct"]].T.to_dict("list") == expected
    column_types = actual.droplevel(0)[["data_type", "kind"]].T.to_dict("list")
    assert column_types["measured_at"] == ["timestamp", "time"]
    assert column_types["soil_type"] == ["int", "categorical"]
    assert column_types["run_id"] == ["bigint", "id"]
    assert column_types["zpid"] == ["double", "numeric"]


def test_drop_columns_raises_on_unknown_column(flat):
    with pytest.raises(ValueError, match="missing"):
        reshape.drop_columns(flat, ["same", "missing"])

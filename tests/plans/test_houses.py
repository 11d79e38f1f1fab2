"""Tests for house price statistics and regressions against brute-force references."""

from __future__ import annotations

from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from statloom import cli
from statloom.plans import get_reference_sql
from statloom.plans.houses import appraisal, job, loading, prices
from statloom.plans.houses.tables import PRICES
from statloom.sources.delimited import read_delimited
from statloom.sources.store import TableStore
from tests.brute_force import LeastSquares
from tests.support import assert_same_rows, connect, read_pandas, student_t_p_value


@pytest.fixture(scope="module")
def houses(awkward_dir) -> pd.DataFrame:
    df = read_pandas(awkward_dir, "houses")
    return df.assign(
        lastsolddate=(
            pd.to_datetime(df.lastsolddate) - pd.Timestamp("1970-01-01")
        ).dt.days,
        price_per_square_foot=df.lastsoldprice / df.finishedsqft.replace(0, np.nan),
    )


@pytest.fixture(scope="module")
def sales(awkward_dir) -> pd.DataFrame:
    with connect(awkward_dir) as conn:
        return conn.sql(get_reference_sql(loading.typed_sales)).df()


def ranked_candidates(houses: pd.DataFrame) -> list[str]:
    return sorted(
        appraisal.CANDIDATE_PREDICTORS,
        key=lambda name: -abs(houses[name].corr(houses.zestimate)),
    )


def test_location_tests(spark, awkward_dir, houses, small_pieces):
    expected = []
    for name in PRICES:
        for mu0 in prices.HYPOTHESIZED_LOCATIONS:
            x = houses[name].dropna() - mu0
            t, nonzero = x.mean() / x.sem(), x[x != 0]
            m, ranks = len(nonzero), nonzero.abs().rank()
            signed_rank_stat = ranks[nonzero > 0].sum() - m * (m + 1) / 4
            p = round(student_t_p_value(t, len(x) - 1), 4)
            expected.append(
                (
                    name,
                    mu0,
                    len(x),
                    t,
                    p,
                    m,
                    np.sign(nonzero).sum() / 2,
                    signed_rank_stat,
                )
            )
    assert_same_rows(prices.price_location_tests(spark, awkward_dir), expected)


def test_normality_tests(spark, awkward_dir, houses, small_pieces):
    expected = []
    for name in PRICES:
        x = houses[name].dropna().sort_values()
        n, i = len(x), np.arange(1, len(x) + 1)
        p = np.clip(
            x.map(NormalDist(x.mean(), x.std()).cdf).to_numpy(), 1e-12, 1 - 1e-12
        )
        ks = max((i / n - p).max(), (p - (i - 1) / n).max())
        cvm = 1 / (12 * n) + ((p - (2 * i - 1) / (2 * n)) ** 2).sum()
        ad = -n - np.mean((2 * i - 1) * np.log(p) + (2 * n + 1 - 2 * i) * np.log(1 - p))
        expected.append((name, n, ks, cvm, ad))
    assert_same_rows(prices.price_normality_tests(spark, awkward_dir), expected)


def test_normal_probability_plot(spark, awkward_dir, houses, small_pieces):
    z_scores = {
        percent: NormalDist().inv_cdf(percent / 100) for percent in range(1, 100)
    }
    expected = [
        (name, percent, z, x.quantile(percent / 100), x.mean() + z * x.std())
        for name, x in houses[list(PRICES)].items()
        for percent, z in z_scores.items()
    ]
    assert_same_rows(prices.price_normal_qq(spark, awkward_dir), expected)


def test_correlation_ranking(spark, awkward_dir, houses):
    expected = []
    for rank, name in enumerate(ranked_candidates(houses), start=1):
        n = len(houses[[name, "zestimate"]].dropna())
        r = houses[name].corr(houses.zestimate)
        p = student_t_p_value(r * np.sqrt((n - 2) / (1 - r * r)), n - 2)
        expected.append((name, n, r, round(p, 4), rank))
    assert_same_rows(appraisal.correlation_ranking(spark, awkward_dir), expected)


def test_correlations_among_candidates(spark, awkward_dir, houses):
    expected = [
        (a, b, len(houses[[a, b]].dropna()), houses[a].corr(houses[b]))
        for a, b in combinations(appraisal.CANDIDATE_PREDICTORS, 2)
    ]
    assert_same_rows(appraisal.candidate_correlations(spark, awkward_dir), expected)


def test_models_with_top_correlated_predictors(spark, awkward_dir, houses):
    fits = {
        k: LeastSquares(houses, "zestimate", ranked_candidates(houses)[:k])
        for k in (3, 5)
    }
    best_k = max(fits, key=lambda k: fits[k].adj_r2)
    expected = [
        (k, term, i, fit.estimates[i], fit.n, fit.adj_r2, k == best_k)
        for k, fit in fits.items()
        for i, term in enumerate(fit.terms)
    ]
    assert_same_rows(appraisal.top_correlated_models(spark, awkward_dir), expected)


def test_appraisal_coefficients_and_fit_statistics(spark, awkward_dir, houses):
    fits = {
        name: LeastSquares(houses, "zestimate", x)
        for name, x in appraisal.MODEL_PREDICTORS.items()
    }
    coefficients = [
        (name, *row) for name, fit in fits.items() for row in fit.inference()
    ]
    assert_same_rows(appraisal.appraisal_coefficients(spark, awkward_dir), coefficients)
    ranked = sorted(fits, key=lambda name: -fits[name].adj_r2)
    statistics = [
        (name, *fits[name].statistics(), i + 1) for i, name in enumerate(ranked)
    ]
    assert_same_rows(appraisal.appraisal_fit(spark, awkward_dir), statistics)


def test_scores_are_returned_and_exported(spark, awkward_dir, houses, tmp_path):
    fit = LeastSquares(houses, "zestimate", appraisal.MODEL_PREDICTORS["five"])
    scored = houses[["house_id", "zestimate"]].assign(predicted=fit.predict(houses))
    expected = list(scored.replace(np.nan, None).itertuples(index=False))
    assert_same_rows(
        appraisal.estimated_appraisals(spark, awkward_dir, tmp_path), expected
    )
    export_path = TableStore(spark, tmp_path).location("estimates")
    assert_same_rows(read_delimited(spark, export_path), expected)


def test_malformed_lines_are_reported(spark, awkward_dir, tmp_path):
    loading.field_errors(spark, awkward_dir, tmp_path)
    malformed_lines = (
        TableStore(spark, tmp_path)
        .read("unreadable_lines")
        .where("file_name = 'damaged.csv'")
    )
    invalid_fields = {row.line_no: row.invalid for row in malformed_lines.collect()}
    assert sorted(invalid_fields) == [7, 8, 9, 10]
    assert invalid_fields[8] == ["bedrooms", "finishedsqft", "lastsolddate"]


def test_study_scores_new_houses_with_best_model(spark, awkward_dir, sales, tmp_path):
    fits = {
        name: LeastSquares(sales, "zestimate", x)
        for name, x in appraisal.MODEL_PREDICTORS.items()
    }
    best = max(fits, key=lambda name: fits[name].adj_r2)
    columns = [field.split()[0] for field in job.NEW_HOUSE_SCHEMA.split(",")]
    estimates = fits[best].predict(pd.DataFrame(job.NEW_HOUSES, columns=columns))
    expected = [
        (i + 1, best, fits[best].n, fits[best].adj_r2, y)
        for i, y in enumerate(estimates)
    ]

    assert_same_rows(job.house_price_study(spark, awkward_dir, tmp_path), expected)
    store = TableStore(spark, tmp_path)
    assert_same_rows(read_delimited(spark, store.location("estimates")), expected)
    assert store.read("house_prices").count() == len(sales)
    assert "address" not in store.read("house_prices").columns
    assert_distribution_reports(store, sales)


def test_study_scores_new_houses_from_csv(spark, awkward_dir, tmp_path):
    lines = read_pandas(awkward_dir, "house_lines").query("line_no > 1").line.dropna()
    (tmp_path / "sales.csv").write_text("\n".join(["header", *lines]))
    (tmp_path / "new.csv").write_text(
        "bathrooms,house_no,lastsoldprice,finishedsqft,bedrooms,yearbuilt\n2,7,5e5,900,3,1990"
    )
    options = ["--delimited", "--new-houses", f"{tmp_path}/new.csv"]
    cli.main(["houses", f"{tmp_path}/sales.csv", f"{tmp_path}/out", *options])
    coefficients = dict(
        TableStore(spark, tmp_path / "out").read("coefficients").collect()
    )
    house = pd.read_csv(tmp_path / "new.csv").assign(intercept=1).iloc[0]
    (estimate,) = read_delimited(spark, f"{tmp_path}/out/estimates/current").collect()
    assert estimate.house_no == 7
    assert estimate.predicted_zestimate == pytest.approx(
        sum(house[term] * coef for term, coef in coefficients.items())
    )


def assert_distribution_reports(store: TableStore, sales: pd.DataFrame) -> None:
    def read_report(name: str) -> pd.DataFrame:
        return store.read(f"price_{name}").where("variable = 'zestimate'").toPandas()

    x = sales.set_index("line_id").zestimate.dropna()
    assert list(read_report("histograms").sort_values("bin").n) == list(
        np.histogram(x, 30)[0]
    )
    assert read_report("box_plots")["median"].item() == x.median()
    assert read_report("modes")["mode"].item() == x.mode().min()
    assert read_report("location_tests").query("mu0 == 0").iloc[0, 3] == pytest.approx(
        x.mean() / x.sem()
    )
    median_row = read_report("normal_qq").query("percent == 50")
    assert median_row.normal_quantile.item() == pytest.approx(x.mean())
    highest = read_report("extremes").query("side == 'high'").sort_values("place")
    assert list(highest.value) == list(x.nlargest(5)) == list(x[highest.line_id])


def test_distribution_report_summarizes_both_price_columns(
    spark, awkward_dir, sales, tmp_path
):
    expected = []
    for name in PRICES:
        x = sales[name].dropna()
        q1, median, q3 = np.percentile(x, [25, 50, 75], method="averaged_inverted_cdf")
        inliers = x[x.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        box_stats = x.min(), inliers.min(), q1, median, q3, inliers.max(), x.max()
        expected.append(
            (
                name,
                len(x),
                *box_stats,
                len(x) - len(inliers),
                np.histogram(x, 30)[0].tolist(),
                x.skew(),
            )
        )
    assert_same_rows(
        job.price_distribution_report(spark, awkward_dir, tmp_path), expected
    )
    assert_distribution_reports(TableStore(spark, tmp_path), sales)


def test_home_valuations_use_best_model_trained_on_houses(
    spark, awkward_dir, houses, sales, tmp_path
):
    fits = {
        name: LeastSquares(houses, "zestimate", x)
        for name, x in appraisal.MODEL_PREDICTORS.items()
    }
    best = max(fits, key=lambda name: fits[name].adj_r2)
    null_mask = sales[list(appraisal.MODEL_PREDICTORS[best])].isna()
    expected = [
        (
            line_id,
            best,
            list(null_mask.columns[missing]),
            None if missing.any() else estimate,
        )
        for line_id, missing, estimate in zip(
            sales.line_id, null_mask.to_numpy(), fits[best].predict(sales)
        )
    ]
    for _ in range(2):
        assert_same_rows(job.home_valuations(spark, awkward_dir, tmp_path), expected)
    assert read_delimited(spark, f"{tmp_path}/estimates/current").count() == len(sales)

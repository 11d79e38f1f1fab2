"""Test running totals, quantiles and splits with groups that span many range buckets."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.operators import joins, ordering, quantiles, splits
from statloom.operators.series import compound_prices
from tests.support import assert_same_rows, physical_plan

pytestmark = pytest.mark.usefixtures("small_pieces")

SCHEMA = "id bigint, g string, x double"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return skewed rows with a hot key, a null key, many rare keys, a hot value and some nulls."""
    rng = random.Random(3)
    return [
        (
            3 * i - 500,
            rng.choice(["hot", "hot", None, f"g{rng.randrange(60)}"]),
            rng.choice(
                [7.0, 7.0, None, *(float(rng.randrange(-90, 90)) for _ in range(3))]
            ),
        )
        for i in range(900)
    ]


def test_running_totals(table, rows):
    totals = defaultdict(float)
    counts = defaultdict(int)
    expected = []
    last_keys = {group: key for key, group, _ in rows}
    for key, group, x in rows:
        totals[group] += x or 0
        counts[group] += 1
        expected.append(
            (key, group, x, totals[group], counts[group], key == last_keys[group])
        )
    df = table(SCHEMA, rows).repartition(5)
    actual = ordering.running_totals(
        df, ["id"], {"total": "x", "n": "1"}, ["g"], mark_last="last"
    )
    assert_same_rows(actual, expected)


def test_running_totals_are_independent_of_bucket_boundaries(table, rows):
    df = table(SCHEMA, rows)
    subset_df = df.filter("x > 60")
    expected = subset_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY g ORDER BY id)"
    ).collect()
    for boundary_df in (df, df.filter("g = 'hot'"), df.limit(0)):
        actual = ordering.running_totals(
            subset_df, ["id"], {"n": "1"}, ["g"], keys_like=boundary_df
        )
        assert_same_rows(actual, expected)


def test_row_numbers_with_mixed_sort_directions(table, rows):
    sorted_rows = sorted(
        rows, key=lambda r: (r[1] or "", r[2] is None, -(r[2] or 0), r[0])
    )
    actual = ordering.number_rows(
        table(SCHEMA, rows), ["g", ordering.descending_sort_key("x"), "id"], "n"
    )
    assert_same_rows(actual, [(*row, n) for n, row in enumerate(sorted_rows, start=1)])


def test_skewed_group_is_split_across_range_buckets(spark):
    df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, -1, id % 500) AS g")
    bucket_sizes = (
        ordering.assign_range_buckets(df, ["g"], ["id"]).groupBy("g", "_piece").count()
    )
    assert bucket_sizes.agg(F.max("count")).first()[0] < 60_000 / 15


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, 3], ids=["broadcast", "shuffle"]
)
@pytest.mark.parametrize(
    ("method", "numpy_method"),
    [("interpolated", "linear"), ("averaged", "averaged_inverted_cdf")],
)
def test_exact_quantiles(
    table, rows, monkeypatch, broadcast_rows, method, numpy_method
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    percentiles = [0, 12.5, 25, 50, 75, 100]
    groups = defaultdict(list)
    for _, group, x in rows:
        if x is not None:
            groups[group].append(x)
    expected = [
        (
            group,
            len(values),
            np.percentile(values, percentiles, method=numpy_method).tolist(),
        )
        for group, values in groups.items()
    ]
    actual = quantiles.exact_quantiles(
        table(SCHEMA, rows), "x", percentiles, ["g"], method
    )
    assert_same_rows(actual, expected)


def test_interpolated_and_averaged_quantiles_differ(table):
    df = table("x int", zip([1, 2, 3, 10]))
    assert quantiles.exact_quantiles(df, "x", [25]).first().quantiles == [1.75]
    assert quantiles.exact_quantiles(
        df, "x", [25], method="averaged"
    ).first().quantiles == [1.5]
    assert quantiles.exact_quantiles(df.limit(0), "x", [25]).isEmpty()


def test_infinite_value_does_not_affect_other_quantiles(table):
    df = table("x double", zip([1, 2, np.inf]))
    assert quantiles.exact_quantiles(df, "x", [25, 50, 100]).first().quantiles == [
        1.5,
        2,
        np.inf,
    ]


@pytest.mark.parametrize(
    ("size", "fraction", "training"),
    [(15, 0.7, 10), (15, 0.85, 12), (90, 0.7, 63), (1, 0.85, 0)],
)
def test_splits_have_exact_sizes(spark, size, fraction, training):
    df = spark.range(size)
    expected = [("train", training), ("test", size - training)]
    assert_same_rows(
        splits.split_sizes(splits.split_exact(df, "id", fraction)), expected
    )
    train, _ = splits.train_and_test(splits.split_ordered(df, "id", fraction))
    assert sorted(row.id for row in train.collect()) == list(range(training))


def test_random_split_is_deterministic_per_key_and_seed(spark):
    full_split = dict(splits.split_random(spark.range(200), "id", 0.8).collect())
    subset_split = dict(
        splits.split_random(spark.range(50, 90).repartition(3), "id", 0.8).collect()
    )
    assert subset_split.items() <= full_split.items()
    assert full_split != dict(
        splits.split_random(spark.range(200), "id", 0.8, seed=2).collect()
    )


def test_compounding_short_series_takes_one_scan_and_one_shuffle(spark):
    returns = spark.range(200_000).selectExpr(
        "id div 20 AS s", "id % 20 AS step", "0.1D AS log_return"
    )
    plan = physical_plan(compound_prices(returns, ["s"], F.lit(1.0)))
    plan_tree = plan.split("== Physical Plan ==")[1]
    assert (plan_tree.count("Exchange"), plan_tree.count("Range")) == (1, 1)

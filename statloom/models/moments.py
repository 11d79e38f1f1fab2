"""Sufficient statistics for least squares and PCA: column means and centred cross products."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from statloom.functions.sql import quoted, sql_double
from statloom.operators.reshape import drop_null_rows, summarize
from statloom.runtime import collect_at_most

MAX_LEVEL_COMBINATIONS = 50_000
MAX_TERMS = 4_096


@dataclass(frozen=True)
class Moments:
    """The row count, ``means`` and centred cross ``products`` of a set of model terms.

    A term is a numeric column or an indicator such as 'smoker=yes'. ``terms`` maps each column to
    its terms, in the same order as the arrays.
    """

    n: int
    terms: Mapping[str, Sequence[str]]
    means: np.ndarray
    products: np.ndarray

    def terms_of(self, columns: Sequence[str]) -> dict[str, int]:
        """Map each term of ``columns`` to its index in ``means`` and ``products``."""
        all_terms = (term for terms in self.terms.values() for term in terms)
        term_indices = {term: i for i, term in enumerate(all_terms)}
        return {
            term: term_indices[term]
            for column in columns
            for term in self.terms[column]
        }


def group_moments(
    df: DataFrame, numbers: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``means`` and centred cross ``products`` of the ``numbers`` columns per group.

    ``products`` is the upper triangle in row-major order. It uses Spark's one-pass covariance,
    which is numerically stable for values far from zero. Rows with a null in any of the
    ``numbers`` columns are dropped.
    """
    columns = [f"double({quoted(name)})" for name in numbers]
    means = ", ".join(f"if(min({x}) < max({x}), avg({x}), min({x}))" for x in columns)
    products = ", ".join(
        f"if(min({x}) < max({x}) AND min({y}) < max({y}), covar_pop({x}, {y}) * count(*), 0)"
        for x, y in combinations_with_replacement(columns, 2)
    )
    non_null_df = drop_null_rows(df, numbers)
    moments_df = summarize(
        non_null_df,
        group_cols,
        n="count(*)",
        means=f"array({means})",
        products=f"array({products})",
    )
    return moments_df.filter("n > 0")


def table_moments(
    df: DataFrame,
    numbers: Sequence[str],
    categories: Sequence[str] = (),
    max_combinations: int = MAX_LEVEL_COMBINATIONS,
    max_terms: int = MAX_TERMS,
) -> Moments:
    """Compute the moments of ``numbers`` and one-hot encoded ``categories`` (first level dropped).

    Indicators are constant within a combination of levels, so Spark aggregates only the numeric
    columns per combination, and the indicator products are derived from that small result.

    Raise an error if there are more than ``max_combinations`` combinations or ``max_terms`` terms.
    """
    selected_df = df.select(
        *numbers, *(F.col(name).cast("string") for name in categories)
    )
    non_null_df = drop_null_rows(selected_df, selected_df.columns)
    shifts, groups = _sums_per_level_combination(
        non_null_df, numbers, categories, max_combinations
    )
    levels = {
        name: sorted({group[name] for group in groups})[1:] for name in categories
    }
    indicators = [(name, level) for name in categories for level in levels[name]]
    num_numeric = len(numbers)
    num_terms = len(numbers) + len(indicators)
    if num_terms > max_terms:
        raise ValueError(f"more than {max_terms:,} model terms")

    n = sum(group["_n"] for group in groups)
    sums = np.zeros(num_terms)
    products = np.zeros((num_terms, num_terms))
    for group in groups:
        active_indices = [
            num_numeric + i
            for i, (name, level) in enumerate(indicators)
            if group[name] == level
        ]
        group_sums = np.zeros(num_terms)
        group_sums[:num_numeric], group_sums[active_indices] = (
            group["_sums"],
            group["_n"],
        )
        sums += group_sums
        products[np.triu_indices(num_numeric)] += group["_products"]
        products[:, active_indices] += group_sums[:, None]
    means = sums / max(n, 1)
    centred_products = (
        np.triu(products) + np.triu(products, 1).T - np.outer(sums, means)
    )
    means[:num_numeric] += shifts

    terms = {name: [name] for name in numbers}
    terms.update(
        {name: [f"{name}={level}" for level in levels[name]] for name in categories}
    )
    return Moments(n, terms, means, centred_products)


def _sums_per_level_combination(
    df: DataFrame,
    numbers: Sequence[str],
    categories: Sequence[str],
    max_combinations: int,
) -> tuple[np.ndarray, list[Row]]:
    """Return column shifts and the count, shifted sums and cross products per level combination.

    Plain sums are many times faster than dozens of running covariances. They are just as accurate
    when each column is shifted by a typical value, and are exactly zero for a constant column.
    """
    columns = [f"double({quoted(name)})" for name in numbers]
    # Cast to single precision to drop the mean's trailing digits, which depend on row order.
    shift_exprs = (
        f"zeroifnull(min({x}) + if(min({x}) < max({x}), float(avg({x}) - min({x})), 0))"
        for x in columns
    )
    shifts = np.array(df.selectExpr(*shift_exprs).first())
    shifted_cols = [f"({x} - {sql_double(shift)})" for x, shift in zip(columns, shifts)]
    pairs = combinations_with_replacement(shifted_cols, 2)
    sums_df = summarize(
        df,
        categories,
        _n="count(*)",
        _sums=f"array({', '.join(f'sum({x})' for x in shifted_cols)})",
        _products=f"array({', '.join(f'sum({x} * {y})' for x, y in pairs)})",
    )
    groups = collect_at_most(
        sums_df.filter("_n > 0"), max_combinations, "combinations of levels"
    )
    return shifts, sorted(groups)

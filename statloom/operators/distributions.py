"""Aggregations for histograms, density curves, box plots and scatter plots."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.sql import sql_double
from statloom.operators.descriptive import summary_stats, numeric_summary
from statloom.operators.joins import join_aggregates
from statloom.operators.quantiles import QUARTILES, quantile_columns
from statloom.operators.reshape import drop_null_rows, unpivot_numeric, summarize
from statloom.sources.tables import literal_table

WHISKER_IQR_MULTIPLIER = 1.5

# KDE binning resolution (cells per bandwidth) and kernel truncation radius (in bandwidths).
# Together these approximations introduce an error of less than 0.1% of the curve's height.
_CELLS_PER_BANDWIDTH = 128
_KERNEL_CUTOFF = 9


@dataclass(frozen=True)
class Bins:
    """``count`` equal-width, left-closed bins. The last bin also includes ``highest``."""

    lowest: float
    highest: float
    count: int

    @property
    def width(self) -> float:
        return (self.highest - self.lowest) / self.count

    def edge(self, index: Column) -> Column:
        """Return the upper edge of bin ``index``, which is also the lower edge of the next bin."""
        inner_edge = self.lowest + index * self.width
        return F.when(index >= self.count, float(self.highest)).otherwise(inner_edge)

    def locate(self, value: Column) -> Column:
        """Return the 1-based bin index of an in-range value.

        The index is checked against the bin edges to correct floating-point error in the division.
        """
        approx = F.floor((value - self.lowest) / self.width).cast("int")
        lower, upper = (
            (value >= self.edge(index)).cast("int") for index in (approx, approx + 1)
        )
        return F.least(approx + lower + upper, F.lit(self.count))


def histogram(
    df: DataFrame, value: str, bins: Bins, by: Sequence[str] = ()
) -> DataFrame:
    """Return the edges and count ``n`` of every ``bin`` per group, including empty bins."""
    in_range = F.col(value).between(bins.lowest, bins.highest)
    # Out-of-range values go to bin 0, which is not returned but keeps their group in the result.
    bin_expr = F.when(in_range, bins.locate(F.col(value))).otherwise(0).alias("bin")
    counts = df.groupBy(*by, bin_expr).count()
    groups = counts.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("_counts")
    )
    bin_index = F.col("bin")
    return groups.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(bins.count)))
    ).select(
        *by,
        "bin",
        bins.edge(bin_index - 1).alias("lower_edge"),
        bins.edge(bin_index).alias("upper_edge"),
        F.coalesce(F.try_element_at("_counts", bin_index), F.lit(0)).alias("n"),
    )


def density_histogram(df: DataFrame, value: str, bin_count: int = 30) -> DataFrame:
    """Return a histogram over the data range, normalised to unit area, with the ``mean``.

    The result is empty if there are fewer than two distinct values.
    """
    stats = summary_stats(df, [value]).first()
    has_range = stats.n > 0 and stats.minimum < stats.maximum
    bins = (
        Bins(stats.minimum, stats.maximum, bin_count)
        if has_range
        else Bins(0, 1, bin_count)
    )
    return (
        histogram(df, value, bins)
        .withColumn("density", F.try_divide("n", F.lit(stats.n * bins.width)))
        .withColumn("mean", F.lit(stats.mean).cast("double"))
        .filter(F.lit(has_range))
    )


def kernel_density(df: DataFrame, value: str, num_points: int = 512) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate at evenly spaced points from min to max.

    The bandwidth follows Silverman's (1986) rule; if it is 0, the result is empty. Values are
    binned into narrow cells first, so the cost of kernel evaluation does not grow with row count.
    """
    spark = df.sparkSession
    stats = numeric_summary(df, [value]).first()
    scale = min(stats.sd, (stats.q3 - stats.q1) / 1.34) if stats.n > 1 else 0.0
    if scale == 0:
        return literal_table(
            spark, [], "point int, x double, bandwidth double, density double"
        )
    bandwidth = 0.9 * scale * stats.n**-0.2
    grid = Bins(stats.minimum, stats.maximum, num_points - 1)

    x = F.col(value)
    cell = F.rint((x - stats.median) * (_CELLS_PER_BANDWIDTH / bandwidth))
    cells = (
        df.filter(x.isNotNull())
        .groupBy(cell)
        .agg(F.count(x), F.avg(x))
        .toDF("cell", "n", "at")
    )
    # Each cell contributes only to grid points within the cutoff radius. A union with zero weights
    # ensures that every grid point appears in the result.
    nearest = f"int(rint((at - {sql_double(grid.lowest)}) / {sql_double(grid.width)}))"
    radius = math.ceil(min(_KERNEL_CUTOFF * bandwidth / grid.width, num_points))
    steps = f"sequence(greatest({nearest} - {radius}, 0), least({nearest} + {radius}, {grid.count}))"
    z = (grid.edge(F.col("step")) - F.col("at")) / bandwidth
    weights = cells.selectExpr("*", f"explode({steps}) AS step").select(
        "step", (F.col("n") * F.exp(-z * z / 2)).alias("weight")
    )
    zero_weights = spark.sql(
        f"SELECT explode(sequence(0, {grid.count})) AS step, 0D AS weight"
    )
    curve = summarize(weights.unionByName(zero_weights), ["step"], weight="sum(weight)")
    return curve.select(
        (F.col("step") + 1).alias("point"),
        grid.edge(F.col("step")).alias("x"),
        F.lit(bandwidth).alias("bandwidth"),
        (F.col("weight") / (stats.n * bandwidth * math.sqrt(2 * math.pi))).alias(
            "density"
        ),
    )


def flag_outliers(
    df: DataFrame, value: str, by: Sequence[str] = (), method: str = "interpolated"
) -> DataFrame:
    """Return rows with a non-null value, adding group quartiles and the outlier flag ``side``.

    ``side`` is 'low' below ``q1 - 1.5 * IQR``, 'high' above ``q3 + 1.5 * IQR`` and otherwise null.
    For ``method``, see :func:`~statloom.operators.quantiles.exact_quantiles`.
    """
    quartiles = quantile_columns(df, value, QUARTILES, by, method).drop("n")
    q1, q3, x = F.col("q1"), F.col("q3"), F.col(value)
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    side = F.when(x < q1 - fence_offset, "low").when(x > q3 + fence_offset, "high")
    return join_aggregates(df.filter(x.isNotNull()), quartiles, by).withColumn(
        "side", side
    )


def box_plots(
    df: DataFrame, value: str, by: Sequence[str] = (), method: str = "interpolated"
) -> DataFrame:
    """Return the quartiles, whiskers (min and max non-outliers) and outlier count per group."""
    inlier_value = F.when(F.col("side").isNull(), F.col(value))
    stats = (
        flag_outliers(df.select(*by, value), value, by, method)
        .groupBy(*by, *QUARTILES)
        .agg(
            F.count("*").alias("n"),
            F.min(inlier_value).alias("lower_whisker"),
            F.max(inlier_value).alias("upper_whisker"),
            F.count("side").alias("n_outliers"),
        )
    )
    return stats.select(
        *by, "n", "lower_whisker", *QUARTILES, "upper_whisker", "n_outliers"
    )


def scatter_grids(
    df: DataFrame, columns: Sequence[str], target: str, cells: int = 50
) -> DataFrame:
    """Compute a 2D histogram of each column against ``target``, with ``cells`` bins per axis.

    Axis ranges are computed separately for each plot. Empty cells are omitted.
    """
    with_target = df.withColumn("_y", F.col(target).cast("double")).filter(
        F.col("_y").isNotNull()
    )
    points = unpivot_numeric(with_target, columns, keep=["_y"])
    axes = {"x_cell": F.col("value"), "y_cell": F.col("_y")}
    axis_bounds = points.groupBy("variable").agg(
        *(
            F.array(F.min(axis), F.max(axis)).alias(f"{name}_span")
            for name, axis in axes.items()
        )
    )

    def get_cell_index(name: str) -> Column:
        bounds = F.col(f"{name}_span")
        return _grid_cell(axes[name], bounds[0], bounds[1], cells).alias(name)

    joined = join_aggregates(points, axis_bounds, ["variable"])
    return joined.groupBy("variable", *map(get_cell_index, axes)).agg(
        F.count("*").alias("n")
    )


def scatter_with_trend(df: DataFrame, x: str, y: str, cells: int = 50) -> DataFrame:
    """Bin one column pair as in :func:`scatter_grids`, adding cell midpoints and ``trend``.

    ``trend`` is the least-squares fit over all points, evaluated at the cell's midpoint. It is null
    if ``x`` is constant.
    """
    points = drop_null_rows(df, [x, y]).select(F.col(x).alias("x"), F.col(y).alias("y"))
    stats = points.selectExpr(
        *(f"{agg}({axis}) AS {agg}_{axis}" for axis in "xy" for agg in ("min", "max")),
        "if(min(x) < max(x), regr_slope(y, x), NULL) AS slope",
        "avg(x) AS mean_x",
        "avg(y) AS mean_y",
    )
    cell_indices = (
        _grid_cell(F.col(a), F.col(f"min_{a}"), F.col(f"max_{a}"), cells).alias(
            f"{a}_cell"
        )
        for a in "xy"
    )
    counts = (
        join_aggregates(points, stats, [])
        .groupBy(*cell_indices, *stats.columns)
        .count()
    )
    return counts.selectExpr(
        "x_cell",
        "y_cell",
        *(
            f"min_{a} + ({a}_cell + 0.5D) * (max_{a} - min_{a}) / {cells} AS {a}_mid"
            for a in "xy"
        ),
        "count AS n",
        "mean_y + slope * (x_mid - mean_x) AS trend",
    )


def _grid_cell(
    value: Column, min_value: Column, max_value: Column, cells: int
) -> Column:
    index = F.floor(F.try_divide(cells * (value - min_value), max_value - min_value))
    return F.least(F.coalesce(index, F.lit(0)), F.lit(cells - 1)).cast("int")

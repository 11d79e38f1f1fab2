"""Exploratory data analysis of the motor readings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from statloom.operators import distributions
from statloom.operators.aggregates import frequencies_with_mode
from statloom.operators.correlation import trend_lines
from statloom.operators.descriptive import numeric_summary
from statloom.plans.motor.tables import TEMPERATURE, YOKE, load_readings

SPEED = "motor_speed"


@dataclass(frozen=True)
class DescriptiveReports:
    """Descriptive reports for a DataFrame of motor readings."""

    readings: DataFrame

    def reading_summary(self) -> DataFrame:
        """Return min, max, quartiles, mean and standard deviation of magnet temperature and speed."""
        return numeric_summary(self.readings, [TEMPERATURE, SPEED]).drop("n_missing")

    def yoke_frequencies(self) -> DataFrame:
        """Return the frequency of each yoke state, along with the mode."""
        return frequencies_with_mode(self.readings, YOKE)

    def speed_trend(self) -> DataFrame:
        """Return the correlation and regression line of magnet temperature against speed."""
        trend = trend_lines(self.readings, SPEED, TEMPERATURE)
        return trend.select("n", "r", "r2", "slope", "intercept")

    def speed_scatter(self) -> DataFrame:
        """Return 2D bin counts of magnet temperature against speed, with fitted trend values."""
        grid = distributions.scatter_with_trend(self.readings, SPEED, TEMPERATURE)
        return grid.withColumnRenamed("trend", "trend_pm")

    def temperature_histogram(self) -> DataFrame:
        """Return a density histogram of magnet temperature, along with the mean."""
        histogram = distributions.density_histogram(self.readings, TEMPERATURE)
        return histogram.withColumnRenamed("mean", "mean_pm")

    def temperature_density(self) -> DataFrame:
        """Return a kernel density estimate of magnet temperature."""
        return distributions.kernel_density(self.readings, TEMPERATURE)

    def temperature_box_plots(self) -> DataFrame:
        """Return box plot statistics of magnet temperature per yoke state, including null."""
        return distributions.box_plots(self.readings, TEMPERATURE, [YOKE])


def reading_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :meth:`DescriptiveReports.reading_summary` on all readings."""
    return DescriptiveReports(load_readings(spark, data_dir)).reading_summary()


def yoke_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :meth:`DescriptiveReports.yoke_frequencies` on all readings."""
    return DescriptiveReports(load_readings(spark, data_dir)).yoke_frequencies()


def speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :meth:`DescriptiveReports.speed_trend` on all readings."""
    return DescriptiveReports(load_readings(spark, data_dir)).speed_trend()


def speed_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :meth:`DescriptiveReports.speed_scatter` on all readings."""
    return DescriptiveReports(load_readings(spark, data_dir)).speed_scatter()


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :meth:`DescriptiveReports.temperature_histogram` on all readings."""
    return DescriptiveReports(load_readings(spark, data_dir)).temperature_histogram()


def temperature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :meth:`DescriptiveReports.temperature_density` on all readings."""
    return DescriptiveReports(load_readings(spark, data_dir)).temperature_density()


def temperature_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :meth:`DescriptiveReports.temperature_box_plots` on all readings."""
    return DescriptiveReports(load_readings(spark, data_dir)).temperature_box_plots()

"""Queries that profile the three training datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roomtide.ml.datasets import DATASETS, Dataset
from roomtide.ml.profiles import DatasetProfile
from roomtide.session import new_run_folder
from roomtide.sources.csv_files import read_csv


def dataset_profile_run(
    spark: SparkSession, folder: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Run the full profiling job, write the data for each chart and return an overview."""
    profile = DatasetProfile(spark, folder, datasets)
    report_dir = profile.write_report(new_run_folder(spark, "profile"))
    return read_csv(spark, f"{report_dir}/overview", profile.overview().schema)


def target_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts, mean, stddev, min, max and exact quartiles of each dataset's target."""
    return DatasetProfile(spark, folder).summary()


def target_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of each dataset's target with 60 equal-width bins."""
    return DatasetProfile(spark, folder).histogram()


def target_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quartiles, whiskers and outliers of each dataset's target."""
    return DatasetProfile(spark, folder).box_stats()


def target_hourly_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's mean target by hour of day."""
    return DatasetProfile(spark, folder).hourly_means()


def target_weekday_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's mean target by day of week, starting with Monday."""
    return DatasetProfile(spark, folder).weekday_means()


def target_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's mean target by month."""
    return DatasetProfile(spark, folder).monthly_means()


def target_hour_day_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's mean target by hour of day and day of week, for a heatmap."""
    return DatasetProfile(spark, folder).hour_by_weekday()


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairwise Pearson correlations of each dataset's numeric columns."""
    return DatasetProfile(spark, folder).correlations()


def top_correlated_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 numeric columns most strongly correlated with each dataset's target."""
    return DatasetProfile(spark, folder).top_correlated()


def weekend_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekday and weekend target histograms per dataset, each with its own 50-bin range."""
    return DatasetProfile(spark, folder).weekend_histograms()

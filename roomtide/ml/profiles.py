"""Exploring the training datasets: the data behind each chart, for all datasets at once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import utc_date, utc_hour
from roomtide.ml.datasets import DATASETS, Dataset, Export, read_exports
from roomtide.ml.features import numeric_columns, time_features
from roomtide.operators import distributions
from roomtide.operators.joins import union_all
from roomtide.operators.latest import top_n_per_key
from roomtide.operators.ordering import quantiles, value_ranks
from roomtide.session import cached, run_in_parallel
from roomtide.sources.csv_files import write_csv
from roomtide.sources.inputs import create_report_df
from roomtide.sources.versions import Versions

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


class DatasetProfile:
    """Figures about some datasets. Every result has a ``dataset`` column and few rows."""

    def __init__(
        self, spark: SparkSession, folder: str, datasets: Sequence[Dataset] = DATASETS
    ) -> None:
        self.spark = spark
        self.names = [dataset.name for dataset in datasets]
        self.exports = read_exports(spark, folder, datasets)
        self.targets = union_all(
            export.rows.select(
                "dataset",
                "ts",
                "is_weekend",
                F.col(export.target).cast("double").alias("target"),
            )
            for export in self.exports
        )

    def write_report(self, folder: str) -> str:
        """Write every table as CSV into a new version below ``folder``, and return its path."""
        with cached(self.targets), Versions(self.spark, folder).new() as version:

            def write(*tables: Callable[[], DataFrame]) -> None:
                for table in tables:
                    write_csv(table(), f"{version.path}/{table.__name__}")

            run_in_parallel(
                self.spark,
                partial(write, self.summary, self.box_stats),
                partial(write, self.overview, self.histogram, self.weekend_histograms),
                partial(write, self.hourly_means, self.weekday_means),
                partial(write, self.monthly_means, self.hour_by_weekday),
                partial(write, self.correlations),
                partial(write, self.top_correlated),
            )
        return version.path

    def overview(self) -> DataFrame:
        """Each dataset's size, time span, and the mean and deviation of its target."""
        return self.targets.groupBy("dataset").agg(
            F.count("*").alias("row_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.avg("target").alias("target_mean"),
            F.stddev_samp("target").alias("target_stddev"),
        )

    def summary(self) -> DataFrame:
        """Counts, moments, extremes and exact quartiles of the target, to four decimals."""
        moments = self.targets.groupBy("dataset").agg(
            F.count("*").alias("total_rows"),
            F.count("target").alias("value_count"),
            F.avg("target").alias("mean_value"),
            F.stddev_samp("target").alias("stddev_value"),
            F.min("target").alias("min_value"),
            F.max("target").alias("max_value"),
        )
        shares = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
        quartiles = quantiles(self._ranks, ["dataset"], "target", shares)
        figures = ["mean_value", "stddev_value", "min_value", *shares, "max_value"]
        return moments.join(quartiles, "dataset", "left").select(
            "dataset",
            "total_rows",
            (F.col("total_rows") - F.col("value_count")).alias("missing_count"),
            "value_count",
            *[F.round(name, 4).alias(name) for name in figures],
        )

    def histogram(self, bins: int = 60) -> DataFrame:
        """The target's distribution in bins of equal width."""
        return distributions.histogram(self.targets, ["dataset"], "target", bins).drop(
            "group_mean"
        )

    def weekend_histograms(self, bins: int = 50) -> DataFrame:
        """The target's distribution on weekdays and on weekends, each over its own range."""
        flagged = self.targets.filter(F.col("is_weekend").isin(0, 1))
        return distributions.histogram(
            flagged, ["dataset", "is_weekend"], "target", bins
        )

    def box_stats(self) -> DataFrame:
        """The target's quartiles, whiskers and outliers."""
        return distributions.box_stats(self._ranks, ["dataset"], "target")

    def hourly_means(self) -> DataFrame:
        """The mean target by UTC hour of day."""
        return self._means_by(utc_hour("ts").alias("hour"))

    def monthly_means(self) -> DataFrame:
        """The mean target by calendar month; months without rows are absent."""
        return self._means_by(F.trunc(utc_date("ts"), "month").alias("month_start"))

    def weekday_means(self) -> DataFrame:
        """The mean target on each of the seven days of the week, Monday first."""
        week = create_report_df(
            self.spark,
            [(name, *day) for name in self.names for day in enumerate(DAY_NAMES)],
            "dataset string, day_of_week int, day_name string",
        )
        means = self._means_by(F.weekday(utc_date("ts")).alias("day_of_week"))
        key = ["dataset", "day_of_week"]
        return week.join(means, key, "left").fillna({"value_count": 0}).orderBy(key)

    def hour_by_weekday(self) -> DataFrame:
        """The mean target with a row per hour of day and a column per day of the week."""
        means = [
            F.avg(F.when(F.col("day_of_week") == number, F.col("target"))).alias(
                day.lower()
            )
            for number, day in enumerate(DAY_NAMES)
        ]
        return (
            self.targets.dropna(subset=["ts", "target"])
            .withColumn("day_of_week", F.weekday(utc_date("ts")))
            .groupBy("dataset", utc_hour("ts").alias("hour"))
            .agg(*means)
        )

    def correlations(self) -> DataFrame:
        """The correlation of every two numeric columns, hour, month and year included."""
        features = time_features()
        calendar = {name: features[name] for name in ("hour", "month", "year")}

        def of(export: Export) -> DataFrame:
            rows = export.rows.withColumns(calendar)
            pairs = list(combinations(sorted(numeric_columns(rows)), 2))
            return distributions.correlations(rows, ["dataset"], pairs)

        return union_all(map(of, self.exports))

    def top_correlated(self, count: int = 15) -> DataFrame:
        """The target, then the numeric and time columns most strongly correlated with it."""

        def of(export: Export) -> DataFrame:
            rows = export.rows.withColumns(time_features())
            pairs = [(name, export.target) for name in numeric_columns(rows)]
            return distributions.correlations(rows, ["dataset"], pairs)

        # Columns that are multiples of each other must tie, whatever their last bits say.
        strength = F.round(F.abs("correlation"), 12)
        order = [
            F.col("column_a") != F.col("column_b"),
            strength.desc_nulls_last(),
            "column_a",
        ]
        candidates = union_all(map(of, self.exports))
        return top_n_per_key(candidates, ["dataset"], order, count).select(
            "dataset", "seq", F.col("column_a").alias("column_name"), "correlation"
        )

    @cached_property
    def _ranks(self) -> DataFrame:
        return value_ranks(self.targets, ["dataset"], "target")

    def _means_by(self, period: Column) -> DataFrame:
        return (
            self.targets.filter(F.col("ts").isNotNull())
            .groupBy("dataset", period)
            .agg(
                F.avg("target").alias("mean_value"),
                F.count("target").alias("value_count"),
            )
        )

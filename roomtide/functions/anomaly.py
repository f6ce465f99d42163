"""Threshold-based anomaly detection on window averages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtide.functions.values import first_matching_label


@dataclass(frozen=True)
class AnomalyThreshold:
    """A rule that flags a mean strictly ``above`` or ``below`` the threshold as ``anomaly_type``."""

    sensor_type: str
    side: str
    threshold: float
    anomaly_type: str

    def __post_init__(self) -> None:
        if self.side not in ("above", "below"):
            raise ValueError(f"a limit's side is 'above' or 'below', not {self.side!r}")


# Units by sensor type: degrees Celsius, percent, hectopascals, vibration level and headcount.
DEFAULT_THRESHOLDS = (
    AnomalyThreshold("temperature", "above", 30.0, "TEMP_HIGH"),
    AnomalyThreshold("temperature", "below", 16.0, "TEMP_LOW"),
    AnomalyThreshold("humidity", "above", 90.0, "HUMIDITY_HIGH"),
    AnomalyThreshold("humidity", "below", 15.0, "HUMIDITY_LOW"),
    AnomalyThreshold("pressure", "above", 1040.0, "PRESSURE_HIGH"),
    AnomalyThreshold("pressure", "below", 985.0, "PRESSURE_LOW"),
    AnomalyThreshold("vibration", "above", 15.0, "VIBRATION_SPIKE"),
    AnomalyThreshold("occupancy", "above", 120.0, "OVERCAPACITY"),
)


def anomaly_type(
    rules: Sequence[AnomalyThreshold] = DEFAULT_THRESHOLDS,
    threshold_overrides: Mapping[str, Column] | None = None,
) -> Column:
    """Return the type of the first rule a row's ``sensor_type`` and ``avg_value`` match, or null.

    ``threshold_overrides`` maps anomaly types to columns, such as a room's capacity, whose
    non-null values override the fixed threshold.
    """
    mean = F.col("avg_value")
    cases = []
    for rule in rules:
        threshold = F.lit(rule.threshold)
        if threshold_overrides and rule.anomaly_type in threshold_overrides:
            threshold = F.coalesce(threshold_overrides[rule.anomaly_type], threshold)
        is_breached = mean > threshold if rule.side == "above" else mean < threshold
        cases.append(
            (
                rule.anomaly_type,
                (F.col("sensor_type") == rule.sensor_type) & is_breached,
            )
        )
    return first_matching_label(cases)

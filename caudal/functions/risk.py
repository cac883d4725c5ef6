"""Outlier labelling and risk classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caudal.functions.columns import ColumnOrName, column
from caudal.functions.numbers import finite_or_null

# Risk levels in descending order of severity.
RISK_LEVELS = HIGH, MEDIUM, LOW = ["Alto", "Medio", "Bajo"]

# Labels assigned by the outlier detector.
ANOMALOUS, NORMAL = -1, 1


def outlier_label(score: ColumnOrName, threshold: float | None) -> Column:
    """Return -1 if the score is strictly above the threshold, otherwise 1."""
    return F.when(column(score) > F.lit(threshold), ANOMALOUS).otherwise(NORMAL)


def is_outlier(label: ColumnOrName = "es_anomalia") -> Column:
    """Convert the outlier label to a non-null boolean."""
    return column(label).eqNullSafe(ANOMALOUS)


def classify_risk(
    is_anomaly: ColumnOrName = "es_anomalia",
    deviation: ColumnOrName = "desviacion_consumo",
    high_above: float = 0.0,
    medium_above: float = 500.0,
) -> Column:
    """Classify risk from the anomaly flag and the consumption deviation in cubic metres.

    Risk is high if flagged and above `high_above`, medium if flagged or above `medium_above`, and
    low otherwise. A null flag counts as false; a null or non-finite deviation exceeds no threshold.
    """
    is_anomaly = column(is_anomaly)
    deviation = finite_or_null(deviation)
    return (
        F.when(is_anomaly & (deviation > high_above), HIGH)
        .when(is_anomaly | (deviation > medium_above), MEDIUM)
        .otherwise(LOW)
    )


def risk_sort_key(risk: ColumnOrName) -> Column:
    """Return a sort key that puts high risk first."""
    return F.array_position(F.lit(RISK_LEVELS), column(risk))

"""Classify each zone's water loss as caused by network leaks or theft."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.text import normalize_name
from caudal.operators.unions import union_all
from caudal.plans.balance import deliveries, with_unaccounted_water
from caudal.plans.faults import LEAK_FAULT_TYPE, get_latest_reports
from caudal.plans.master import ZoneReferenceData, build_zone_demographics
from caudal.plans.meters import with_tampering_flags
from caudal.plans.readings import usable_readings
from caudal.plans.zones import sum_by_zone
from caudal.session import materialize

# Normalized fault types that indicate a broken pipe or unmetered extraction.
FAULT_TYPES_BY_INDICATOR = {
    "leak_reports": [LEAK_FAULT_TYPE, "BAJA PRESION", "AGUA TURBIA"],
    "theft_reports": ["TOMA IRREGULAR"],
}

# Maps each indicator to the exposure column that its expected count scales with.
_EXPOSURE_COLUMNS = {
    "leak_reports": "poblacion",
    "theft_reports": "poblacion",
    "meter_drops": "readings",
    "meter_stops": "readings",
}


def classify_loss_cause(
    reference_data: ZoneReferenceData,
    supply: DataFrame,
    consumption: DataFrame,
    reports: DataFrame,
    pseudocount: float = 3.0,
) -> DataFrame:
    """Classify the likely cause as leak or theft for each listed zone with a water loss.

    The loss is computed over periods with both supply and billing data. Leak indicators are
    reports of leaks, low pressure and turbid water. Theft indicators are reports of irregular
    connections, and meters whose consumption drops or stops while supply continues.

    `leak_index` and `theft_index` are ratios of observed to expected indicator counts, where the
    expected count applies network-wide rates to the zone's population and meter readings.
    `pseudocount` is added to both counts so that a few events in a small zone don't decide the
    result. `leak_index` is floored at 1 because many leaks are underground and go unreported.

    `cause` is theft if and only if `theft_index` exceeds `leak_index`. `leak_share` is
    `leak_index` divided by the sum of both indices. `has_evidence` is false if the zone has no
    indicator events for its assigned cause, in which case the cause is only the default.
    """
    zones = materialize(
        build_zone_demographics(reference_data)
        .join(
            _aggregate_flow_metrics(supply, consumption, reference_data.aliases),
            "alcaldia",
        )
        .join(
            _count_reported_indicators(reports, reference_data.aliases),
            "alcaldia",
            "left",
        )
        .fillna(0, list(FAULT_TYPES_BY_INDICATOR))
    )
    rates = zones.agg(
        *[
            F.try_divide(F.sum(name), F.sum(exposure)).alias(name)
            for name, exposure in _EXPOSURE_COLUMNS.items()
        ]
    ).first()

    def smoothed_ratio(*indicators: str) -> Column:
        expected = sum(
            F.col(_EXPOSURE_COLUMNS[name]) * (rates[name] or 0.0) for name in indicators
        )
        return F.try_divide(
            sum(map(F.col, indicators)) + pseudocount, expected + pseudocount
        )

    leak_indicator, *theft_indicators = _EXPOSURE_COLUMNS
    leak_index = F.greatest(smoothed_ratio(leak_indicator), F.lit(1.0))
    theft_index = smoothed_ratio(*theft_indicators)
    evidence = F.when(
        theft_index > leak_index, sum(map(F.col, theft_indicators))
    ).otherwise(F.col(leak_indicator))
    return (
        with_unaccounted_water(zones)
        .filter("unaccounted_m3 > 0")
        .select(
            "alcaldia",
            "supplied_m3",
            "billed_m3",
            "unaccounted_m3",
            "unaccounted_pct",
            *_EXPOSURE_COLUMNS,
            leak_index.alias("leak_index"),
            theft_index.alias("theft_index"),
            (leak_index / (leak_index + theft_index)).alias("leak_share"),
            F.when(theft_index > leak_index, "theft").otherwise("leak").alias("cause"),
            (evidence > 0).alias("has_evidence"),
        )
    )


def _count_reported_indicators(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    by_fault_type = get_latest_reports(reports, "alcaldia", "tipo_falla").groupBy(
        "alcaldia", "tipo_falla"
    )
    report_counts = by_fault_type.count().withColumn(
        "kind", normalize_name("tipo_falla")
    )
    indicator_counts = {
        indicator: F.when(F.col("kind").isin(fault_types), F.col("count"))
        for indicator, fault_types in FAULT_TYPES_BY_INDICATOR.items()
    }
    return sum_by_zone(report_counts, aliases, indicator_counts)


def _aggregate_flow_metrics(
    supply: DataFrame, consumption: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Sum volumes, readings, drops and stops per zone over periods with supply and billing data."""
    readings = with_tampering_flags(usable_readings(consumption, "alcaldia"))
    flows = union_all(deliveries(supply, "alcaldia", "periodo"), readings)
    measures = {
        "supplied_m3": F.col("volumen_m3"),
        "billed_m3": F.col("consumo_total"),
        "readings": F.isnotnull("consumo_total").cast("int"),
        "meter_drops": F.col("drops").cast("int"),
        "meter_stops": F.col("stops").cast("int"),
    }
    return (
        sum_by_zone(flows, aliases, measures, ["periodo"])
        .filter("supplied_m3 IS NOT NULL AND billed_m3 IS NOT NULL")
        .groupBy("alcaldia")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )

"""Deduplicate, aggregate and cluster fault reports, and match them to meters and analyses."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.grid import cell_index, has_location
from caudal.functions.numbers import percent, sum_or_zero
from caudal.functions.text import normalize_name
from caudal.functions.times import epoch_micros, from_epoch_micros, micros
from caudal.operators.joins import lookup_join
from caudal.operators.neighbours import find_nearby_events
from caudal.operators.ordering import with_running_sums
from caudal.operators.proximity import cluster_by_proximity
from caudal.operators.unions import union_all
from caudal.operators.versions import get_latest_records
from caudal.plans.analyses import get_latest_daily_analyses
from caudal.plans.meters import filter_spikes
from caudal.plans.readings import usable_readings
from caudal.plans.zones import (
    with_zone_key_skewed,
    get_distinct_zone_names,
    sum_by_zone,
)
from caudal.session import materialize

REPORT_KEY_COLUMNS = ["folio"]
REPORT_VERSION_COLUMNS = ["fecha_carga"]

# Normalized fault type for leak reports.
LEAK_FAULT_TYPE = "FUGA"


def get_latest_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the most recently loaded version of each report, including `columns`."""
    projected = reports.select(*REPORT_KEY_COLUMNS, *REPORT_VERSION_COLUMNS, *columns)
    return get_latest_records(projected, REPORT_KEY_COLUMNS, REPORT_VERSION_COLUMNS)


def count_reports_by_zone(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count rows, distinct reports and distinct leak reports per zone key, listed or not."""
    fault_types = reports.select("tipo_falla").distinct()
    leak_lookup = fault_types.withColumn(
        "is_leak", normalize_name("tipo_falla") == LEAK_FAULT_TYPE
    )
    keyed_reports = with_zone_key_skewed(
        reports.select("alcaldia", "folio", "tipo_falla"), aliases
    )
    return (
        lookup_join(keyed_reports, leak_lookup, ["tipo_falla"], keys_like=reports)
        .filter("zone_key IS NOT NULL")
        .groupBy("zone_key", "folio")
        .agg(F.count("*").alias("rows"), F.bool_or("is_leak").alias("is_leak"))
        .groupBy(F.col("zone_key").alias("alcaldia"))
        .agg(
            F.sum("rows").alias("total_reportes"),
            F.count("*").alias("folios"),
            F.count_if("is_leak").alias("leak_folios"),
        )
    )


def summarize_repair_times(
    reports: DataFrame, aliases: DataFrame, sla: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Compute open reports, mean repair hours and the percentage within `sla` per zone key.

    A repair is counted only if the report has a timestamp and the repair doesn't precede it.
    """
    repair_micros = epoch_micros("fecha_atencion") - epoch_micros("fecha_reporte")
    measures = {
        "reports": F.lit(1),
        "open_reports": F.isnull("fecha_atencion").cast("int"),
        "repairs": (repair_micros >= 0).eqNullSafe(True).cast("int"),
        "on_time": repair_micros.between(0, micros(sla)).cast("int"),
        "hours": F.when(repair_micros >= 0, repair_micros / micros(timedelta(hours=1))),
    }
    latest_reports = get_latest_reports(
        reports, "alcaldia", "fecha_reporte", "fecha_atencion"
    )
    return sum_by_zone(latest_reports, aliases, measures).select(
        "alcaldia",
        "reports",
        "open_reports",
        "repairs",
        F.try_divide("hours", "repairs").alias("mean_hours"),
        percent("on_time", "repairs").alias("on_time_pct"),
    )


def group_reports_into_incidents(
    reports: DataFrame, radius_m: float = 100, max_gap: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Assign each report to an incident, defined as a connected component of linked reports.

    Two reports are linked when at most `radius_m` apart in space and `max_gap` apart in time.
    """
    latest_reports = get_latest_reports(reports, "este_m", "norte_m", "fecha_reporte")
    return cluster_by_proximity(
        to_spatial_points(latest_reports, "folio", "fecha_reporte"), radius_m, max_gap
    ).select(
        F.col("id").alias("folio"),
        F.col("group_id").alias("incident_id"),
        F.col("group_points").alias("incident_reports"),
        from_epoch_micros("group_start").alias("incident_start"),
    )


def match_spikes_to_reports(
    consumption: DataFrame,
    reports: DataFrame,
    radius_m: float = 100,
    lookback: timedelta = timedelta(days=60),
    lookahead: timedelta = timedelta(days=30),
) -> DataFrame:
    """Count the reports within each meter spike's radius and time window, and find the nearest."""
    spikes = materialize(
        filter_spikes(
            usable_readings(consumption, "este_m", "norte_m", "fecha_lectura")
        )
    )
    latest_reports = get_latest_reports(reports, "este_m", "norte_m", "fecha_reporte")
    nearby_reports = find_nearby_events(
        to_spatial_points(spikes, "id_lectura", "fecha_lectura"),
        to_spatial_points(latest_reports, "folio", "fecha_reporte"),
        radius_m,
        lookback,
        lookahead,
    )
    return spikes.join(
        nearby_reports.withColumnRenamed("id", "id_lectura"), "id_lectura", "left"
    ).select(
        "id_toma",
        "periodo",
        "id_lectura",
        F.coalesce("events", F.lit(0)).alias("nearby_reports"),
        F.col("nearest_id").alias("nearest_folio"),
        F.col("distance").alias("distance_m"),
    )


def count_reports_after_analysis(
    analyses: DataFrame,
    reports: DataFrame,
    aliases: DataFrame,
    horizon: timedelta = timedelta(days=60),
) -> DataFrame:
    """Count the reports filed in a zone within `horizon` after each analysis, by risk class.

    To avoid a range join, reports and each analysis window's start and end are unioned and ordered
    by zone and time. A window's count is the running report count at its end minus that at its start.
    """
    report_events = get_latest_reports(reports, "alcaldia", "fecha_reporte").selectExpr(
        "alcaldia", "fecha_reporte AS time", "folio"
    )
    window_bounds = (
        get_latest_daily_analyses(analyses)
        .withColumn("until", F.col("fecha_analisis") + F.lit(horizon))
        .selectExpr(
            "alcaldia",
            "id",
            "riesgo",
            "stack(2, -1, fecha_analisis, 1, until) AS (sign, time)",
        )
    )
    zone_names = union_all(analyses, reports).select("alcaldia")
    timeline = lookup_join(
        union_all(report_events, window_bounds),
        get_distinct_zone_names(zone_names, aliases),
        ["alcaldia"],
        keys_like=zone_names,
    )
    running_counts, _ = with_running_sums(
        timeline.drop("alcaldia"),
        ["zone_key", "time", F.asc_nulls_last("folio"), "id", "sign"],
        {"so_far": F.expr("int(folio IS NOT NULL AND zone_key IS NOT NULL)")},
    )
    return (
        running_counts.filter("folio IS NULL")
        .groupBy("id", "riesgo")
        .agg(F.sum(F.col("sign") * F.col("so_far")).alias("following"))
        .groupBy("riesgo")
        .agg(
            F.count("*").alias("analyses"),
            F.count_if(F.col("following") > 0).alias("with_reports"),
            F.sum("following").alias("reports"),
            F.avg("following").alias("reports_per_analysis"),
        )
    )


def map_cells(
    consumption: DataFrame, reports: DataFrame, cell_size_m: int = 1000
) -> DataFrame:
    """Aggregate billed volume and fault reports per grid cell."""
    readings = usable_readings(consumption, "este_m", "norte_m")
    latest_reports = get_latest_reports(reports, "este_m", "norte_m", "fecha_atencion")
    return (
        union_all(readings, latest_reports)
        .filter(has_location())
        .groupBy(
            cell_index("este_m", cell_size_m).cast("int").alias("cell_x"),
            cell_index("norte_m", cell_size_m).cast("int").alias("cell_y"),
        )
        .agg(
            F.count_distinct("id_toma").alias("meters"),
            sum_or_zero("consumo_total").alias("volume_m3"),
            F.count("folio").alias("reports"),
            F.count_if(F.isnotnull("folio") & F.isnull("fecha_atencion")).alias(
                "open_reports"
            ),
        )
    )


def to_spatial_points(
    df: DataFrame, id_col: str, time_col: str, *columns: str
) -> DataFrame:
    """Convert rows to the spatial operators' point schema; `x` is null for unknown locations."""
    return df.select(
        F.col(id_col).alias("id"),
        F.when(has_location(), F.col("este_m")).cast("long").alias("x"),
        F.col("norte_m").cast("long").alias("y"),
        epoch_micros(time_col).alias("t"),
        *columns,
    )

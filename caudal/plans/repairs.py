"""Field crew planning: meter inspection worklists, repair payback and failed repair detection."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.numbers import percent
from caudal.functions.text import normalize_name
from caudal.functions.times import micros
from caudal.operators.neighbours import find_following_events
from caudal.operators.ordering import with_ranks
from caudal.operators.unions import union_all
from caudal.plans import meters
from caudal.plans.faults import LEAK_FAULT_TYPE, to_spatial_points, get_latest_reports
from caudal.plans.finance import DEFAULT_TARIFF, find_zones_with_excess
from caudal.plans.readings import get_latest_readings, filter_valid_readings
from caudal.plans.tariffs import (
    DEFAULT_SCHEDULE,
    TariffSchedule,
    bill_readings,
    compute_charge,
)
from caudal.plans.zones import with_zone_key_skewed, sum_by_zone, with_zone_key
from caudal.session import materialize, write_out


@dataclass(frozen=True)
class RepairAssumptions:
    """Cost and benefit assumptions for repairing a zone.

    A repair costs `base_cost` plus `cost_per_leak` for each open leak. `capacity` is the fraction
    of excess consumption recovered each year, and ROI is calculated over `years`. `tariff` is the
    fallback price for zones with no billed volume.
    """

    base_cost: float = 3000.0
    cost_per_leak: float = 1500.0
    capacity: float = 0.35
    years: float = 3.0
    tariff: float = DEFAULT_TARIFF


def repair_payback(
    analyses: DataFrame,
    consumption: DataFrame,
    reports: DataFrame,
    aliases: DataFrame,
    assumptions: RepairAssumptions = RepairAssumptions(),
    schedule: TariffSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Compute repair payback and ROI for each zone with excess consumption, at its average tariff.

    The excess is treated as an annual volume. `priority` ranks the shortest payback first.
    """
    billed = bill_readings(consumption, schedule, "alcaldia").filter(
        "amount IS NOT NULL"
    )
    leaks = get_latest_reports(
        reports, "alcaldia", "tipo_falla", "fecha_atencion"
    ).filter(
        F.isnull("fecha_atencion") & (normalize_name("tipo_falla") == LEAK_FAULT_TYPE)
    )
    measures = {
        "amount": F.col("amount"),
        "priced_m3": F.col("consumo_total"),
        "open_leaks": F.isnotnull("folio").cast("int"),
    }
    zone_totals = sum_by_zone(union_all(billed, leaks), aliases, measures)
    tariff = F.coalesce(F.try_divide("amount", "priced_m3"), F.lit(assumptions.tariff))
    open_leaks = F.coalesce("open_leaks", F.lit(0))
    cost = open_leaks.cast("double") * assumptions.cost_per_leak + assumptions.base_cost
    yearly_saving = F.col("m3_exceso") * tariff * assumptions.capacity
    zones = (
        with_zone_key(find_zones_with_excess(analyses), aliases)
        .join(zone_totals.withColumnRenamed("alcaldia", "zone_key"), "zone_key", "left")
        .select(
            "alcaldia",
            "m3_exceso",
            tariff.alias("tariff"),
            open_leaks.alias("open_leaks"),
            cost.alias("repair_cost"),
            yearly_saving.alias("yearly_saving"),
            F.try_divide(cost, yearly_saving).alias("payback_years"),
            percent(yearly_saving * assumptions.years - cost, cost).alias("roi_pct"),
        )
    )
    order_by = [F.round("payback_years", 6).asc_nulls_last(), "alcaldia"]
    return with_ranks(materialize(zones), order_by, "priority")


def build_inspection_worklist(
    consumption: DataFrame,
    aliases: DataFrame,
    schedule: TariffSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """List meters whose latest valid reading still indicates a stoppage, bypass or leak.

    `sign` is the first match among 'stopped' (a run of zeros after positive consumption), 'drop'
    and 'spike'. `visit_order` ranks meters within each zone key by `m3_at_stake`, descending.
    """
    readings = meters.with_zero_runs(
        get_latest_readings(consumption, "alcaldia", "uso")
    )
    meter_window = Window.partitionBy("id_toma").orderBy("periodo")
    volume, baseline, expected = map(
        F.col, ["consumo_total", "baseline_m3", "usual_m3"]
    )
    expected_by_flag = {
        "stopped": F.when(
            F.col("zeros") >= meters.MIN_CONSECUTIVE_ZEROS, F.col("previous_m3")
        ),
        "drop": F.col("dropped_from"),
        "spike": F.when(meters.is_spike(), baseline),
    }
    flags = [F.when(expr.isNotNull(), flag) for flag, expr in expected_by_flag.items()]
    flagged_meters = materialize(
        meters.with_tampering_flags(filter_valid_readings(readings))
        .withColumn(
            "dropped_from", F.max(F.when(F.col("drops"), baseline)).over(meter_window)
        )
        .withColumn("is_last", F.lead("periodo").over(meter_window).isNull())
        .filter("is_last")
        .select(
            "id_toma",
            "alcaldia",
            "periodo",
            F.coalesce(*flags).alias("sign"),
            volume,
            F.coalesce(*expected_by_flag.values()).alias("usual_m3"),
            normalize_name("uso").alias("uso"),
        )
        .filter("sign IS NOT NULL")
    )
    visits = with_zone_key_skewed(flagged_meters, aliases).select(
        "id_toma",
        F.col("zone_key").alias("alcaldia"),
        "periodo",
        "sign",
        volume,
        expected,
        F.abs(volume - expected).alias("m3_at_stake"),
        F.abs(
            compute_charge(volume, schedule) - compute_charge(expected, schedule)
        ).alias("amount_at_stake"),
    )
    order_by = [F.round("m3_at_stake", 6).desc(), "id_toma"]
    ranked = with_ranks(visits, order_by, "overall", {"visit_order": "alcaldia"})
    return ranked.select(*visits.columns, "visit_order")


def find_failed_repairs(
    reports: DataFrame,
    radius_m: float = 100,
    max_delay: timedelta = timedelta(hours=720),
) -> DataFrame:
    """Find repairs followed by a report of the same fault type within `radius_m` and `max_delay`.

    Returns the number of `repeats`, the first repeat's ID, and the hours from the repair to it.
    """
    columns = ["tipo_falla", "fecha_reporte", "fecha_atencion", "este_m", "norte_m"]
    latest_reports = get_latest_reports(reports, *columns).withColumn(
        "kind", normalize_name("tipo_falla")
    )
    latest_reports = write_out(latest_reports.drop("tipo_falla", "fecha_carga"))
    repairs = latest_reports.filter("fecha_atencion >= fecha_reporte")
    recurrences = find_following_events(
        to_spatial_points(repairs, "folio", "fecha_atencion", "kind"),
        to_spatial_points(latest_reports, "folio", "fecha_reporte", "kind"),
        radius_m,
        max_delay,
        alike=["kind"],
    )
    return repairs.join(recurrences.withColumnRenamed("id", "folio"), "folio").select(
        "folio",
        "kind",
        "fecha_atencion",
        F.col("events").alias("repeats"),
        F.col("first_id").alias("next_folio"),
        (F.col("delay") / micros(timedelta(hours=1))).alias("hours_held"),
    )

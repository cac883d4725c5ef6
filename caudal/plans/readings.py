"""Deduplication, validation and aggregation of consumption records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.columns import quoted
from caudal.functions.numbers import (
    finite_or_null,
    is_positive,
    is_non_negative,
    percent,
    sum_or_zero,
)
from caudal.functions.text import or_unknown
from caudal.operators.joins import lookup_join
from caudal.operators.unions import union_with_label
from caudal.operators.versions import get_latest_records
from caudal.plans.zones import get_zone_names_with_land_use, sum_by_zone, with_zone_key
from caudal.session import materialize

READING_KEY_COLUMNS = ["id_toma", "periodo"]
READING_VERSION_COLUMNS = ["fecha_carga", "id_lectura"]

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# HyperLogLog sketches use 2 ** HLL_PRECISION_BITS buckets, for a standard error of about 0.8%.
HLL_PRECISION_BITS = 14


def drop_null_keys(consumption: DataFrame) -> DataFrame:
    """Drop records with a null meter ID or period."""
    return consumption.filter("id_toma IS NOT NULL AND periodo IS NOT NULL")


def get_latest_readings(consumption: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the last loaded record per meter and period, with its volume and `extra_columns`."""
    columns = [
        *READING_KEY_COLUMNS,
        *READING_VERSION_COLUMNS,
        "consumo_total",
        *extra_columns,
    ]
    return get_latest_records(
        drop_null_keys(consumption).select(*columns),
        READING_KEY_COLUMNS,
        READING_VERSION_COLUMNS,
    )


def usable_readings(consumption: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest readings that have a finite, non-negative volume.

    If the latest version is invalid, there is no fallback to an older one.
    """
    return filter_valid_readings(get_latest_readings(consumption, *extra_columns))


def filter_valid_readings(latest_readings: DataFrame) -> DataFrame:
    """Apply the `usable_readings` filter to readings that are already deduplicated."""
    return latest_readings.filter(is_non_negative("consumo_total"))


def aggregate_consumption_by_zone(
    consumption: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Aggregate all records by zone key, including zones missing from the zone table."""
    volume = finite_or_null("consumo_total")
    measures = {
        "row_count": F.lit(1),
        "missing_volumes": volume.isNull().cast("int"),
        "consumo_total": volume,
    }
    return sum_by_zone(consumption, aliases, measures)


def validate_records(
    consumption: DataFrame, areas: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Deduplicate records and add a `copies` count, a `zone_key` and any rejection `reason`."""
    columns = [quoted(name) for name in consumption.columns]
    records = consumption.groupBy(*columns).agg(F.count("*").alias("copies"))
    is_mistyped = (
        F.isnotnull("mistyped") if "mistyped" in consumption.columns else F.lit(False)
    )
    reason = (
        F.when(is_mistyped, "mistyped_value")
        .when(F.isnull("id_toma"), "no_meter")
        .when(F.isnull("periodo"), "no_period")
        .when(F.isnull("zone_key"), "no_zone")
        .when(~F.col("listed"), "unknown_zone")
        .when(finite_or_null("consumo_total").isNull(), "no_volume")
        .when(F.col("consumo_total") < 0, "negative_volume")
    )
    zones = get_zone_names_with_land_use(consumption, areas, aliases).drop(
        "vocacion_principal"
    )
    return lookup_join(records, zones, ["alcaldia"], keys_like=consumption).select(
        *columns, "zone_key", "copies", reason.alias("reason")
    )


def roll_up_consumption(
    consumption: DataFrame, areas: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Roll up valid readings at three grains: land use and period, land use, and grand total."""
    zones = get_zone_names_with_land_use(consumption, areas, aliases).select(
        "alcaldia", "vocacion_principal"
    )
    valid_readings = usable_readings(consumption, "alcaldia").drop(
        *READING_VERSION_COLUMNS
    )
    readings = lookup_join(valid_readings, zones, ["alcaldia"], keys_like=consumption)
    # A meter has one reading per period, so only the coarser grains need a distinct count.
    grains = """
        stack(3, 'period', land_use, periodo, NULL,
                 'land_use', land_use, NULL, id_toma,
                 'total', NULL, NULL, id_toma) AS (grain, vocacion_principal, periodo, meter)
    """
    totals = materialize(
        readings.withColumn("land_use", or_unknown("vocacion_principal"))
        .selectExpr("consumo_total", grains)
        .groupBy("grain", "vocacion_principal", "periodo")
        .agg(
            F.count("*").alias("readings"),
            F.expr("if(grain = 'period', count(*), count(DISTINCT meter)) AS meters"),
            F.sum("consumo_total").alias("volume_m3"),
        )
    )
    grand_total = totals.filter("grain = 'total'").select("volume_m3").scalar()
    return totals.withColumn("share_pct", percent("volume_m3", grand_total))


def compute_consumption_quantiles(consumption: DataFrame) -> DataFrame:
    """Compute approximate volume quantiles per period and usage type, without deduplicating."""
    quantiles = F.percentile_approx(
        "consumo_total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        consumption.filter(
            F.col("periodo").isNotNull() & is_non_negative("consumo_total")
        )
        .groupBy("periodo", or_unknown("uso").alias("uso"))
        .agg(
            F.count("*").alias("readings"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ],
        )
    )


def count_active_meters(consumption: DataFrame, aliases: DataFrame) -> DataFrame:
    """Estimate the distinct count of meters with positive consumption, per zone and network-wide.

    Builds one HyperLogLog sketch per raw zone name, then merges them by zone and overall.
    """
    by_raw_name = (
        consumption.filter(F.col("id_toma").isNotNull() & is_positive("consumo_total"))
        .groupBy("alcaldia")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("id_toma", HLL_PRECISION_BITS).alias("sketch"),
        )
    )
    sketches = materialize(
        with_zone_key(by_raw_name, aliases).filter("zone_key IS NOT NULL")
    )
    measures = [
        sum_or_zero("rows").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("meters"),
    ]
    zones = sketches.groupBy(F.col("zone_key").alias("alcaldia")).agg(*measures)
    network = sketches.agg(F.lit("").alias("alcaldia"), *measures)
    return union_with_label("grain", {"zone": zones, "total": network})

"""The master table: one row per listed zone with area, population, consumption and fault reports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal import schemas
from caudal.functions.columns import quoted
from caudal.functions.numbers import finite_or_null, safe_divide
from caudal.functions.times import in_year
from caudal.operators.fill import compute_column_stats, fill_with_mean, fill_with_zero
from caudal.operators.ordering import with_ranks
from caudal.operators.unions import union_all
from caudal.plans.zones import with_zone_key
from caudal.session import create_empty_df, materialize
from caudal.sources.datasets import Dataset

MASTER_SCHEMA = schemas.schema(
    alcaldia=schemas.TEXT,
    vocacion_principal=schemas.TEXT,
    superficie_km2=schemas.DOUBLE,
    poblacion=schemas.DOUBLE,
    consumo_total=schemas.DOUBLE,
    total_reportes=schemas.LONG,
    consumo_per_capita=schemas.DOUBLE,
    densidad_poblacional=schemas.DOUBLE,
)
MEASURE_COLUMNS = MASTER_SCHEMA.names[2:]
TOTALS_SCHEMA = schemas.only(
    MASTER_SCHEMA, ["alcaldia", "consumo_total", "total_reportes"]
)

# A zone without reports had zero faults. Other missing measures are unknown and are mean-imputed.
ZERO_FILL_COLUMNS = ("total_reportes",)

REFERENCE_TABLES = ("superficie", "demografico", "aliases")
SOURCE_TABLES = (*REFERENCE_TABLES, "consumo", "reportes")


class ZoneReferenceData(NamedTuple):
    """The tables in `REFERENCE_TABLES`, which hold zone attributes independent of activity."""

    areas: DataFrame
    census: DataFrame
    aliases: DataFrame


def build_billing_activity(consumption: DataFrame) -> DataFrame:
    """Convert consumption records to activity rows for `build_activity`."""
    volume = finite_or_null("consumo_total").alias("consumo_total")
    return consumption.select("alcaldia", volume, F.lit(1).alias("consumo_rows"))


def build_activity(
    consumption: DataFrame, reports: DataFrame, year: int | None = None
) -> DataFrame:
    """Map each batch or streaming row to its contribution to zone totals, without deduplicating.

    If `year` is given, only that year's billing periods and reports are included.
    """
    if year is not None:
        consumption = consumption.filter(in_year("periodo", year))
        reports = reports.filter(in_year("fecha_reporte", year))
    report_activity = reports.select("alcaldia", F.lit(1).alias("total_reportes"))
    return union_all(build_billing_activity(consumption), report_activity)


def sum_by_raw_zone_name(df: DataFrame) -> DataFrame:
    """Group by the raw, unnormalized `alcaldia` and sum all other columns."""
    sums = [F.sum(name).alias(name) for name in df.columns if name != "alcaldia"]
    return df.groupBy("alcaldia").agg(*sums)


def join_sources(
    reference_data: ZoneReferenceData, totals: DataFrame, whole_census: bool = False
) -> DataFrame:
    """Return one row per listed zone with its area, population and `totals`, null where missing.

    `whole_census` includes the remaining census columns; for duplicate census rows, the row with
    the largest population is used. Each source has one row per raw zone name, so a union and a
    single aggregation by zone key replace the joins.
    """
    total_cols = [
        name for name in totals.columns if name not in ("alcaldia", "consumo_rows")
    ]
    extra_cols = [
        name
        for name in reference_data.census.columns
        if name not in (*MASTER_SCHEMA.names, *total_cols)
    ]
    census_struct = F.struct(
        "poblacion", *map(quoted, extra_cols if whole_census else [])
    )
    listed_zones = reference_data.areas.select(
        "alcaldia",
        "vocacion_principal",
        finite_or_null("superficie_km2").alias("superficie_km2"),
        F.lit(True).alias("listed"),
    )
    deduped_census = reference_data.census.groupBy("alcaldia").agg(
        F.max(census_struct).alias("census")
    )
    return (
        with_zone_key(
            union_all(listed_zones, deduped_census, totals), reference_data.aliases
        )
        .filter("zone_key IS NOT NULL")
        .groupBy(F.col("zone_key").alias("alcaldia"))
        .agg(
            F.max("listed").alias("listed"),
            F.min("vocacion_principal").alias("vocacion_principal"),
            F.max("superficie_km2").alias("superficie_km2"),
            F.max("census").alias("census"),
            *[F.sum(name).alias(name) for name in total_cols],
        )
        .filter("listed")
        .select(
            "alcaldia", "vocacion_principal", "superficie_km2", "census.*", *total_cols
        )
    )


def with_ratios(zones: DataFrame) -> DataFrame:
    """Add per capita consumption and population per sq km, null for a null operand or zero divisor."""
    return zones.withColumns(
        {
            "consumo_per_capita": safe_divide("consumo_total", "poblacion"),
            "densidad_poblacional": safe_divide("poblacion", "superficie_km2"),
        }
    )


def build_unimputed_master(
    dataset: Dataset, year: int | None = None, whole_census: bool = False
) -> DataFrame:
    """Build the master table without imputation, optionally limiting activity to one `year`."""
    *reference_tables, consumption, reports = dataset.read_all(*SOURCE_TABLES)
    totals = sum_by_raw_zone_name(build_activity(consumption, reports, year))
    return with_ratios(
        join_sources(ZoneReferenceData(*reference_tables), totals, whole_census)
    )


def impute_missing_values(
    unimputed: DataFrame, zero_filled: Sequence[str] = ZERO_FILL_COLUMNS
) -> DataFrame:
    """Impute the `zero_filled` measures with 0 and the others with their mean.

    The input is checkpointed, so the models can reuse the result without recomputing the sources.
    """
    mean_fill_cols = [name for name in MEASURE_COLUMNS if name not in zero_filled]
    imputed = fill_with_zero(
        fill_with_mean(materialize(unimputed), mean_fill_cols), zero_filled
    )
    extra_cols = [
        quoted(name) for name in imputed.columns if name not in MASTER_SCHEMA.names
    ]
    return imputed.select(*MASTER_SCHEMA.names, *extra_cols)


def build_master_table(
    dataset: Dataset, year: int | None = None, whole_census: bool = False
) -> DataFrame:
    """Build the imputed master table, optionally limiting activity to one `year`."""
    return impute_missing_values(build_unimputed_master(dataset, year, whole_census))


def build_zone_demographics(reference_data: ZoneReferenceData) -> DataFrame:
    """Return imputed population and density per zone, for analyses that need no activity data."""
    demographic_cols = ["poblacion", "densidad_poblacional"]
    empty_totals = create_empty_df(reference_data.areas.sparkSession, TOTALS_SCHEMA)
    demographics = with_ratios(join_sources(reference_data, empty_totals)).select(
        "alcaldia", *demographic_cols
    )
    return fill_with_mean(materialize(demographics), demographic_cols)


def find_missing_values(unimputed: DataFrame) -> DataFrame:
    """Return one row per missing value, with the measure's mean and the imputed value."""
    zones = materialize(unimputed)
    null_checks = [
        F.struct(
            F.isnull(measure).alias("is_gap"),
            F.lit(measure).alias("measure"),
            F.lit(non_null_count).cast("long").alias("zones_with_value"),
            F.lit(mean).cast("double").alias("mean_value"),
            F.lit(0.0 if measure in ZERO_FILL_COLUMNS else mean or 0.0).alias(
                "filled_with"
            ),
        )
        for measure, (non_null_count, mean) in compute_column_stats(
            zones, MEASURE_COLUMNS
        ).items()
    ]
    return (
        zones.select("alcaldia", F.inline(F.array(*null_checks)))
        .filter("is_gap")
        .drop("is_gap")
    )


def per_capita_ranking(unimputed: DataFrame) -> DataFrame:
    """Rank zones by observed per capita consumption, overall and within each land use."""
    observed = unimputed.filter("consumo_per_capita IS NOT NULL").select(
        "alcaldia",
        "vocacion_principal",
        "poblacion",
        "consumo_total",
        "consumo_per_capita",
    )
    # Round so that floating-point error from summation order doesn't break ties between zones.
    sort_keys = [F.round("consumo_per_capita", 6).desc(), "alcaldia"]
    ranked = with_ranks(
        observed, sort_keys, "overall_rank", {"land_use_rank": "vocacion_principal"}
    )
    return ranked.select(*observed.columns, "overall_rank", "land_use_rank")

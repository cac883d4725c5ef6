"""Water balance: supplied, billed and unaccounted-for volumes by zone and across the network."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.numbers import (
    format_percent,
    is_non_negative,
    percent,
    sum_or_zero,
)
from caudal.functions.text import or_unknown
from caudal.operators.unions import union_all
from caudal.plans.readings import usable_readings
from caudal.plans.zones import sum_by_zone


def deliveries(supply: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated deliveries with a finite, non-negative volume, including `extra_cols`."""
    valid_supply = supply.filter(is_non_negative("volumen_m3"))
    return valid_supply.select("id_entrega", "volumen_m3", *extra_cols).distinct()


def with_unaccounted_water(balance: DataFrame) -> DataFrame:
    """Add the water supplied but not billed, as a volume and as a percentage of the supply."""
    unaccounted = F.col("supplied_m3") - F.col("billed_m3")
    return balance.withColumns(
        {
            "unaccounted_m3": unaccounted,
            "unaccounted_pct": percent(unaccounted, "supplied_m3"),
        }
    )


def zone_water_balance(
    supply: DataFrame, consumption: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Compute supplied, billed and unaccounted-for water per zone key and period.

    The supplied or billed volume is null when that source has no records for the zone and period.
    """
    valid_deliveries = deliveries(
        supply.filter("periodo IS NOT NULL"), "alcaldia", "periodo"
    )
    flows = union_all(valid_deliveries, usable_readings(consumption, "alcaldia"))
    volume_cols = {
        "supplied_m3": F.col("volumen_m3"),
        "billed_m3": F.col("consumo_total"),
    }
    return with_unaccounted_water(sum_by_zone(flows, aliases, volume_cols, ["periodo"]))


def network_efficiency(supply: DataFrame, consumption: DataFrame) -> DataFrame:
    """Return two rows with the billed and unaccounted-for shares of the total water supplied."""
    flows = union_all(deliveries(supply), usable_readings(consumption))
    unpivot_sql = "stack(2, 'billed', billed, 'unaccounted', supplied - billed) AS (category, volume_m3)"
    return (
        flows.agg(
            sum_or_zero("volumen_m3").alias("supplied"),
            sum_or_zero("consumo_total").alias("billed"),
        )
        .selectExpr("supplied", unpivot_sql)
        .select(
            "category", "volume_m3", percent("volume_m3", "supplied").alias("share_pct")
        )
        .withColumn("share_text", format_percent("share_pct", 1))
    )


def compute_supply_mix(supply: DataFrame) -> DataFrame:
    """Compute each source type's share of the water supplied per period."""
    period_total = F.sum("volume_m3").over(Window.partitionBy("periodo"))
    return (
        deliveries(supply.filter("periodo IS NOT NULL"), "periodo", "fuente")
        .groupBy("periodo", or_unknown("fuente").alias("fuente"))
        .agg(F.sum("volumen_m3").alias("volume_m3"))
        .withColumn("share_pct", percent("volume_m3", period_total))
    )


def compute_loss_trend(
    balance: DataFrame, min_periods: int = 4, min_t_stat: float = 2.0
) -> DataFrame:
    """Fit a linear trend to each zone's `unaccounted_pct` from `zone_water_balance`.

    `points_per_year` is the least-squares slope in percentage points. A zone is `worsening` (for
    example, from a growing leak) if the slope is more than `min_t_stat` standard errors above zero.
    """
    unaccounted_pct = F.col("unaccounted_pct")
    years = F.unix_date("periodo") / 365.25
    r_squared = F.regr_r2(unaccounted_pct, years)
    is_significant = r_squared * (F.count("*") - 2) > (1 - r_squared) * min_t_stat**2
    return (
        balance.filter(unaccounted_pct.isNotNull())
        .groupBy("alcaldia")
        .agg(
            F.count("*").alias("periods"),
            F.avg(unaccounted_pct).alias("mean_pct"),
            F.max_by(unaccounted_pct, "periodo").alias("latest_pct"),
            F.regr_slope(unaccounted_pct, years).alias("points_per_year"),
            ((F.regr_slope(unaccounted_pct, years) > 0) & is_significant).alias(
                "worsening"
            ),
        )
        .filter(F.col("periods") >= min_periods)
    )

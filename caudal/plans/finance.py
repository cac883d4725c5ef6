"""Financial impact of consumption deviations and projected savings from repairs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.numbers import (
    finite_or_null,
    format_money,
    is_positive,
    is_non_negative,
    percent,
)
from caudal.operators.joins import salted_join
from caudal.operators.ordering import with_running_sums
from caudal.plans.analyses import (
    count_critical_alerts,
    sum_excess_volume,
    get_latest_analyses,
    sum_deviations,
    rank_zones,
)
from caudal.plans.balance import network_efficiency

# Default price per cubic metre.
DEFAULT_TARIFF = 18.0

SCENARIOS_PER_CHUNK = 1_000


def client_summary(analyses: DataFrame, tariff: float) -> DataFrame:
    """Summarize all analyses in one row: deviation volume, money at risk and critical alerts."""
    money_at_risk = sum_deviations() * tariff
    return analyses.agg(
        sum_deviations().alias("m3_totales"),
        sum_excess_volume().alias("m3_exceso"),
        money_at_risk.alias("dinero_riesgo"),
        (sum_excess_volume() * tariff).alias("dinero_exceso"),
        format_money(money_at_risk).alias("dinero_riesgo_texto"),
        count_critical_alerts(analyses).alias("alertas_criticas"),
    )


def client_view(
    analyses: DataFrame, supply: DataFrame, consumption: DataFrame, tariff: float
) -> DataFrame:
    """Return the ranked zones with their deviation cost and network-wide metrics on every row.

    The network-wide metrics are the money at risk and critical alerts from each zone's latest
    analysis, and the percentage of supplied water that is unbilled.
    """
    zones = rank_zones(analyses)
    summary = client_summary(get_latest_analyses(analyses), tariff).drop(
        "m3_totales", "m3_exceso"
    )
    unaccounted = network_efficiency(supply, consumption).filter(
        "category = 'unaccounted'"
    )
    return zones.withColumn("figures", summary.select(F.struct("*")).scalar()).select(
        "alcaldia",
        "ranking",
        "riesgo",
        "desviacion_consumo",
        (F.col("desviacion_consumo") * tariff).alias("impacto"),
        "figures.*",
        unaccounted.select("share_pct").scalar().alias("anc_porcentaje"),
    )


def compute_economic_impact(analyses: DataFrame, tariff: float) -> DataFrame:
    """Price each zone's latest deviation at `tariff`; negative means lower use than expected."""
    volume = finite_or_null("desviacion_consumo")
    return get_latest_analyses(analyses).select(
        "alcaldia",
        volume.alias("m3_desviados"),
        (volume * tariff).alias("impacto"),
        format_money(volume * tariff).alias("impacto_texto"),
    )


def find_zones_with_excess(analyses: DataFrame) -> DataFrame:
    """Return the zones whose latest deviation is positive, with that deviation as `m3_exceso`."""
    excess_zones = get_latest_analyses(analyses).filter(
        is_positive("desviacion_consumo")
    )
    return excess_zones.select(
        "alcaldia", F.col("desviacion_consumo").alias("m3_exceso")
    )


def savings_scenarios(
    analyses: DataFrame, scenarios: DataFrame, pack_size: int = SCENARIOS_PER_CHUNK
) -> DataFrame:
    """Compute recovered volume and savings for each zone with excess and each valid scenario.

    The scenarios are counted and aggregated into an array that is exploded per zone, which avoids
    shuffling the zones. If there are more than `pack_size`, they are hashed into chunks and joined
    to the zones on the chunk id.
    """
    valid_scenarios = scenarios.filter(
        is_non_negative("tariff") & F.col("repair_capacity").between(0, 1)
    )
    scenario_array = F.collect_list(
        F.struct("scenario", "tariff", "repair_capacity")
    ).alias("scenarios")
    zones = find_zones_with_excess(analyses)
    num_chunks = math.ceil(valid_scenarios.count() / pack_size)
    if num_chunks <= 1:
        zones = zones.withColumn(
            "scenarios", valid_scenarios.agg(scenario_array).scalar()
        )
    else:
        chunks = valid_scenarios.groupBy(
            F.pmod(F.hash("scenario"), F.lit(num_chunks)).alias("pack")
        ).agg(scenario_array)
        replicated_zones = zones.withColumn(
            "pack", F.explode(F.sequence(F.lit(0), F.lit(num_chunks - 1)))
        )
        zones = salted_join(replicated_zones, chunks, ["pack"], "inner")
    return zones.select("alcaldia", "m3_exceso", F.inline("scenarios")).selectExpr(
        "alcaldia",
        "scenario",
        "m3_exceso",
        "m3_exceso * repair_capacity AS m3_recovered",
        "m3_exceso * tariff * repair_capacity AS saving",
    )


def prioritize_repairs(analyses: DataFrame, target_pct: float = 80.0) -> DataFrame:
    """Return the fewest zones, ranked by excess, that account for `target_pct` of total excess."""
    ranked, totals = with_running_sums(
        find_zones_with_excess(analyses),
        [F.desc("m3_exceso"), "alcaldia"],
        {"priority": F.lit(1), "cumulative_m3": F.col("m3_exceso")},
    )
    cumulative_pct = percent("cumulative_m3", F.lit(totals["cumulative_m3"]))
    cutoff_priority = (
        ranked.filter(cumulative_pct >= target_pct).agg(F.min("priority")).scalar()
    )
    return ranked.filter(
        F.col("priority") <= F.coalesce(cutoff_priority, "priority")
    ).select(
        "alcaldia",
        "priority",
        "m3_exceso",
        "cumulative_m3",
        cumulative_pct.alias("cumulative_pct"),
    )

"""Test heuristic analyses and their parameters, using synthetic networks with known loss causes."""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from caudal.plans import finance
from caudal.queries import dashboards, network
from caudal.sources.datasets import Dataset
from tests.awkward_data import PERIODS
from tests.helpers import (
    assert_results_equal,
    get_sample_folder,
    run_reference_query,
    to_sorted_tuples,
    write_dataset,
)

LOADED = {"fecha_carga": datetime(2026, 1, 1)}


def make_synthetic_network(causes):
    """Generate source tables that simulate the given loss cause for each zone.

    "leak" zones have higher supply and more leak reports, "theft" zones have
    meters whose readings drop to zero, and "sound" zones have no water loss.
    """
    rng = np.random.default_rng(6)
    tables = defaultdict(list)

    def add_row(table, id_column, zone, **values):
        tables[table].append(
            {id_column: len(tables[table]), "alcaldia": zone, **LOADED, **values}
        )

    for zone_index, (zone, cause) in enumerate(causes.items()):
        num_meters = int(rng.integers(8, 25))
        tables["superficie"].append({"alcaldia": zone, "superficie_km2": 1.0})
        tables["demografico"].append({"alcaldia": zone, "poblacion": 10 * num_meters})
        for period_index, period in enumerate(PERIODS):
            consumption = rng.uniform(15, 30, num_meters)
            supply = (
                consumption.sum() * {"leak": 1.6, "theft": 1.05, "sound": 0.99}[cause]
            )
            add_row("suministro", "id_entrega", zone, periodo=period, volumen_m3=supply)
            for meter, volume in enumerate(consumption):
                is_bypassed = cause == "theft" and meter % 4 == 0 and period_index >= 5
                reading = {
                    "periodo": period,
                    "consumo_total": 0.0 if is_bypassed else volume,
                }
                add_row(
                    "consumo",
                    "id_lectura",
                    zone.lower(),
                    id_toma=zone_index * 100 + meter,
                    **reading,
                )
        report_rates = {
            "Fuga": 1.5 if cause == "leak" else 0.4,
            "Toma irregular": 0.03,
            None: 0.2,
        }
        for fault_type, rate in report_rates.items():
            for _ in range(rng.poisson(rate * num_meters)):
                add_row("reportes", "folio", zone, tipo_falla=fault_type)
    return tables


def test_classifies_simulated_loss_causes(spark, tmp_path):
    causes = {f"ZONA {n}": ["leak", "theft", "sound"][n % 3] for n in range(60)}
    folder = write_dataset(tmp_path, **make_synthetic_network(causes))
    predicted = dict(
        to_sorted_tuples(
            network.leak_or_theft(spark, folder).select("alcaldia", "cause")
        )
    )
    assert set(predicted) == {
        zone for zone, cause in causes.items() if cause != "sound"
    }
    assert np.mean([predicted[zone] == causes[zone] for zone in predicted]) >= 0.95


def test_losses_match_water_balance_on_edge_cases(spark, awkward):
    master_zones = run_reference_query(awkward, "build_master")["alcaldia"].to_pylist()
    balance = run_reference_query(awkward, "zone_water_balance").to_pandas()
    losses = (
        balance[balance.alcaldia.isin(master_zones)]
        .groupby("alcaldia")
        .unaccounted_m3.sum()
    )
    actual = (
        network.leak_or_theft(spark, awkward)
        .toArrow()
        .to_pandas()
        .set_index("alcaldia")
    )
    assert len(actual) > 0
    assert actual.unaccounted_m3.to_dict() == pytest.approx(
        losses[losses > 0].to_dict()
    )
    assert actual.leak_share.between(0, 1).all()


def test_loss_cause_is_consistent_with_output_columns(spark):
    actual = (
        network.leak_or_theft(spark, get_sample_folder("sf0.01")).toArrow().to_pandas()
    )
    is_theft = actual.cause == "theft"
    assert (is_theft == (actual.theft_index > actual.leak_index)).all()
    evidence_counts = np.where(
        is_theft, actual.filter(regex="theft_r|meter_").sum(axis=1), actual.leak_reports
    )
    assert (
        actual.has_evidence == (evidence_counts > 0)
    ).all() and not actual.has_evidence.all()


def test_batched_savings_scenarios_match_reference_sql(spark, awkward):
    analyses_df, scenarios_df = Dataset(spark, awkward).read_all(
        "anomalias", "scenarios"
    )
    actual_df = finance.savings_scenarios(analyses_df, scenarios_df, pack_size=2)
    assert_results_equal(actual_df, run_reference_query(awkward, "savings_scenarios"))


@pytest.mark.parametrize(
    ("target", "zones"), [(0, "B"), (80, "BC"), (80.1, "ABC"), (100, "ABC")]
)
def test_repair_priority_selects_zones_until_target_is_reached(
    spark, tmp_path, target, zones
):
    excess_by_zone = {"A": 20.0, "B": 40.0, "C": 40.0, "D": -5.0}
    rows = [
        {"id": row_id, "alcaldia": zone, "desviacion_consumo": volume}
        for row_id, (zone, volume) in enumerate(excess_by_zone.items())
    ]
    selected_df = dashboards.repair_priority(
        spark, write_dataset(tmp_path, anomalias=rows), target
    )
    assert "".join(zone for zone, *_ in to_sorted_tuples(selected_df)) == zones

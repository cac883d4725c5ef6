"""Test queries on small datasets against manually calculated results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pytest import approx

from caudal.plans import seasons
from caudal.plans.repairs import RepairAssumptions
from caudal.queries import consumption, dashboards, network, steps
from caudal.sources.datasets import Dataset
from tests.helpers import (
    assert_results_equal,
    get_sample_folder,
    to_sorted_tuples,
    write_dataset,
)

PERIODS = [date(2024 + month // 12, month % 12 + 1, 1) for month in range(0, 24, 2)]
START = datetime(2025, 1, 1)


def make_readings(meter_histories, zone="a", use="doméstico", first_meter=1):
    """Build readings from one list of volumes per meter; `...` marks a period with no record."""
    common_fields = {"alcaldia": zone, "uso": use, "fecha_carga": START}
    return [
        {
            "id_lectura": 100 * meter_id + period_idx,
            "id_toma": meter_id,
            "periodo": PERIODS[period_idx],
            **common_fields,
        }
        | {"consumo_total": volume}
        for meter_id, history in enumerate(meter_histories, first_meter)
        for period_idx, volume in enumerate(history)
        if volume is not ...
    ]


def make_report(folio, reported_hour, repaired_hour=None, kind="Fuga", east=1000):
    hour_offsets = {
        "fecha_reporte": reported_hour,
        "fecha_atencion": repaired_hour,
        "fecha_carga": 0,
    }
    location = {"alcaldia": "a", "este_m": east, "norte_m": 1000}
    timestamps = {
        name: START + timedelta(hours=offset)
        for name, offset in hour_offsets.items()
        if offset is not None
    }
    return {"folio": folio, "tipo_falla": kind, **location, **timestamps}


def make_delivery(delivery_id, volume, period=0, source="well"):
    measurement = {"periodo": PERIODS[period], "volumen_m3": volume}
    return {"id_entrega": delivery_id, "alcaldia": "a", "fuente": source, **measurement}


def make_analysis(analysis_id, zone, deviation, is_anomaly=False):
    return {
        "id": analysis_id,
        "alcaldia": zone,
        "desviacion_consumo": deviation,
        "es_anomalia": is_anomaly,
    }


def test_meter_drops_reports_only_sustained_partial_drops(spark, tmp_path):
    sustained_drop = [40, 44, 36, 8, 6, 9]
    drop_to_zero = [40, 40, 40, 0, 0, 0]
    temporary_drop = [40, 40, 40, 5, 5, 40]
    too_recent = [40, 40, 40, 5]
    at_threshold = [40, 40, 40, 10, 10]
    after_outlier = [9, 9000, 9, 9, 9]
    readings = make_readings(
        [
            sustained_drop,
            drop_to_zero,
            temporary_drop,
            too_recent,
            at_threshold,
            after_outlier,
        ]
    )
    result_df = consumption.meter_drops(
        spark, write_dataset(tmp_path, consumo=readings)
    )
    assert to_sorted_tuples(result_df) == [(1, PERIODS[3], 103, 8, 40)]


def test_loss_trend_detects_ten_point_increase_per_period(spark, tmp_path):
    supply = [make_delivery(n, 100, period=n) for n in range(4)]
    folder = write_dataset(
        tmp_path, consumo=make_readings([[90, 80, 70, 60]]), suministro=supply
    )
    # Periods start on days 0, 60, 121 and 182, so the slope is 3035 / 18422.75 points per day.
    assert to_sorted_tuples(network.loss_trend(spark, folder)) == [
        ("A", 4, 25, 40, approx(60.172), True)
    ]


def test_reservoir_outlook_estimates_years_to_minimum_level(spark, tmp_path):
    readings = [
        {
            "id": 10 * reservoir_id + n,
            "reservoir_id": reservoir_id,
            "ts": datetime(2020 + n, 4, 1),
        }
        | {"stored_m3": stored_m3, "capacity_m3": 200}
        for reservoir_id, series in enumerate(
            [(160, 140, 120), (100, 100, 130), (50, 40, 30), (9, 8)]
        )
        for n, stored_m3 in enumerate(series)
    ]
    result_df = network.reservoir_outlook(
        spark, write_dataset(tmp_path, reservoir_readings=readings)
    )
    expected = [
        (0, 3, 2022, 60, -10, 4),
        (1, 3, 2022, 65, 7.5, None),
        (2, 3, 2022, 15, -5, 0),
    ]
    assert to_sorted_tuples(result_df) == [approx(row) for row in expected]


def test_repair_times(spark, tmp_path):
    reports = [
        make_report(1, 0, 24),
        make_report(2, 0, 72),
        make_report(3, 0, 120),
        make_report(4, 0),
        make_report(5, 9, 1),
    ]
    result_df = network.repair_times(spark, write_dataset(tmp_path, reportes=reports))
    assert to_sorted_tuples(result_df) == [("A", 5, 1, 3, 72, approx(200 / 3))]


def test_supply_share_by_source_and_period(spark, tmp_path):
    supply = [
        make_delivery(1, 30),
        make_delivery(1, 30),
        make_delivery(2, 10, source=None),
        make_delivery(3, -5),
    ]
    folder = write_dataset(
        tmp_path, suministro=[*supply, make_delivery(4, 7, period=1)]
    )
    assert to_sorted_tuples(network.share_of_total(spark, folder)) == [
        (PERIODS[0], "unknown", 10, 25),
        (PERIODS[0], "well", 30, 75),
        (PERIODS[1], "well", 7, 100),
    ]


def test_anomaly_cutoff_is_interpolated_80th_percentile(spark, tmp_path):
    populations = dict(zip("ABCDEFGH", [10, 11, 13, 16, 20, 25, 300, 9000]))
    folder = write_dataset(
        tmp_path,
        superficie=[{"alcaldia": zone, "superficie_km2": 1} for zone in populations],
        demografico=[
            {"alcaldia": zone, "poblacion": population}
            for zone, population in populations.items()
        ],
    )
    rows = steps.anomaly_flag(spark, folder).orderBy("anomaly_score").collect()
    # The 80th percentile of eight scores is at index 0.8 * 7 = 5.6, between rows[5] and rows[6].
    cutoff = 0.4 * rows[5].anomaly_score + 0.6 * rows[6].anomaly_score
    assert [row.cutoff for row in rows] == approx([cutoff] * 8)
    assert [row.alcaldia for row in rows if row.es_anomalia == -1] == ["G", "H"]


def test_block_tariff_billing_applies_rate_per_block(spark, tmp_path):
    readings = make_readings([[0, 30, 40, 260]], use=" Doméstico") + make_readings(
        [[5]], use="x", first_meter=2
    )
    folder = write_dataset(tmp_path, consumo=readings)

    def compute_bills(*schedule):
        bills_df = consumption.block_tariff_billing(spark, folder, *schedule)
        return [row[-2:] for row in to_sorted_tuples(bills_df)]

    assert compute_bills() == [(1, 0), (1, 180), (2, 330), (4, 5830), (None, None)]
    assert compute_bills({"X": [(2, 0), (None, 1.5)]})[-1] == (2, 4.5)
    with pytest.raises(ValueError, match="must rise"):
        compute_bills({"X": [(2, 1)]})


def test_client_view_uses_latest_analysis_per_zone(spark, tmp_path):
    analyses = [
        make_analysis(1, "A", 9e3, True),
        make_analysis(2, "A", -50),
        make_analysis(3, "B", 600, True),
    ]
    flow_tables = {
        "consumo": make_readings([[60]]),
        "suministro": [make_delivery(1, 80)],
    }
    result_df = dashboards.client_view(
        spark, write_dataset(tmp_path, anomalias=analyses, **flow_tables), 2
    )
    summary_metrics = (1100, 1200, "1,100.00", 1, 25)
    assert to_sorted_tuples(result_df) == [
        ("A", 2, "Bajo", -50, -100, *summary_metrics),
        ("B", 1, "Alto", 600, 1200, *summary_metrics),
    ]


def test_repairs_are_ranked_by_payback_period(spark, tmp_path):
    folder = write_dataset(
        tmp_path,
        anomalias=[
            make_analysis(1, "Á", 1000),
            make_analysis(2, "B", 1000),
            make_analysis(3, "C", -1),
        ],
        consumo=make_readings([[40]]),
        reportes=[
            make_report(1, 0),
            make_report(2, 0, 5),
            make_report(3, 0, kind="Otro"),
        ],
    )
    result_df = dashboards.repair_payback(
        spark, folder, RepairAssumptions(capacity=0.5)
    )
    assert to_sorted_tuples(result_df) == [
        ("B", 1000, 18, 0, 3000, 9000, approx(1 / 3), 800, 1),
        ("Á", 1000, 8.25, 1, 4500, 4125, approx(12 / 11), 175, 2),
    ]


def test_inspection_worklist_includes_only_unresolved_anomalies(spark, tmp_path):
    stopped = [20, 0, 0, 0]
    dropped = [40, 40, 40, 5, 4]
    spiking = [10, 10, 10, 25, None]
    recovered = [10, 10, 10, 90, 10]
    never_used = [0, 0, 0]
    readings = make_readings([stopped, dropped, spiking, recovered, never_used])
    folder = write_dataset(tmp_path, consumo=readings)
    assert to_sorted_tuples(
        consumption.inspection_worklist(spark, folder).drop("alcaldia", "periodo")
    ) == [
        (1, "stopped", 0, 20, 20, 120, 2),
        (2, "drop", 4, 40, 36, 306, 1),
        (3, "spike", 25, 10, 15, 90, 3),
    ]


def test_imputes_missing_readings_from_meter_baseline_and_seasonality(spark, tmp_path):
    readings = make_readings([[10, ..., -1], [30, 40, 60], [..., ..., None]])
    result_df = consumption.estimate_missing_readings(
        spark, write_dataset(tmp_path, consumo=readings)
    )
    assert to_sorted_tuples(result_df) == [
        (1, PERIODS[1], "skipped", 1, 20),
        (1, PERIODS[2], "unusable", 1, 30),
        (3, PERIODS[2], "unusable", 0, None),
    ]


def test_repair_fails_if_same_fault_recurs_within_window_and_radius(spark, tmp_path):
    recurrences = [
        make_report(3, 16, kind=" fuga", east=1100),
        make_report(2, 730),
        make_report(4, 16),
    ]
    unrelated = [
        make_report(5, 10),
        make_report(6, 731),
        make_report(7, 20, east=1101),
        make_report(8, 20, kind="Otro"),
    ]
    folder = write_dataset(
        tmp_path, reportes=[make_report(1, 0, 10), *recurrences, *unrelated]
    )
    repaired_at = START + timedelta(hours=10)
    assert to_sorted_tuples(network.failed_repairs(spark, folder)) == [
        (1, "FUGA", repaired_at, 3, 3, 6)
    ]


def test_forecast_follows_prior_year_seasonality(spark, tmp_path):
    seasonal_volumes = [100, 100, 100, 120, 110, 80]
    readings = make_readings([seasonal_volumes + seasonal_volumes[:4]]) + make_readings(
        [[5, 5]], zone="b", first_meter=2
    )
    result_df = consumption.forecast_zone_demand(
        spark, write_dataset(tmp_path, consumo=readings)
    )
    assert to_sorted_tuples(result_df) == [
        ("A", period, 9, approx(910 / 9), approx(forecast), actual)
        for period, forecast, actual in zip(
            PERIODS[9:], seasonal_volumes[3:], [120, None, None]
        )
    ]


def test_forecast_beats_mean_baseline_without_data_leakage(spark):
    readings_df, aliases_df = Dataset(spark, get_sample_folder("sf0.01")).read_all(
        "consumo", "aliases"
    )
    forecast_df, history_only_forecast_df = (
        seasons.forecast_zone_demand(df, aliases_df, PERIODS[9])
        for df in (readings_df, readings_df.filter(F.col("periodo") < PERIODS[9]))
    )
    assert_results_equal(
        history_only_forecast_df.drop("actual_m3"), forecast_df.drop("actual_m3")
    )
    errors = seasons.compute_forecast_errors(forecast_df).first()
    assert errors.forecast_mae < 0.95 * errors.plain_mean_mae

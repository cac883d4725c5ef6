"""Test that streaming results match batch results regardless of order, batching or failures."""

import random
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from caudal.jobs.scoring import train_models
from caudal.plans.master import build_master_table
from caudal.queries.scoring import score_with_saved_models
from caudal.sources.datasets import Dataset
from caudal.sources.files import HadoopFileSystem
from caudal.streaming.balance import StreamingBillingTotals, LiveLosses, RunningTotals
from caudal.streaming.faults import DailyReports, ReportBursts
from caudal.streaming.feeds import run_available_now, read_file_stream
from caudal.streaming.leads import LiveLeads
from caudal.streaming.meters import MeterAlerts
from caudal.streaming.reservoirs import ReservoirLevels
from caudal.streaming.zones import LiveMaster, LiveRisk
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import (
    assert_results_equal,
    get_query_plan,
    settings,
    run_reference_query,
    to_sorted_tuples,
    write_dataset,
    write_rows,
)

JOBS = {
    "build_master": LiveMaster,
    "billed_by_period": StreamingBillingTotals,
    "heavy_losses": LiveLosses,
    "daily_reports": DailyReports,
    "report_bursts": ReportBursts,
    "meter_alerts": partial(MeterAlerts, since=date(2025, 1, 1)),
    "reservoir_levels": ReservoirLevels,
    "lead_desk": LiveLeads,
}
PERIOD = date(2025, 1, 1)


class StreamingJobHarness:
    """Writes input batches for a streaming job and restarts it from its checkpoint on each run."""

    def __init__(self, spark, folder, job_factory, data):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0
        self.job = job_factory(Dataset(spark, data), str(folder / "job"))

    def deliver(self, **tables):
        self.deliveries += 1
        for name in self.job.FEEDS:
            path = self.folder / name / f"{self.deliveries}.parquet"
            write_rows(path, name, tables.get(name, []))
        return self.run()

    def run(self):
        streams = [
            read_file_stream(self.spark, name, str(self.folder / name))
            for name in self.job.FEEDS
        ]
        run_available_now(self.job.writer(*streams))
        return self.job.read()


def shuffled_batches():
    rng = random.Random(5)
    tables = {
        name: rng.sample(rows, len(rows))
        for name, rows in generate_edge_case_tables().items()
    }
    return [
        {name: rows[batch_index::3] for name, rows in tables.items()}
        for batch_index in range(3)
    ]


def make_reading(reading_id, zone, volume, meter=1):
    return {
        "id_lectura": reading_id,
        "id_toma": meter,
        "alcaldia": zone,
        "periodo": PERIOD,
        "consumo_total": volume,
        "fecha_carga": datetime(2025, 3, 1),
    }


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_stream_matches_batch_result(cluster, awkward, tmp_path, name):
    harness = StreamingJobHarness(cluster, tmp_path, JOBS[name], awkward)
    for batch in shuffled_batches():
        result_df = harness.deliver(**batch)
    expected = run_reference_query(awkward, name)
    assert expected.num_rows > 0
    assert_results_equal(result_df.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("build_master", "totals"),
        ("heavy_losses", "ledger"),
        ("heavy_losses", "totals"),
        ("build_master", "master"),
        ("report_bursts", "runs"),
        ("lead_desk", "leads"),
    ],
)
def test_batch_replay_after_post_commit_failure_is_idempotent(
    spark, awkward, tmp_path, monkeypatch, name, table
):
    first_batch, second_batch, third_batch = shuffled_batches()
    harness = StreamingJobHarness(spark, tmp_path, JOBS[name], awkward)
    harness.deliver(**first_batch)
    original_create_json = HadoopFileSystem.create_json

    def commit_then_fail(fs, path, document):
        original_create_json(fs, path, document)
        if f"/{table}/" in path:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(HadoopFileSystem, "create_json", commit_then_fail)
        harness.deliver(
            **{
                source: second_batch[source] + third_batch[source]
                for source in second_batch
            }
        )
    expected = run_reference_query(awkward, name)
    assert_results_equal(harness.run().select(*expected.column_names), expected)


def test_streaming_scores_match_batch_scores_from_saved_models(
    spark, awkward, tmp_path
):
    models_path = str(tmp_path / "models")
    train_models(build_master_table(Dataset(spark, awkward), 2024), models_path)
    harness = StreamingJobHarness(
        spark, tmp_path, partial(LiveRisk, models_path=models_path, year=2025), awkward
    )
    for batch in shuffled_batches():
        scores_df = harness.deliver(**batch)
    master_df = build_master_table(Dataset(spark, awkward), 2025)
    expected_df = score_with_saved_models(spark, awkward).join(master_df, "alcaldia")
    assert_results_equal(scores_df, expected_df.select(*scores_df.columns))


def test_correction_retracts_exact_previous_value(spark, empty, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, StreamingBillingTotals, empty)
    harness.job.running = RunningTotals(spark, harness.job.folder, fold_every=2)
    harness.deliver(
        consumo=[make_reading(1, "a", 0.1, meter=2), make_reading(2, "a", 1e300)]
    )
    after_zone_change_df = harness.deliver(consumo=[make_reading(4, "b", 5.0)])
    assert to_sorted_tuples(after_zone_change_df) == [
        ("A", PERIOD, 1, 0.1),
        ("B", PERIOD, 1, 5.0),
    ]
    after_null_volume_df = harness.deliver(
        consumo=[make_reading(3, "a", 9.0), make_reading(5, "b", None)]
    )
    assert to_sorted_tuples(after_null_volume_df) == [("A", PERIOD, 1, 0.1)]


def test_loss_is_reported_only_while_above_threshold(spark, empty, tmp_path):
    supply_record = {
        "id_entrega": 1,
        "alcaldia": "a",
        "periodo": PERIOD,
        "volumen_m3": 10.0,
    }
    harness = StreamingJobHarness(spark, tmp_path, LiveLosses, empty)
    assert to_sorted_tuples(harness.deliver(consumo=[make_reading(1, "a", 2.0)])) == []
    assert to_sorted_tuples(harness.deliver(suministro=[supply_record])) == [
        ("A", PERIOD, 10.0, 2.0, 80.0)
    ]
    assert (
        to_sorted_tuples(
            harness.deliver(
                suministro=[supply_record], consumo=[make_reading(2, "a", 6.0)]
            )
        )
        == []
    )


def test_late_report_merges_two_bursts(spark, empty, tmp_path):
    def make_reports(*days):
        return [
            {"folio": day, "alcaldia": "a", "fecha_reporte": datetime(2025, 1, day)}
            for day in days
        ]

    harness = StreamingJobHarness(spark, tmp_path, ReportBursts, empty)
    assert harness.deliver(reportes=make_reports(1, 2, 3, 5, 6, 7, 9)).count() == 2
    merged_df = harness.deliver(reportes=make_reports(4, 7))
    assert to_sorted_tuples(merged_df) == [
        ("A", datetime(2025, 1, 1), datetime(2025, 1, 7), 7)
    ]


def test_new_reading_upserts_its_zone_and_rescores_only_changed_and_imputed_zones(
    spark, awkward, tmp_path
):
    zones = [{"alcaldia": zone, "superficie_km2": 1, "poblacion": 2} for zone in "ABCD"]
    folder = write_dataset(tmp_path / "data", superficie=zones, demografico=zones)
    models_path = str(tmp_path / "models")
    train_models(build_master_table(Dataset(spark, awkward)), models_path)
    harness = StreamingJobHarness(
        spark, tmp_path, partial(LiveRisk, models_path=models_path, year=2025), folder
    )
    harness.deliver(
        consumo=[
            make_reading(reading_id, zone, 10.0)
            for reading_id, zone in enumerate("abc")
        ]
    )
    scores_df = harness.deliver(consumo=[make_reading(9, "b", 30.0)])
    assert [row[1] for row in to_sorted_tuples(scores_df)] == [10, 40, 10, 20]
    assert [
        row[0] for row in to_sorted_tuples(harness.job.master.master.read_last_change())
    ] == ["B"]
    assert [
        row[0] for row in to_sorted_tuples(harness.job.ratings.read_last_change())
    ] == ["B", "D"]


def test_late_reading_scans_only_its_own_period_and_meter(spark, empty, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, StreamingBillingTotals, empty)
    later_period = {"periodo": date(2025, 3, 1)}
    first_batch = [
        make_reading(1, "a", 1.0),
        make_reading(2, "b", 2.0, meter=2),
        make_reading(3, "a", 4.0) | later_period,
    ]
    harness.deliver(consumo=first_batch)
    corrupt_partition(tmp_path / "job", "periodo=2025-03-01")
    harness.deliver(consumo=[make_reading(4, "a", 8.0)])
    assert to_sorted_tuples(harness.job.billing.read_last_change()) == [
        ("A", PERIOD, 1, 8.0)
    ]
    ledger = harness.job.running.ledger
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_query_plan(
            ledger.matching(ledger.read_last_change().select(*ledger.key))
        )
    assert "LessThanOrEqual(record,1)" in plan


def test_new_report_prunes_old_partitions_and_writes_only_its_burst(
    spark, empty, tmp_path
):
    def make_reports(month, *days):
        return [
            {"folio": day, "alcaldia": "a", "fecha_reporte": datetime(2025, month, day)}
            for day in days
        ]

    harness = StreamingJobHarness(spark, tmp_path, ReportBursts, empty)
    harness.deliver(
        reportes=make_reports(1, 1, 2, 3) + make_reports(2, 1, 2, 3, 26, 27, 28)
    )
    corrupt_partition(tmp_path / "job", "month=2025-01-01")
    harness.deliver(reportes=make_reports(3, 1))
    changes_df = harness.job.bursts.log.read_last_change().select(
        "last_report", "reports", "_live"
    )
    assert to_sorted_tuples(changes_df) == [
        (datetime(2025, 2, 28), 3, False),
        (datetime(2025, 3, 1), 4, True),
    ]


def corrupt_partition(folder, partition):
    """Corrupt the given partition in every table so that any attempt to scan it fails."""
    files = list(folder.glob(f"*/write=*/{partition}/*.parquet"))
    assert files
    for file in files:
        file.write_text("spoilt for the test")

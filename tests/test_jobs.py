"""Tests for job outputs, idempotency, failure recovery and invalid input handling."""

import shutil
from dataclasses import asdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from caudal import schemas
from caudal.jobs import refresh
from caudal.jobs.leads import LeadStore
from caudal.jobs.loads import CurrentReadings, CurrentReports, ZoneStatus
from caudal.jobs.master import IncrementalMaster, write_master
from caudal.jobs.publish import publish, published_table
from caudal.jobs.scoring import load_models, score_master, train_models
from caudal.jobs.validation import validate_consumption
from caudal.plans.master import MASTER_SCHEMA, build_activity, build_master_table
from caudal.plans.scoring import ScoringConfig, score_zones, standardize_zone_features
from caudal.queries import dashboards
from caudal.queries.leads import INTAKE_TIME
from caudal.session import create_small_df
from caudal.sources.datasets import Dataset
from caudal.sources.files import HadoopFileSystem
from caudal.sources.keyed_tables import read_table
from caudal.sources.tables import LoadId
from tests.helpers import (
    assert_results_equal,
    run_sql,
    run_reference_query,
    to_sorted_tuples,
    write_dataset,
    write_rows,
)


@pytest.fixture
def data(spark, awkward):
    return Dataset(spark, awkward)


def power_cut(*_, **__):
    raise OSError("power cut")


def test_master_matches_hand_computed_values(spark, tmp_path):
    def make_rows(column, values):
        return [{"alcaldia": name, column: value} for name, value in values.items()]

    consumption = {"Norte": 1500, "NORTE": 500, "peña": 2000, "VACIO": 500, "ISLA": 7}
    folder = write_dataset(
        tmp_path / "in",
        superficie=make_rows(
            "superficie_km2", {"NORTE": 10, "PEÑA": 20, "RIO": 5, "VACIO": 0}
        ),
        demografico=make_rows(
            "poblacion", {" norte": 1000, "La Peña": 500, "Río": 150, "vacio": 0}
        ),
        consumo=make_rows("consumo_total", consumption),
        reportes=make_rows("folio", {"norte": 1, "NORTE": 2, "río": 3, None: 4}),
        aliases=make_rows("variante", {"PENA": "LA PENA"}),
    )
    master_df = write_master(Dataset(spark, folder), str(tmp_path / "master")).read()
    assert master_df.columns == [*MASTER_SCHEMA.names, *schemas.CENSUS.names[2:]]
    assert to_sorted_tuples(
        master_df.select(*MASTER_SCHEMA.names).drop("vocacion_principal")
    ) == [
        ("NORTE", 10, 1000, 2000, 2, 2, 100),
        ("PENA", 20, 500, 2000, 0, 4, 25),
        ("RIO", 5, 150, 1500, 1, 3, 30),
        ("VACIO", 0, 0, 500, 0, 3, pytest.approx(155 / 3)),
    ]


def test_failed_master_build_writes_no_output(spark, awkward, tmp_path):
    data = Dataset(spark, awkward, {"reportes": str(tmp_path / "lost.csv")})
    with pytest.raises(FileNotFoundError, match="lost.csv"):
        write_master(data, str(tmp_path / "master"))
    assert not (tmp_path / "master").exists()


def test_missing_master_or_models_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="master"):
        score_master(spark, str(tmp_path / "master"), str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No saved models"):
        load_models(spark, str(tmp_path))


def test_saved_models_reproduce_training_scores(spark, data, tmp_path):
    master_df = build_master_table(data)
    scoring = score_zones(standardize_zone_features(master_df))
    train_models(master_df, str(tmp_path))
    loaded_models = load_models(spark, str(tmp_path))
    assert asdict(loaded_models) == asdict(scoring.models)
    assert_results_equal(
        loaded_models.rate(master_df).select(*scoring.zones.columns), scoring.zones
    )


def test_repeated_or_invalid_publish_leaves_table_unchanged(spark, tmp_path):
    results_df = create_small_df(
        spark,
        [("B", 2.5, 9.0, 1.0, -1, "Alto"), ("A", 3.5, 7.0, 0.0, 1, "Bajo")],
        "alcaldia string, poblacion double, consumo_total double, desviacion_consumo double,"
        " es_anomalia int, riesgo string",
    )
    table = published_table(spark, str(tmp_path))
    expected_timestamp = datetime(2025, 12, 31, 18)
    for _ in range(2):
        publish(results_df, table, datetime(2026, 1, 1))
    with pytest.raises(ValueError, match="not_null on alcaldia"):
        publish(results_df.replace("A", None), table)
    assert to_sorted_tuples(table.read()) == [
        (1, "A", 4, 7.0, 0.0, False, "Bajo", expected_timestamp),
        (2, "B", 2, 9.0, 1.0, True, "Alto", expected_timestamp),
    ]


def test_refresh_reruns_only_stale_stages(spark, awkward, tmp_path, monkeypatch):
    source_dir = shutil.copytree(awkward, tmp_path / "sources")

    def make_job(config=ScoringConfig()):
        return refresh.Refresh(
            Dataset(spark, str(source_dir)), str(tmp_path / "out"), config
        )

    with monkeypatch.context() as patch, pytest.raises(
        refresh.StageFailed, match="master"
    ):
        patch.setattr(HadoopFileSystem, "create_json", power_cut)
        make_job().run()
    assert make_job().run(until="master") == ["master"]
    assert make_job().run() == ["results", "published"]
    assert make_job().run() == []
    published_rows = to_sorted_tuples(make_job().published.read())

    monkeypatch.setattr(refresh, "score_master", power_cut)
    with pytest.raises(refresh.StageFailed, match="results"):
        make_job(ScoringConfig(contamination=0.1)).run()
    write_rows(source_dir / "reportes.parquet", "reportes", [])
    assert make_job().run(until="master") == ["master"]
    assert to_sorted_tuples(make_job().published.read()) == published_rows


def test_incremental_master_applies_each_load_exactly_once(
    data, awkward, tmp_path, monkeypatch
):
    def build_load(condition):
        return build_activity(
            *[df.filter(condition) for df in data.read_all("consumo", "reportes")]
        )

    master = IncrementalMaster(data, str(tmp_path))
    earlier_df = build_load("fecha_carga < '2025-07-01'")
    later_df = build_load("fecha_carga >= '2025-07-01'")
    master.apply(earlier_df, LoadId("earlier"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(master.master, "upsert", power_cut)
        master.apply(later_df, LoadId("later"))
    for load_df, name in [
        (later_df, "later"),
        (earlier_df, "earlier"),
        (later_df, "later"),
    ]:
        IncrementalMaster(data, str(tmp_path)).apply(load_df, LoadId(name))
    assert_results_equal(
        master.read(), run_reference_query(awkward, "incremental_master")
    )


def test_incremental_master_applies_new_alias_to_earlier_loads(spark, tmp_path):
    readings = [
        {"alcaldia": "a", "consumo_total": 1},
        {"alcaldia": "old a", "consumo_total": 10},
    ]
    tables = {"superficie": [{"alcaldia": "A"}, {"alcaldia": "B"}], "consumo": readings}
    new_aliases = [{"variante": "old a", "alcaldia": "a"}]
    totals = []
    for load_number, aliases in enumerate(
        [[], [], new_aliases, new_aliases, new_aliases]
    ):
        data = Dataset(
            spark, write_dataset(tmp_path / str(load_number), **tables, aliases=aliases)
        )
        master = IncrementalMaster(data, str(tmp_path / "stored"), fold_every=3)
        master.apply(
            build_activity(*data.read_all("consumo", "reportes")),
            LoadId("daily", load_number),
        )
        totals.append(
            [zone.consumo_total for zone in master.read().orderBy("alcaldia").collect()]
        )
    assert totals == [[1, 1], [2, 2], [33, 33], [44, 44], [55, 55]]


@pytest.mark.parametrize(
    ("store", "table", "query"),
    [
        (CurrentReadings, "consumo", "upsert_consumption"),
        (CurrentReports, "reportes", "upsert_reports"),
        (ZoneStatus, "anomalias", "upsert_zone_status"),
    ],
)
def test_interrupted_merge_can_be_retried(
    spark, data, tmp_path, monkeypatch, store, table, query
):
    source_df = data.read(table)
    target = store(spark, str(tmp_path))
    in_first_batch = F.hash(*source_df.columns) > 0
    target.merge(source_df.filter(in_first_batch))
    snapshot = target.read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFileSystem, "create_json", power_cut)
        target.merge(source_df.filter(~in_first_batch))
    assert_results_equal(target.read(), snapshot)
    target.merge(source_df.filter(~in_first_batch))
    target.merge(source_df.filter(in_first_batch))
    expected = run_reference_query(data.folder, query)
    assert_results_equal(target.read().select(*expected.column_names), expected)


def test_each_distinct_record_is_accepted_or_quarantined_unchanged(data, tmp_path):
    accepted_df, quarantined_df = validate_consumption(data, str(tmp_path))
    columns = schemas.CONSUMPTION.names
    combined_df = accepted_df.select(*columns).union(quarantined_df.select(*columns))
    assert_results_equal(combined_df, data.read("consumo").distinct())
    assert accepted_df.filter("zone_key IS NULL").isEmpty()


def test_unparseable_volume_is_quarantined_with_raw_value(spark, awkward, tmp_path):
    path = tmp_path / "consumo.csv"
    path.write_text(
        "id_toma,periodo,alcaldia,consumo_total\n1,2025-01-01,x,s/d\n2,,x,3\n"
    )
    data = Dataset(spark, awkward, {"consumo": str(path)})
    _, quarantined_df = validate_consumption(data, str(tmp_path / "out"))
    assert to_sorted_tuples(quarantined_df.select("id_toma", "reason", "mistyped")) == [
        (1, "mistyped_value", '{"consumo_total":"s/d"}'),
        (2, "no_period", None),
    ]


def test_lead_batches_are_idempotent_and_quarantine_rejected_records(
    spark, data, tmp_path
):
    store = LeadStore(spark, str(tmp_path))
    for _ in range(2):
        store.start_from(data.read("leads"))
        store.take_in(data.read("lead_forms"), INTAKE_TIME)
        store.change_statuses(data.read("status_changes"))

    leads_df = read_table(spark, str(tmp_path / "leads"))
    ingested, updated = (
        run_reference_query(data.folder, name) for name in ("lead_intake", "lead_desk")
    )
    assert_results_equal(leads_df.drop("status"), ingested.drop_columns("status"))
    assert_results_equal(
        leads_df.select("id", "status"), updated.select(["id", "status"])
    )

    rejected_forms_sql = (
        "SELECT DISTINCT id_envio FROM lead_forms WHERE id || nombre || email IS NULL"
    )
    rejected_changes_sql = f"""
        SELECT DISTINCT seq FROM status_changes
        WHERE (id IN {tuple(ingested["id"].to_pylist())}
               AND nuevo_estatus IN ('Nuevo', 'En Seguimiento', 'Atendido')) IS NOT TRUE
    """
    assert_results_equal(
        store.rejected_forms.read().select("id_envio"),
        run_sql(data.folder, rejected_forms_sql),
    )
    assert_results_equal(
        store.rejected_changes.read().select("seq"),
        run_sql(data.folder, rejected_changes_sql),
    )


def test_late_batch_does_not_overwrite_newer_status_changes(spark, data, tmp_path):
    store = LeadStore(spark, str(tmp_path))
    changes_df = data.read("status_changes")
    store.start_from(data.read("leads"))
    for batch_filter in ("seq >= 125", "seq < 125"):
        store.change_statuses(changes_df.filter(batch_filter))
    expected = run_reference_query(data.folder, "lead_status_update").select(
        ["id", "status"]
    )
    assert_results_equal(store.leads.read().select("id", "status"), expected)


def test_status_change_for_unknown_lead_stays_rejected(spark, tmp_path):
    def make_df(name, table, **row):
        return Dataset(spark, write_dataset(tmp_path / name, **{table: [row]})).read(
            table
        )

    store = LeadStore(spark, str(tmp_path / "book"))
    store.change_statuses(
        make_df("early", "status_changes", seq=9, id=1, nuevo_estatus="Atendido")
    )
    # The contact details are synthetic test data.
    store.take_in(
        make_df(
            "form", "lead_forms", id_envio=1, id=1, nombre="A", email="a@example.org"
        )
    )
    late_change_df = make_df(
        "late", "status_changes", seq=5, id=1, nuevo_estatus="En Seguimiento"
    )
    store.change_statuses(late_change_df)
    assert to_sorted_tuples(store.leads.read().select("status")) == [
        ("En Seguimiento",)
    ]
    assert to_sorted_tuples(store.rejected_changes.read().select("seq", "reason")) == [
        (9, "unknown_lead")
    ]


def test_dashboards_preserve_published_risk_levels(spark, tmp_path):
    results_df = create_small_df(
        spark,
        [("A", 1.0, 9.0, 60.0, 1, "Medio"), ("B", 1.0, 9.0, 900.0, -1, "Bajo")],
        "alcaldia string, poblacion double, consumo_total double, desviacion_consumo double,"
        " es_anomalia int, riesgo string",
    )
    folder = str(tmp_path)
    table = published_table(spark, str(tmp_path / "anomalias"))
    publish(results_df, table)
    status = ZoneStatus(spark, str(tmp_path / "status"))
    status.merge(table.read())
    views = dashboards.zone_ranking(spark, folder), dashboards.audit_table(
        spark, folder
    )
    for view in (*views, status.read()):
        assert to_sorted_tuples(view.select("alcaldia", "riesgo")) == [
            ("A", "Medio"),
            ("B", "Bajo"),
        ]
    assert dashboards.client_summary(spark, folder).first().alertas_criticas == 0
    assert dashboards.analysis_history(spark, folder).first().medio == 1

"""End-to-end CLI tests, from CSV sources with minimal columns to stored tables."""

import csv

import pytest

from caudal.cli import main
from caudal.sources.datasets import read_any_format
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import assert_results_equal, run_reference_query, write_rows

ZONES = range(16)


@pytest.fixture
def plain_files(tmp_path):
    files = {
        "superficie.csv": ["alcaldia,superficie_km2,vocacion_principal"]
        + [f"ZONA {n},{20 + 3 * n}.5,Vivienda/Comercio" for n in ZONES],
        "censo 2020.csv": ["alcaldia,poblacion,P_vivoe,t_vivoe"]
        + [f"Zóna {n},{1000 + n * n * 37},{n},4.75" for n in ZONES],
        "consumo.csv": ["consumo_total,alcaldia"]
        + [f"{n * 91},zona {n % 16}" for n in range(70)],
        "reportes.csv": ["alcaldia"] + [f"Zona {n * n % 16}" for n in range(30)],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    return [tmp_path, f"--source=demografico={tmp_path}/censo 2020.csv"]


def run(*args):
    assert main([str(arg) for arg in args]) == 0


def read_csv_rows(folder):
    lines_per_file = [
        part_file.read_text().splitlines() for part_file in folder.glob("*.csv")
    ]
    return [row for lines in lines_per_file for row in csv.DictReader(lines)]


def test_csv_to_dashboard_end_to_end(spark, plain_files, tmp_path, capsys):
    output_dir = tmp_path / "out"
    for _ in range(2):
        run("build-master", *plain_files, output_dir / "master")
        run("score", output_dir / "master", output_dir)
    run(
        "publish",
        output_dir / "results",
        output_dir / "anomalias",
        "--run-time",
        "2026-01-01T12:00",
    )
    run("query", "record_counts", output_dir, "--out", output_dir / "counts")

    (confidence,) = read_csv_rows(output_dir / "confidence")
    assert (
        f"Detection confidence: {confidence['confidence_text']}"
        in capsys.readouterr().out
    )
    assert [row["k"] for row in read_csv_rows(output_dir / "elbow")] == [
        str(k) for k in range(1, 11)
    ]
    for name in ("master", "results", "pca"):
        csv_df = spark.read.csv(str(output_dir / name), header=True)
        assert (
            csv_df.count() == 16
            and csv_df.columns == read_any_format(spark, str(output_dir / name)).columns
        )
    assert {row["t_vivoe"] for row in read_csv_rows(output_dir / "results")} == {"4.75"}
    assert read_csv_rows(output_dir / "counts") == [
        {"total_registros": "16", "anomalias_totales": "3"}
    ]


def test_train_and_rate_commands(spark, plain_files, tmp_path):
    run(
        "train",
        *plain_files,
        tmp_path / "models",
        "--contamination",
        "0.5",
        "--segments",
        "2",
    )
    run("rate", *plain_files, tmp_path / "models", tmp_path / "rated")
    scored_rows = read_csv_rows(tmp_path / "rated")
    assert sum(row["es_anomalia"] == "-1" for row in scored_rows) == 8
    assert {row["cluster_kmeans"] for row in scored_rows} == {"0", "1"}


def test_report_creates_output_folder_and_overwrites_on_rerun(spark, awkward, tmp_path):
    for _ in range(2):
        run("report", awkward, tmp_path / "new")
    for name in ("storage_trend", "network_efficiency", "map_cells"):
        expected = run_reference_query(awkward, name)
        assert_results_equal(
            read_any_format(spark, str(tmp_path / "new" / name)), expected
        )
        assert len(read_csv_rows(tmp_path / "new" / name)) == expected.num_rows


@pytest.mark.parametrize(
    ("command", "table", "query"),
    [
        (["merge", "consumo"], ".", "upsert_consumption"),
        (["update-master", "--load", "monday"], "master", "build_master"),
    ],
)
def test_load_populates_target_table(spark, awkward, tmp_path, command, table, query):
    run(*command, awkward, tmp_path / "stored")
    run("show", tmp_path / "stored" / table, "--out", tmp_path / "export")
    exported_df = read_any_format(spark, str(tmp_path / "export"))
    expected = run_reference_query(awkward, query)
    assert_results_equal(exported_df.select(*expected.column_names), expected)


def test_leads_loads_forms_before_applying_status_updates(spark, awkward, tmp_path):
    run("leads", awkward, tmp_path)
    columns = ["id", "nombre", "email", "status"]
    leads_df = read_any_format(spark, str(tmp_path / "leads"))
    assert_results_equal(
        leads_df.select(columns),
        run_reference_query(awkward, "lead_desk").select(columns),
    )


def test_validate_rerun_supersedes_previous_write(spark, awkward, tmp_path, capsys):
    for _ in range(2):
        run("validate", awkward, tmp_path)
    assert "negative_volume" in capsys.readouterr().out
    run("superseded", tmp_path)
    assert capsys.readouterr().out.split() == [str(min(tmp_path.glob("write=*")))]


def test_stream_processes_all_available_files(spark, awkward, tmp_path):
    table = "reservoir_readings"
    for part in range(2):
        write_rows(
            tmp_path / table / f"{part}.parquet",
            table,
            generate_edge_case_tables()[table][part::2],
        )
    run(
        "stream",
        "reservoirs",
        awkward,
        tmp_path,
        tmp_path / "job",
        "--files-per-batch",
        1,
    )
    levels_df = read_any_format(spark, str(tmp_path / "job" / "levels"))
    assert_results_equal(levels_df, run_reference_query(awkward, "reservoir_levels"))


def test_failure_returns_nonzero_exit_code_and_prints_error(spark, tmp_path, capsys):
    assert main(["refresh", str(tmp_path), str(tmp_path / "out")]) == 1
    assert "Stage master failed: No superficie" in capsys.readouterr().err


def test_client_view_rerun_with_new_tariff_overwrites_output(spark, awkward, tmp_path):
    for tariff in (18, 2):
        run("client-view", awkward, tmp_path, "--tariff", tariff)
    rows = read_csv_rows(tmp_path)
    expected = run_reference_query(awkward, "client_view")
    assert len(rows) == expected.num_rows and list(rows[0]) == expected.column_names
    cost_at_original_tariff = expected["dinero_exceso"][0].as_py()
    assert float(rows[0]["dinero_exceso"]) == pytest.approx(cost_at_original_tariff / 9)


def test_query_applies_known_parameters_and_rejects_unknown(
    spark, awkward, tmp_path, capsys
):
    terms_arg = 'terms={"base_cost": 7, "cost_per_leak": 0, "tariff": 3}'
    schedule_arg = "schedule={}"
    run(
        "query",
        "repair_payback",
        awkward,
        "--set",
        terms_arg,
        "--set",
        schedule_arg,
        "--out",
        tmp_path,
    )
    assert {(row["repair_cost"], row["tariff"]) for row in read_csv_rows(tmp_path)} == {
        ("7.0", "3.0")
    }
    assert main(["query", "client_summary", awkward, "--set", "price=1"]) == 1
    assert "no parameter price; it has tariff" in capsys.readouterr().err

"""Scalability tests covering query plans, fault tolerance and cluster configuration."""

import re
from types import SimpleNamespace

import pytest

from caudal.plans.master import build_unimputed_master
from caudal.queries.catalog import discover_queries
from caudal.session import CHECKPOINT_DIR_KEY, get_checkpoint_dir
from caudal.sources.datasets import Dataset
from tests.helpers import (
    assert_results_equal,
    get_query_plan,
    get_sample_folder,
    settings,
    run_reference_query,
)


@pytest.fixture
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield spark


def get_scan_pushdown(df, table):
    """Return the pushed filters and projected columns of the plan's only scan of `table`."""
    (line,) = [
        line for line in get_query_plan(df).splitlines() if f"/{table}.parquet" in line
    ]
    scan = re.search(r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", line)
    return scan[1], {column.partition(":")[0] for column in scan[2].split(",")}


def test_master_scans_each_large_source_once_with_pushdown(whole_plans):
    master_df = build_unimputed_master(
        Dataset(whole_plans, get_sample_folder("sf0.001")), year=2025
    )
    filters, columns = get_scan_pushdown(master_df, "consumo")
    assert "GreaterThanOrEqual(periodo,2025-01-01)" in filters
    assert columns == {"alcaldia", "periodo", "consumo_total"}
    filters, columns = get_scan_pushdown(master_df, "reportes")
    assert "LessThan(fecha_reporte,2026-01-01" in filters
    assert columns == {"alcaldia", "fecha_reporte"}


@pytest.mark.parametrize(
    ("name", "table", "pushed", "unread"),
    [
        (
            "meter_spikes",
            "consumo",
            "IsNotNull(id_toma)",
            {"alcaldia", "observacion", "uso"},
        ),
        (
            "approx_consumption_quantiles",
            "consumo",
            "OrEqual(consumo_total,0.0)",
            {"id_toma"},
        ),
        ("zone_water_balance", "suministro", "OrEqual(volumen_m3,0.0)", {"fuente"}),
        ("critical_point", "reservoir_readings", "GreaterThan(capacity_m3,0.0)", set()),
        ("anomaly_filter", "anomalias", "EqualTo(es_anomalia,true)", set()),
        ("lead_funnel", "status_changes", "In(nuevo_estatus", {"fecha_cambio"}),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    whole_plans, name, table, pushed, unread
):
    filters, columns = get_scan_pushdown(
        discover_queries()[name](whole_plans, get_sample_folder("sf0.001")), table
    )
    assert pushed in filters
    assert not columns & unread


@pytest.mark.parametrize(
    "name", ["meter_spikes", "meter_zero_runs", "persistent_high_risk"]
)
def test_duplicates_are_partially_aggregated_before_first_of_two_shuffles(spark, name):
    stages = get_query_plan(
        discover_queries()[name](spark, get_sample_folder("sf0.001"))
    ).split("Exchange")
    assert len(stages) == 3
    assert "partial_max" in stages[-1] and "Window" not in stages[-1] + stages[-2]


@pytest.mark.parametrize(
    "name", ["per_capita_ranking", "demographic_rates", "report_incidents"]
)
def test_query_recovers_from_loss_of_all_shuffle_files(cluster, awkward, name):
    result_df = discover_queries()[name](cluster, awkward)
    result_df.toArrow()
    spark_env = cluster.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_results_equal(result_df, run_reference_query(awkward, name))


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR_KEY: "hdfs:///scratch"}
    )
    assert (
        [get_checkpoint_dir(configured_spark)] == checkpoint_dirs == ["hdfs:///scratch"]
    )

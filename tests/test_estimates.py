"""Test that approximate queries stay within their documented error bounds."""

import numpy as np
import pytest

from caudal.queries import consumption
from caudal.queries.statements import load_statement
from tests.helpers import run_sql, get_sample_folder, to_sorted_tuples


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward):
    return awkward if request.param == "awkward" else get_sample_folder("sf0.1")


def assert_near_rank(values, estimate, quantile):
    min_rank = (values < estimate - 1e-9).sum() + 1
    max_rank = (values <= estimate + 1e-9).sum()
    tolerance = 0.001 * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    sql = """
        SELECT periodo, coalesce(uso, 'unknown'), list(consumo_total) FROM consumo
        WHERE periodo IS NOT NULL AND isfinite(consumo_total) AND consumo_total >= 0 GROUP BY ALL
    """
    approx_rows = to_sorted_tuples(
        consumption.approx_consumption_quantiles(spark, folder)
    )
    for row, (*group_key, volumes) in zip(
        approx_rows, to_sorted_tuples(run_sql(folder, sql)), strict=True
    ):
        assert row[:3] == (*group_key, len(volumes))
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            assert_near_rank(np.array(volumes), estimate, quantile)


def test_approx_cutoffs_are_within_rank_error_bound(spark, folder):
    sql = f"""
        SELECT periodo, list(abs(ln((1 + consumo_total) / (1 + usual))))
        FROM (SELECT *, median(consumo_total) OVER (PARTITION BY id_toma) AS usual
              FROM ({load_statement("usable_readings")}))
        GROUP BY periodo
    """
    approx_rows = to_sorted_tuples(consumption.approx_anomaly_cutoff(spark, folder))
    for row, (period, scores) in zip(
        approx_rows, to_sorted_tuples(run_sql(folder, sql)), strict=True
    ):
        scores, cutoff = np.array(scores), row[2]
        assert row[:2] == (period, len(scores))
        assert_near_rank(scores, cutoff, 0.8)
        assert (
            (scores > cutoff + 1e-9).sum() <= row[3] <= (scores > cutoff - 1e-9).sum()
        )


def test_approx_active_meter_counts_are_within_five_percent(spark, folder):
    sql = f"""
        SELECT if(zone_key IS NULL, 'total', 'zone'), coalesce(zone_key, ''),
               count(*), count(DISTINCT id_toma)
        FROM consumo JOIN ({load_statement("zone_keys")}) USING (alcaldia)
        WHERE id_toma IS NOT NULL AND zone_key IS NOT NULL
          AND isfinite(consumo_total) AND consumo_total > 0
        GROUP BY ROLLUP (zone_key)
    """
    approx_rows = to_sorted_tuples(consumption.approx_active_meters(spark, folder))
    for row, exact_row in zip(
        approx_rows, to_sorted_tuples(run_sql(folder, sql)), strict=True
    ):
        assert row[:3] == exact_row[:3]
        assert row[3] == pytest.approx(exact_row[3], rel=0.05, abs=2)

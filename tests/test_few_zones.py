"""Test model queries on master tables with too few rows or too little variance to fit a model."""

import pytest

from caudal.queries import regression, scoring
from tests.helpers import to_sorted_tuples, write_dataset


@pytest.fixture(scope="module", params=[1, 7])
def alike(request, tmp_path_factory):
    """Return (zone count, folder). Only the first zone has measurements, so all are identical after imputation."""
    folder = write_dataset(
        tmp_path_factory.mktemp("alike"),
        superficie=[
            {"alcaldia": f"Z{n}", "superficie_km2": 0.3} for n in range(request.param)
        ],
        demografico=[{"alcaldia": "z0", "poblacion": 7}],
        consumo=[{"alcaldia": "z0", "consumo_total": 0.1}],
    )
    return request.param, folder


def test_identical_zones_form_single_low_risk_segment(spark, alike):
    zone_count, folder = alike
    scored_df = scoring.score_zones(spark, folder)
    expected_row = (
        0,
        pytest.approx(0.5),
        1,
        pytest.approx(0.1),
        pytest.approx(0),
        "Bajo",
    )
    assert (
        to_sorted_tuples(scored_df.select(scored_df.columns[-6:]))
        == [expected_row] * zone_count
    )
    (profile,) = scoring.segment_profiles(spark, folder).collect()
    assert (profile.zones, profile.silhouette) == (zone_count, 0)


def test_identical_zones_have_zero_inertia_and_variance(spark, alike):
    zone_count, folder = alike
    assert to_sorted_tuples(scoring.elbow_curve(spark, folder)) == [
        (k, zone_count, 0) for k in range(1, 11)
    ]
    variances = [
        row[:3] for row in to_sorted_tuples(scoring.pca_loadings(spark, folder))
    ]
    assert variances == [(1, 0, None), (2, 0, None), (3, 0, None)]


def test_rank_deficient_fits_return_null_metrics(spark, alike):
    zone_count, folder = alike
    folds = regression.regression_cross_validation(spark, folder).collect()
    assert {
        (fold.train_zones + fold.test_zones, fold.mae, fold.r2) for fold in folds
    } == {(zone_count, None, None)}
    by_land_use_df = regression.regression_by_land_use(spark, folder)
    assert to_sorted_tuples(by_land_use_df) == [
        ("unknown", zone_count, None, None, None, None)
    ]
    assert regression.regression_metrics(spark, folder).first().r2 is None


def test_trimmed_regression_breaks_ties_by_zone_name(spark, alike):
    zone_count, folder = alike
    retained_df = (
        regression.trimmed_regression(spark, folder).filter("kept").select("alcaldia")
    )
    assert to_sorted_tuples(retained_df) == [
        (f"Z{n}",) for n in range(min(zone_count, 6))
    ]

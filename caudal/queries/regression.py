"""Queries that fit and evaluate regression models of expected consumption."""

from pyspark.sql import DataFrame, SparkSession

from caudal.plans import expectation
from caudal.plans.master import REFERENCE_TABLES, ZoneReferenceData, build_master_table
from caudal.sources.datasets import Dataset


def ols_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the OLS coefficients for baseline consumption regressed on population and density."""
    return expectation.compute_coefficients(build_master_table(Dataset(spark, folder)))


def expected_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's actual consumption, expected consumption and deviation."""
    predictions_df = expectation.predict_consumption(
        build_master_table(Dataset(spark, folder))
    )
    return predictions_df.select(
        "alcaldia", "consumo_total", *expectation.PREDICTION_COLUMNS
    )


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the model's mean absolute error and R-squared."""
    return expectation.compute_regression_metrics(
        build_master_table(Dataset(spark, folder))
    )


def regression_cross_validation(
    spark: SparkSession, folder: str, folds: int = 5
) -> DataFrame:
    """Cross-validate the model and return the error on held-out zones for each fold."""
    return expectation.cross_validate(build_master_table(Dataset(spark, folder)), folds)


def regression_by_land_use(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a separate model for each land use."""
    return expectation.fit_by_land_use(build_master_table(Dataset(spark, folder)))


def deviation_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Compute expected consumption and deviation by zone and billing period."""
    *reference_dfs, consumption_df = Dataset(spark, folder).read_all(
        *REFERENCE_TABLES, "consumo"
    )
    return expectation.compute_deviation_by_period(
        ZoneReferenceData(*reference_dfs), consumption_df
    )


def trimmed_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Compute deviations from a model fitted without the worst-fitting 20% of zones."""
    return expectation.compute_trimmed_deviations(
        build_master_table(Dataset(spark, folder))
    )

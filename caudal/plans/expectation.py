"""Fit and evaluate regressions of zone consumption on population and density."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.text import or_unknown
from caudal.models.regression import (
    LinearModel,
    fit_linear_model,
    fit_least_trimmed_squares,
    fitted_value,
    least_squares,
)
from caudal.operators.joins import lookup_join
from caudal.plans.master import ZoneReferenceData, build_zone_demographics
from caudal.plans.readings import usable_readings
from caudal.plans.zones import sum_by_zone
from caudal.session import materialize, write_out

TARGET_COLUMN = "consumo_total"
FEATURE_COLUMNS = ["poblacion", "densidad_poblacional"]
PREDICTION_COLUMNS = ["consumo_teorico_esperado", "desviacion_consumo"]

_COEFFICIENT_COLUMNS = {
    "intercept": "intercept",
    "coef_poblacion": "slope_1",
    "coef_densidad": "slope_2",
}


def fit_consumption_model(master: DataFrame) -> LinearModel:
    """Fit a linear model of expected consumption on the unscaled features of all zones."""
    return fit_linear_model(master, TARGET_COLUMN, FEATURE_COLUMNS)


def with_deviation(zones: DataFrame, expected: Column) -> DataFrame:
    """Add the expected consumption and the deviation from it; positive means excess."""
    return zones.withColumns(
        dict(zip(PREDICTION_COLUMNS, [expected, F.col(TARGET_COLUMN) - expected]))
    )


def predict_consumption(master: DataFrame) -> DataFrame:
    """Add each zone's expected consumption and deviation to the master table."""
    return with_deviation(master, fit_consumption_model(master).prediction())


def compute_coefficients(master: DataFrame) -> DataFrame:
    """Return one row with the number of zones and the fitted coefficients."""
    coefficients = [
        F.col(source).alias(name) for name, source in _COEFFICIENT_COLUMNS.items()
    ]
    return least_squares(master, TARGET_COLUMN, FEATURE_COLUMNS).select(
        F.col("fitted_rows").alias("zones"), *coefficients
    )


def compute_regression_metrics(master: DataFrame) -> DataFrame:
    """Return one row with the model's mean absolute error and R-squared."""
    return predict_consumption(master).agg(
        F.count("*").alias("zones"),
        _mean_absolute_error().alias("mae"),
        # Clamp at 0: in-sample R-squared can only be negative through rounding error.
        F.when(_r_squared() < 0, 0.0).otherwise(_r_squared()).alias("r2"),
    )


def cross_validate(master: DataFrame, num_folds: int = 5) -> DataFrame:
    """Return k-fold cross-validation metrics per fold, assigning folds by a hash of the zone name.

    All folds are fitted in one pass and evaluated in a second.
    """
    zone_hash = F.conv(F.substring(F.md5("alcaldia"), 1, 8), 16, 10).cast("long")
    zones = master.withColumn("fold", (zone_hash % num_folds).cast("int"))
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(num_folds - 1)), F.col("fold")
    )
    models = least_squares(
        zones.withColumn("fold", F.explode(other_folds)),
        TARGET_COLUMN,
        FEATURE_COLUMNS,
        ["fold"],
    )
    is_unique = F.bool_and("is_unique")
    return (
        _with_group_deviation(zones, models, "fold")
        .groupBy("fold")
        .agg(
            F.coalesce(F.max("fitted_rows"), F.lit(0)).alias("train_zones"),
            F.count("*").alias("test_zones"),
            F.when(is_unique, _mean_absolute_error()).alias("mae"),
            F.when(is_unique, _r_squared()).alias("r2"),
        )
    )


def fit_by_land_use(
    master: DataFrame, min_zones: int = 4, max_collinearity: float = 0.999999
) -> DataFrame:
    """Fit one model per land use. Results are null with too few zones or collinear features."""
    zones = master.withColumn("vocacion_principal", or_unknown("vocacion_principal"))
    models = least_squares(
        zones, TARGET_COLUMN, FEATURE_COLUMNS, ["vocacion_principal"]
    )
    is_valid_fit = (F.count("*") >= min_zones) & (
        F.max("collinearity") <= max_collinearity
    )
    return (
        _with_group_deviation(zones, models, "vocacion_principal")
        .groupBy("vocacion_principal")
        .agg(
            F.count("*").alias("zones"),
            *[
                F.when(is_valid_fit, F.max(source)).alias(name)
                for name, source in _COEFFICIENT_COLUMNS.items()
            ],
            F.when(is_valid_fit, _mean_absolute_error()).alias("mae"),
        )
    )


def compute_deviation_by_period(
    reference_data: ZoneReferenceData, consumption: DataFrame
) -> DataFrame:
    """Compute billed volume and deviation per zone and period, fitting one model per period."""
    readings = usable_readings(consumption, "alcaldia")
    billed = sum_by_zone(
        readings,
        reference_data.aliases,
        {TARGET_COLUMN: F.col(TARGET_COLUMN)},
        ["periodo"],
    )
    zone_periods = materialize(
        billed.join(build_zone_demographics(reference_data), "alcaldia")
    )
    models = least_squares(zone_periods, TARGET_COLUMN, FEATURE_COLUMNS, ["periodo"])
    return _with_group_deviation(zone_periods, models, "periodo").select(
        "alcaldia", "periodo", TARGET_COLUMN, *PREDICTION_COLUMNS
    )


def compute_trimmed_deviations(
    master: DataFrame, inlier_fraction: float = 0.8, refits: int = 10
) -> DataFrame:
    """Compute deviations from a least trimmed squares fit, so leaks don't inflate the baseline."""
    zones = write_out(master.select("alcaldia", TARGET_COLUMN, *FEATURE_COLUMNS))
    model, is_inlier = fit_least_trimmed_squares(
        zones, TARGET_COLUMN, FEATURE_COLUMNS, "alcaldia", inlier_fraction, refits
    )
    predictions = with_deviation(zones, model.prediction())
    return predictions.select("alcaldia", is_inlier.alias("kept"), *PREDICTION_COLUMNS)


def _with_group_deviation(
    zones: DataFrame, models: DataFrame, group_col: str
) -> DataFrame:
    model_inputs = zones.select("alcaldia", group_col, TARGET_COLUMN, *FEATURE_COLUMNS)
    return with_deviation(
        lookup_join(model_inputs, models, [group_col]), fitted_value(FEATURE_COLUMNS)
    )


def _mean_absolute_error() -> Column:
    return F.avg(F.abs("desviacion_consumo"))


def _r_squared() -> Column:
    return 1 - F.try_divide(
        F.avg(F.col("desviacion_consumo") ** 2), F.var_pop(TARGET_COLUMN)
    )

"""Least-squares regression with an intercept and two features, fitted globally or per group.

A fit needs only means and covariances, which Spark aggregates in one pass. The normal equations are
then solved with column expressions, so a group's rows are never shuffled into a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.columns import quoted
from caudal.models.scaling import EPSILON
from caudal.operators.quantiles import build_bottom_n_filter

# Above this squared correlation, two features are collinear up to rounding error.
_COLLINEARITY_THRESHOLD = 1 - 1e-12


def least_squares(
    df: DataFrame, target: str, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Fit one model per group and return `fitted_rows`, `intercept`, `slope_1` and `slope_2`.

    `collinearity` is the features' squared correlation, or null if either is constant. When
    `is_unique` is false, many solutions fit equally well and the one with minimum-norm slopes is
    returned.
    """
    a, b, y = (f"double({quoted(name)})" for name in (*features, target))

    def has_variance(expr: str) -> str:
        return f"int(stddev_pop({expr}) > {EPSILON} * abs(avg({expr})))"

    moments = {
        "fitted_rows": "count(*)",
        "mean_a": f"avg({a})",
        "mean_b": f"avg({b})",
        "mean_y": f"avg({y})",
        "aa": f"var_pop({a}) * {has_variance(a)}",
        "bb": f"var_pop({b}) * {has_variance(b)}",
        "ab": f"covar_pop({a}, {b}) * {has_variance(a)} * {has_variance(b)}",
        "ya": f"covar_pop({y}, {a}) * {has_variance(a)}",
        "yb": f"covar_pop({y}, {b}) * {has_variance(b)}",
    }
    return (
        df.groupBy(*group_cols)
        .agg(*[F.expr(f"{moment} AS {name}") for name, moment in moments.items()])
        .selectExpr(
            *group_cols,
            "fitted_rows",
            "try_divide(ab * ab, aa * bb) AS collinearity",
            f"coalesce(collinearity < {_COLLINEARITY_THRESHOLD}D, false) AS is_unique",
            f"{_slope('aa', 'bb', 'ya', 'yb')} AS slope_1",
            f"{_slope('bb', 'aa', 'yb', 'ya')} AS slope_2",
            "mean_y - slope_1 * mean_a - slope_2 * mean_b AS intercept",
        )
    )


def _slope(
    variance: str, other_variance: str, covariance: str, other_covariance: str
) -> str:
    """Build the SQL for one slope using Cramer's rule, or the pseudo-inverse if singular.

    The pseudo-inverse of a rank-one covariance matrix is the matrix divided by its squared trace.
    """
    return f"""
        CASE WHEN is_unique
            THEN ({other_variance} * {covariance} - ab * {other_covariance}) / (aa * bb - ab * ab)
        WHEN aa + bb > 0
            THEN ({variance} * {covariance} + ab * {other_covariance}) / (aa + bb) / (aa + bb)
        WHEN fitted_rows > 0 THEN 0 END
    """


def fitted_value(features: Sequence[str]) -> Column:
    """Return the prediction for a row joined to its coefficients from `least_squares`."""
    x1, x2 = map(F.col, features)
    return F.col("intercept") + F.col("slope_1") * x1 + F.col("slope_2") * x2


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. Its coefficients are None if the training data was empty."""

    inputs: list[str]
    intercept: float | None
    slopes: list[float | None]

    def prediction(self) -> Column:
        """Return the predicted value, without clipping."""
        terms = (
            F.lit(slope) * F.col(name) for slope, name in zip(self.slopes, self.inputs)
        )
        return sum(terms, F.lit(self.intercept).cast("double"))


def fit_linear_model(
    df: DataFrame, target: str, features: Sequence[str]
) -> LinearModel:
    """Fit a single least-squares model on all rows."""
    fit = least_squares(df, target, features).first()
    return LinearModel(list(features), fit.intercept, [fit.slope_1, fit.slope_2])


def fit_least_trimmed_squares(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    key: str,
    inlier_fraction: float = 0.8,
    refits: int = 10,
) -> tuple[LinearModel, Column]:
    """Fit least trimmed squares by repeatedly refitting on the rows with the smallest residuals.

    Returns the final model and a filter for its inliers. Residual ties go to the smaller `key`.
    """
    row_count = df.count()
    inlier_count = math.ceil(Fraction(str(inlier_fraction)) * row_count)
    model = fit_linear_model(df, target, features)
    is_inlier = F.lit(True)
    for _ in range(refits):
        abs_residual = F.abs(F.col(target) - model.prediction())
        is_inlier = build_bottom_n_filter(
            df, abs_residual, key, inlier_count, row_count
        )
        model, prev_model = (
            fit_linear_model(df.filter(is_inlier), target, features),
            model,
        )
        if model == prev_model:
            break
    return model, is_inlier

"""Error metrics and correlation. Rows where either value is null are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def absolute_error(actual_col: str, prediction_col: str) -> Column:
    """Return the per-row absolute error."""
    return F.abs(F.col(actual_col) - F.col(prediction_col))


def mae(actual_col: str, prediction_col: str) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return F.avg(absolute_error(actual_col, prediction_col))


def rmse(actual_col: str, prediction_col: str) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = absolute_error(actual_col, prediction_col)
    return F.sqrt(F.avg(error * error))


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip the value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def pearson(x_col: str, y_col: str) -> Column:
    """Return an aggregate expression for Pearson correlation, null if either column is constant.

    Constant columns are detected with min and max, as their computed variance may not be exactly 0.
    """
    x = F.when(F.col(y_col).isNotNull(), F.col(x_col))
    y = F.when(F.col(x_col).isNotNull(), F.col(y_col))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(
        F.covar_pop(x_col, y_col), F.stddev_pop(x) * F.stddev_pop(y)
    )
    return F.when(has_variance, clip(correlation, -1.0, 1.0))

"""Least-squares linear regression as aggregate expressions."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, regr_slope, struct, when

from poolgauge.functions import ColumnOrName, as_column


def fit_linear_regression(
    y: ColumnOrName, x: ColumnOrName, over: WindowSpec | None = None
) -> Column:
    """Regress `y` on `x` over a group or window, ignoring pairs that contain a null.

    Returns a struct of `points`, `slope`, `mean_x` and `mean_y`. The slope is null with fewer than
    two distinct x values and exactly 0 for constant y. The model is centered on the means, because
    an intercept decades before the data would lose several digits of precision. The aggregation
    buffer has a fixed size, so it supports map-side partial aggregation and streaming state.
    """
    y, x = as_column(y), as_column(x)
    y, x = when(x.isNotNull(), y), when(y.isNotNull(), x)

    def windowed(aggregate: Column) -> Column:
        return aggregate if over is None else aggregate.over(over)

    slope = when(windowed(F.min(y)) == windowed(F.max(y)), 0.0).otherwise(
        windowed(regr_slope(y, x))
    )
    return struct(
        windowed(count(x)).alias("points"),
        when(windowed(F.min(x)) < windowed(F.max(x)), slope).alias("slope"),
        windowed(avg(x)).alias("mean_x"),
        windowed(avg(y)).alias("mean_y"),
    )


def predict_linear(model: ColumnOrName, x: ColumnOrName) -> Column:
    """Evaluate a `fit_linear_regression` model at `x`. Returns null if the slope is null."""
    model = as_column(model)
    return model["mean_y"] + model["slope"] * (as_column(x) - model["mean_x"])

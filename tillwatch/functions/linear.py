"""Linear algebra expressions over feature columns and fitted model parameters.

Parameters are inlined as literals, so scoring stays within Spark's generated code. Each formula is passed
to Spark as one SQL string: building it operator by operator takes longer than running it on small inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def weighted_sum(
    columns: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    """Return the dot product of the columns and weights, plus ``intercept``."""
    terms = [
        f"`{col_name}` * {double_literal(weight)}"
        for col_name, weight in zip(columns, weights, strict=True)
    ]
    return expr(" + ".join([*terms, double_literal(intercept)]))


def squared_distance(columns: Sequence[str], point: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from each row to ``point``."""
    deviations = [
        _deviation_sql(col_name, value)
        for col_name, value in zip(columns, point, strict=True)
    ]
    return expr(" + ".join(f"{deviation} * {deviation}" for deviation in deviations))


def centered_product(
    left_col: str, left_center: float, right_col: str, right_center: float
) -> Column:
    """Return the product of two centered columns, which is summed over rows to compute their covariance."""
    return expr(
        f"{_deviation_sql(left_col, left_center)} * {_deviation_sql(right_col, right_center)}"
    )


def double_literal(value: float) -> str:
    """Format ``value`` as a SQL double expression without loss of precision."""
    return f"double('{float(value)!r}')"


def _deviation_sql(col_name: str, value: float) -> str:
    return f"(`{col_name}` - {double_literal(value)})"

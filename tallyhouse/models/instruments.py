"""Instrumental variable estimation of the effect of a partially randomized feature."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from tallyhouse.models.linear import ALIAS_TOLERANCE
from tallyhouse.models.moments import (
    compute_moments,
    rounding_tolerance_sql,
    cross_product_name,
)


def fit_two_stage_least_squares(
    df: DataFrame, label: str, feature: str, instrument: str, control: str
) -> DataFrame:
    """Fit two-stage least squares with an intercept and one control in one pass over complete rows.

    The effect is estimated only from the variation in the feature that the instrument explains.
    Returns one row with `n_rows`, `slope`, its classical `std_error`, and the instrument's
    `relevance`: its partial R-squared for the feature, given the control. All columns except
    `n_rows` are null if the slope is not identified.
    """
    # z, x and y are the instrument, the feature and the label, with the control partialled out.
    symbols = dict(enumerate("zxy", start=1))
    control_ss = f"IF({cross_product_name(0, 0)} > {rounding_tolerance_sql(0)}, {cross_product_name(0, 0)}, NULL)"
    partial_products = (
        f"{cross_product_name(i, j)} - {cross_product_name(0, i)} * {cross_product_name(0, j)} / {control_ss} AS {a}{b}"
        for (i, a), (j, b) in combinations_with_replacement(symbols.items(), 2)
    )
    has_variance = " AND ".join(
        f"{symbols[i] * 2} > {ALIAS_TOLERANCE} * {cross_product_name(i, i)} + {rounding_tolerance_sql(i)}"
        for i in (1, 2)
    )
    residual_ss = "greatest(yy - 2 * slope * xy + slope * slope * xx, 0)"
    return (
        compute_moments(df, [control, instrument, feature, label])
        .selectExpr("*", *partial_products)
        .selectExpr("*", f"IF({has_variance}, nullifzero(zx), NULL) AS pull")
        .selectExpr(
            "n AS n_rows",
            "zy / pull AS slope",
            f"sqrt(try_divide({residual_ss}, n - 3) * zz) / abs(pull) AS std_error",
            "try_divide(pull * pull, zz * xx) AS relevance",
        )
    )

"""Two-way fixed effects regression of y on x, with unit and day effects.

No indicator columns are built. Demeaning by unit eliminates the unit effects exactly. The remaining
system has one equation per day and is solved by conjugate gradients. Each iteration is one Spark
pass over rows that stay partitioned by unit. A nearly balanced panel converges in three or four.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tallyhouse.errors import ConvergenceError
from tallyhouse.models.linear import ALIAS_TOLERANCE
from tallyhouse.sources.results import create_small_df
from tallyhouse.sources.workspace import cached

# Converged when the daily residual means explain at most this fraction of the variance of x and y.
_TOLERANCE = 1e-17
_ROUNDING_NOISE = 1e-26


@dataclass(frozen=True)
class FixedEffectsFit:
    """Result of a two-way fixed effects fit.

    `slope` is None if x is collinear with the fixed effects. Both `slope` and `residual_ss` are
    None for empty input.
    """

    n_rows: int
    units: int
    days: int
    slope: float | None
    residual_ss: float | None


def fit_two_way(cells: DataFrame, max_iterations: int = 1_000) -> FixedEffectsFit:
    """Fit a panel with one row per `unit` and `day` (a date), or raise `ConvergenceError`.

    Each row represents `weight` observations with means `x` and `y` and centred sums of squares
    `x_spread` and `y_spread`. Within a row, x and y are assumed to be uncorrelated.
    """
    demeaned_df = cells.selectExpr(
        "unit",
        "unix_date(day) AS day",
        "weight",
        "x_spread",
        "y_spread",
        "weight * x * x AS x_size",
        "weight * y * y AS y_size",
        "day = min(day) OVER (PARTITION BY unit) AS opens_unit",
        f"{_demean_by_unit('x')} AS x",
        f"{_demean_by_unit('y')} AS y",
    )
    with cached(demeaned_df) as panel:
        per_day = _sums_per_day(
            panel,
            weight="weight",
            units="int(opens_unit)",
            x="weight * x",
            y="weight * y",
            xx="weight * x * x + x_spread",
            xy="weight * x * y",
            yy="weight * y * y + y_spread",
            x_size="x_size",
            y_size="y_size",
        )
        total = {name: values.sum().item() for name, values in per_day.items()}
        if not total["weight"]:
            return FixedEffectsFit(0, 0, 0, None, None)
        products = np.array([[total["xx"], total["xy"]], [total["xy"], total["yy"]]])
        noise = _ROUNDING_NOISE * np.array([total["x_size"], total["y_size"]])
        day_sums = np.column_stack([per_day["x"], per_day["y"]])
        effects, residual = _conjugate_gradients(
            lambda direction: _day_sums_of_effects(panel, per_day["day"], direction),
            day_sums,
            scale=per_day["weight"][:, None],
            target=_TOLERANCE * products.diagonal() + noise,
            max_iterations=max_iterations,
        )

    (xx, xy), (_, yy) = (
        products - day_sums.T @ effects - effects.T @ residual
    ).tolist()
    slope = xy / xx if xx > ALIAS_TOLERANCE * total["xx"] + noise[0] else None
    residual_ss = max(0.0, yy - (slope or 0.0) * xy)
    return FixedEffectsFit(
        total["weight"], total["units"], len(day_sums), slope, residual_ss
    )


def _demean_by_unit(column: str) -> str:
    window = "OVER (PARTITION BY unit)"
    return f"{column} - sum(weight * {column}) {window} / sum(weight) {window}"


def _sums_per_day(panel: DataFrame, **exprs: str) -> dict[str, np.ndarray]:
    """Collect sums in ascending `day` order: one row per day, regardless of the number of units."""
    sums = [F.expr(f"sum({expr}) AS {name}") for name, expr in exprs.items()]
    rows = sorted(panel.groupBy("day").agg(*sums).collect())
    return {name: np.array([row[name] for row in rows]) for name in ("day", *exprs)}


def _day_sums_of_effects(
    panel: DataFrame, days: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Return weighted daily sums of the day effects on x and y, after demeaning by unit."""
    rows = (
        {"day": day, "x": x, "y": y}
        for day, (x, y) in zip(days.tolist(), effects.tolist())
    )
    effects_df = create_small_df(
        panel.sparkSession, rows, "day int, x double, y double"
    )
    joined_df = panel.select("unit", "day", "weight").join(broadcast(effects_df), "day")
    demeaned_df = joined_df.selectExpr(
        "day", "weight", f"{_demean_by_unit('x')} AS x", f"{_demean_by_unit('y')} AS y"
    )
    sums = _sums_per_day(demeaned_df, x="weight * x", y="weight * y")
    return np.column_stack([sums["x"], sums["y"]])


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    scale: np.ndarray,
    target: np.ndarray,
    max_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for all columns of `rhs` at once and return the solution and its residual."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / scale
    error = (residual**2 / scale).sum(axis=0)
    iterations = 0
    while (unconverged := ~(error <= target)).any():
        if iterations == max_iterations or not np.isfinite(error).all():
            raise ConvergenceError(
                f"the day effects did not settle in {iterations} iterations"
            )
        iterations += 1
        product = matvec(direction)
        step = _ratio(error, (direction * product).sum(axis=0), unconverged)
        solution = solution + step * direction
        residual = residual - step * product
        previous_error = error
        error = (residual**2 / scale).sum(axis=0)
        direction = (
            residual / scale + _ratio(error, previous_error, unconverged) * direction
        )
    return solution, residual


def _ratio(
    numerator: np.ndarray, denominator: np.ndarray, where: np.ndarray
) -> np.ndarray:
    return np.divide(numerator, denominator, out=np.zeros_like(numerator), where=where)

"""Ordinary least squares with an intercept, fitted globally or per group.

Both the aggregation and the per-group solve are Spark expressions, so a fit per city needs a single
shuffle, like a count per city. Expression size is cubic in the number of terms, so models with many
features are computed from row batches instead; see `wide`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import sqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit

from tallyhouse.errors import SingularFitError
from tallyhouse.models.distributions import (
    f_p_value,
    reported_p_value,
    t_critical,
    t_p_value,
)
from tallyhouse.models.moments import (
    ROUNDING_NOISE,
    column_pairs,
    compute_moments,
    rounding_tolerance_sql,
    cross_product_name,
)
from tallyhouse.models.wide import wide_least_squares

INTERCEPT = "intercept"

MAX_FEATURES_IN_EXPRESSIONS = 10

# A feature is aliased (collinear) when the preceding features leave at most this fraction of its
# variance unexplained.
ALIAS_TOLERANCE = 1e-11

STATISTICS_SCHEMA = (
    "n_rows bigint, df_model int, df_residual bigint, r_squared double, adj_r_squared double, "
    "residual_se double, f_statistic double, f_p_value double"
)


def least_squares(
    df: DataFrame, label: str, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fit one model per group, skipping rows with missing values. See `solve` for the schema."""
    if len(features) > MAX_FEATURES_IN_EXPRESSIONS:
        return wide_least_squares(df, label, (INTERCEPT, *features), by)
    return solve(compute_moments(df, [*features, label], by), features, by)


def solve(
    moments_df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Solve the normal equations for each row of moments (features first, label last).

    The output columns are `by`, `n_rows`, `estimates` and `std_errors` (arrays, intercept first),
    `r_squared`, `residual_ss`, `total_ss`, the feature `means` and the `inverse` of the feature
    cross-product matrix. A singular fit has null results and reports its `aliased_term`.
    """
    label_idx = len(features)
    feature_indices = range(label_idx)
    passthrough_cols = [*by, "n", *(f"mean_{i}" for i in range(label_idx + 1))]
    sweep_df = moments_df.selectExpr(
        "*",
        f"{cross_product_name(label_idx, label_idx)} AS total_ss",
        *(
            f"{ALIAS_TOLERANCE} * {cross_product_name(k, k)} + {rounding_tolerance_sql(k)} AS floor_{k}"
            for k in feature_indices
        ),
        "CASE WHEN n = 0 THEN 0 END AS aliased",
    )
    passthrough_cols += ["total_ss", *(f"floor_{k}" for k in feature_indices)]
    for k in feature_indices:
        pivot = f"CASE WHEN {cross_product_name(k, k)} > floor_{k} THEN {cross_product_name(k, k)} END AS divisor"
        sweep_df = sweep_df.selectExpr("*", pivot).selectExpr(
            *passthrough_cols,
            f"coalesce(aliased, CASE WHEN divisor IS NULL THEN {k + 1} END) AS aliased",
            *(
                f"{_sweep_expr(i, j, k)} AS {cross_product_name(i, j)}"
                for i, j in column_pairs(label_idx + 1)
            ),
        )

    slopes = [cross_product_name(k, label_idx) for k in feature_indices]
    intercept = f"mean_{label_idx}" + "".join(
        f" - {slopes[k]} * mean_{k}" for k in feature_indices
    )
    variance_scales = [
        "try_divide(1, n)"
        + "".join(
            f" - mean_{i} * mean_{j} * {cross_product_name(i, j)}"
            for i in feature_indices
            for j in feature_indices
        ),
        *(f"-{cross_product_name(k, k)}" for k in feature_indices),
    ]
    term_names = array(*map(lit, (INTERCEPT, *features)))
    return sweep_df.withColumns(
        {
            "aliased_term": get(term_names, "aliased"),
            "residual_ss": F.expr(
                f"IF({cross_product_name(label_idx, label_idx)} < 0, 0, {cross_product_name(label_idx, label_idx)})"
            ),
            "df": F.expr(f"CASE WHEN n > {label_idx + 1} THEN n - {label_idx + 1} END"),
        }
    ).selectExpr(
        *by,
        "n AS n_rows",
        "aliased_term",
        f"{_array_expr([intercept, *slopes])} AS estimates",
        f"{_array_expr(f'sqrt(residual_ss / df * ({scale}))' for scale in variance_scales)} AS std_errors",
        f"IF(total_ss > {rounding_tolerance_sql(label_idx)}, 1 - residual_ss / total_ss, NULL) AS r_squared",
        "residual_ss",
        "total_ss",
        f"{_array_expr(f'mean_{k}' for k in feature_indices)} AS means",
        f"{_array_expr(_array_expr(f'-{cross_product_name(i, j)}' for j in feature_indices) for i in feature_indices)} AS inverse",
    )


def line_fits(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Fit a simple linear regression per group.

    Returns `n_rows`, `intercept`, `slope`, `slope_std_error` and `r_squared`. The last four are
    null with fewer than three rows or a constant x; `r_squared` is also null with a constant y.
    """
    output_exprs = {
        "intercept": "estimates[0]",
        "slope": "estimates[1]",
        "slope_std_error": "std_errors[1]",
        "r_squared": "r_squared",
    }
    return least_squares(df, y, [x], by).selectExpr(
        *by,
        "n_rows",
        *(
            f"IF(n_rows > 2, {expr}, NULL) AS {name}"
            for name, expr in output_exprs.items()
        ),
    )


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. Statistics that cannot be estimated from the data are None."""

    features: Sequence[str]
    n_rows: int
    estimates: Sequence[float]
    std_errors: Sequence[float | None]
    r_squared: float | None
    residual_ss: float
    total_ss: float
    means: Sequence[float]
    inverse: Sequence[Sequence[float]]

    @property
    def df_residual(self) -> int:
        """Residual degrees of freedom: the row count minus the number of coefficients."""
        return self.n_rows - len(self.estimates)

    def coefficients(self, level: float = 0.99) -> list[dict]:
        """Return one record per term, intercept first, with its t-test and confidence interval."""
        critical_value = (
            t_critical(level, self.df_residual) if self.df_residual else None
        )
        records = []
        for term_no, term in enumerate((INTERCEPT, *self.features)):
            estimate = self.estimates[term_no]
            std_error = self.std_errors[term_no]
            p_value = (
                t_p_value(estimate / std_error, self.df_residual) if std_error else None
            )
            records.append(
                {
                    "term": term,
                    "term_no": term_no,
                    "estimate": estimate,
                    "std_error": std_error,
                    "t_value": estimate / std_error if std_error else None,
                    "p_value": reported_p_value(p_value) if std_error else None,
                    "significant": p_value < 1 - level if std_error else None,
                    "ci_low": (
                        estimate - critical_value * std_error
                        if critical_value
                        else None
                    ),
                    "ci_high": (
                        estimate + critical_value * std_error
                        if critical_value
                        else None
                    ),
                    "n_rows": self.n_rows,
                }
            )
        return records

    def statistics(self) -> dict:
        """Return R-squared, residual standard error and the F-test against the null model."""
        df_model = len(self.features)
        df_residual = self.df_residual
        record = {
            "n_rows": self.n_rows,
            "df_model": df_model,
            "df_residual": df_residual,
            "r_squared": self.r_squared,
            **dict.fromkeys(
                ("adj_r_squared", "residual_se", "f_statistic", "f_p_value")
            ),
        }
        if not df_residual:
            return record
        variance = self.residual_ss / df_residual
        record["residual_se"] = sqrt(variance)
        if self.r_squared is not None:
            record["adj_r_squared"] = 1 - variance * (self.n_rows - 1) / self.total_ss
        if self.r_squared is not None and variance:
            f_statistic = (self.total_ss - self.residual_ss) / df_model / variance
            record["f_statistic"] = f_statistic
            record["f_p_value"] = reported_p_value(
                f_p_value(f_statistic, df_model, df_residual)
            )
        return record

    def prediction(self) -> Column:
        """Return the predicted value as an expression over the feature columns."""
        intercept, *slopes = self.estimates
        contributions = (
            col(name) * slope for name, slope in zip(self.features, slopes)
        )
        return _sum([lit(intercept), *contributions])

    def sensitivity(self, feature: str) -> Column:
        """Return the change in a coefficient per unit increase in a training row's label."""
        weights = self.inverse[self.features.index(feature)]
        return _sum(
            [offset * float(weight) for offset, weight in zip(self._offsets(), weights)]
        )

    def leverage(self) -> Column:
        """Return a training row's diagonal element of the hat matrix."""
        pairs = zip(self._offsets(), map(self.sensitivity, self.features))
        return (
            sum(offset * sensitivity for offset, sensitivity in pairs) + 1 / self.n_rows
        )

    def _offsets(self) -> list[Column]:
        return [col(name) - mean for name, mean in zip(self.features, self.means)]


def fit_linear(df: DataFrame, label: str, features: Sequence[str]) -> LinearFit:
    """Fit one model to all complete rows. A singular fit raises `SingularFitError`."""
    (row,) = least_squares(df, label, features).collect()
    results = row.asDict()
    if aliased_term := results.pop("aliased_term"):
        raise SingularFitError(aliased_term)
    return LinearFit(tuple(features), **results)


def fit_factor(
    level_stats: Mapping[str | None, Sequence], terms: Sequence[str]
) -> LinearFit:
    """Regress a label on mutually exclusive dummy variables using per-level summary statistics.

    `level_stats` maps each term (None for the baseline) to the label's count, mean and sum of
    squared deviations. Each slope is a difference of two means, so no dummy columns are built.
    """
    missing_terms = [term for term in terms if term not in level_stats]
    if missing_terms or None not in level_stats:
        # Without a baseline the dummies sum to the intercept, so the last one is collinear.
        raise SingularFitError(
            (missing_terms or terms[-1:])[0] if level_stats else INTERCEPT
        )
    counts, means, within_ss = np.array(
        [level_stats[term] for term in (None, *terms)], float
    ).T
    n_rows = int(counts.sum())
    residual_ss = max(0.0, float(within_ss.sum()))
    grand_mean = counts @ means / n_rows
    total_ss = residual_ss + float(counts @ (means - grand_mean) ** 2)
    inverse = np.diag(1 / counts[1:]) + 1 / counts[0]
    df_residual = n_rows - len(counts)
    label_varies = total_ss > ROUNDING_NOISE * n_rows * grand_mean**2
    return LinearFit(
        features=tuple(terms),
        n_rows=n_rows,
        estimates=[float(means[0]), *(means[1:] - means[0]).tolist()],
        std_errors=[
            sqrt(residual_ss / df_residual * scale) if df_residual else None
            for scale in (1 / counts[0], *inverse.diagonal())
        ],
        r_squared=1 - residual_ss / total_ss if label_varies else None,
        residual_ss=residual_ss,
        total_ss=total_ss,
        means=(counts[1:] / n_rows).tolist(),
        inverse=inverse.tolist(),
    )


def _sweep_expr(i: int, j: int, k: int) -> str:
    """Return SQL for matrix element (i, j) after sweeping on pivot k (Goodnight, 1979).

    Once all features are swept, their block is the negated inverse of their cross-product matrix,
    the label's column holds the slopes, and its diagonal element is the residual sum of squares.
    """
    if i == j == k:
        return "-1 / divisor"
    if k in (i, j):
        return f"{cross_product_name(i, j)} / divisor"
    return f"{cross_product_name(i, j)} - {cross_product_name(i, k)} * {cross_product_name(k, j)} / divisor"


def _sum(columns: Sequence[Column]) -> Column:
    """Sum as a balanced tree; hundreds of chained additions are too deep for Spark's planner."""
    mid = len(columns) // 2
    return _sum(columns[:mid]) + _sum(columns[mid:]) if mid else columns[0]


def _array_expr(items) -> str:
    return f"array({', '.join(items)})"

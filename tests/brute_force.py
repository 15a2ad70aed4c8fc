"""In-memory reference implementations used to verify models fitted from Spark aggregates."""

from math import erfc, lgamma, sqrt
from typing import NamedTuple

import numpy as np
import pandas as pd

from tallyhouse import catalog
from tests.support import connect_duckdb


def table(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a query in DuckDB, expanding `{{name}}` to the library's SQL file of that name."""
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(catalog.expand_sql(sql))
        return pd.DataFrame(
            cursor.fetchall(), columns=[column[0] for column in cursor.description]
        )


class Regression(NamedTuple):
    estimates: np.ndarray
    std_errors: np.ndarray
    residuals: np.ndarray
    df: int
    r_squared: float


def add_intercept(features) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), np.asarray(features, float)])


def regress(features, label) -> Regression:
    design = add_intercept(features)
    label = np.asarray(label, float)
    pseudoinverse = np.linalg.pinv(design)
    estimates = pseudoinverse @ label
    residuals = label - design @ estimates
    dof = len(label) - len(estimates)
    std_errors = np.sqrt(residuals @ residuals / dof * (pseudoinverse**2).sum(axis=1))
    return Regression(
        estimates, std_errors, residuals, dof, 1 - residuals.var() / label.var()
    )


def f_tail(statistic: float, df_model: int, df_residual: int) -> float:
    """Return the F-test p-value by integrating the beta density of R^2 = sin(angle)^2."""
    start = np.arctan(sqrt(statistic * df_model / df_residual))
    end = min(np.pi / 2, start + 12 / sqrt(df_residual))
    nodes, weights = np.polynomial.legendre.leggauss(100)
    angle = start + (nodes + 1) / 2 * (end - start)
    log_norm = (
        lgamma((df_model + df_residual) / 2)
        - lgamma(df_model / 2)
        - lgamma(df_residual / 2)
    )
    kernel = np.sin(angle) ** (df_model - 1) * np.cos(angle) ** (df_residual - 1)
    density = 2 * np.exp(log_norm) * kernel
    return float(density @ weights * (end - start) / 2)


def t_quantile(confidence: float, dof: int) -> float:
    low, high = 0.0, 1_000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if f_tail(middle**2, 1, dof) > 1 - confidence
            else (low, middle)
        )
    return high


def zero_tiny_p_value(p_value: float) -> float:
    return p_value if p_value >= 1e-9 else 0.0


def t_tests(fit: Regression) -> list[tuple]:
    """Return the estimate, standard error, t-statistic and p-value for each term."""
    return [
        (
            estimate,
            se,
            estimate / se,
            zero_tiny_p_value(f_tail((estimate / se) ** 2, 1, fit.df)),
        )
        for estimate, se in zip(fit.estimates, fit.std_errors)
    ]


class Logistic(NamedTuple):
    estimates: np.ndarray
    std_errors: np.ndarray

    @property
    def p_values(self) -> np.ndarray:
        return np.array(
            [erfc(abs(z) / sqrt(2)) for z in self.estimates / self.std_errors]
        )

    def probability(self, design) -> np.ndarray:
        return 1 / (1 + np.exp(-np.asarray(design, float) @ self.estimates))


def fit_logistic(design, label, penalty: float = 0.0) -> Logistic:
    """Fit a logistic regression to unaggregated rows by iteratively reweighted least squares."""
    design = np.asarray(design, float)
    label = np.asarray(label, float)
    estimates = np.zeros(design.shape[1])
    for _ in range(25):
        logit = design @ estimates
        probability = 1 / (1 + np.exp(-logit))
        weight = probability * (1 - probability)
        covariance = np.linalg.inv(
            design.T * weight @ design + penalty * np.eye(len(estimates))
        )
        estimates = covariance @ design.T @ (weight * logit + label - probability)
    return Logistic(estimates, np.sqrt(covariance.diagonal()))


def log_loss(label, probability) -> float:
    return float(
        -np.mean(np.log(np.where(np.asarray(label) == 1, probability, 1 - probability)))
    )


def roc_auc(label: pd.Series, score: pd.Series) -> float:
    positives = label.sum()
    negatives = (1 - label).sum()
    return (score.rank()[label == 1].mean() - (positives + 1) / 2) / negatives


def dense_least_squares(design: np.ndarray, label: np.ndarray) -> list[tuple]:
    """Return each column's estimate and standard error, or Nones if collinear with earlier ones."""
    independent, basis = [], np.zeros((len(label), 0))
    for i, column in enumerate(design.T):
        ortho = column - basis @ (basis.T @ column)
        ortho -= basis @ (basis.T @ ortho)
        if np.linalg.norm(ortho) > 1e-9 * np.linalg.norm(column):
            independent = [*independent, i]
            basis = np.column_stack([basis, ortho / np.linalg.norm(ortho)])
    pseudoinverse = np.linalg.pinv(design[:, independent])
    residuals = label - design[:, independent] @ (pseudoinverse @ label)
    std_errors = np.sqrt(
        residuals
        @ residuals
        / (len(label) - len(independent))
        * (pseudoinverse**2).sum(axis=1)
    )
    results = dict(
        zip(independent, zip((pseudoinverse @ label).tolist(), std_errors.tolist()))
    )
    return [results.get(i, (None, None)) for i in range(design.shape[1])]

"""Binary classifier training data, aggregated to counts per distinct combination of terms (cell).

Rows with identical terms contribute equally to the likelihood, so the aggregation is lossless, and
the table is scanned only once regardless of the number of fits. Indicator terms yield a few hundred
cells, which are collected to the driver. Above `MAX_LOCAL_CELLS`, the cells stay in Spark and each
likelihood evaluation is a distributed aggregation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.models.linear import INTERCEPT
from tallyhouse.models.moments import column_pairs
from tallyhouse.operators.missing import drop_missing
from tallyhouse.operators.totals import sums
from tallyhouse.sources.workspace import materialize_for_join

MAX_LOCAL_CELLS = 50_000


class Likelihood(NamedTuple):
    """Log-likelihood, gradient and information matrix (negative Hessian) at given coefficients."""

    value: float
    gradient: np.ndarray
    information: np.ndarray


class EvaluationCounts(NamedTuple):
    """Classification counts and total log loss for a set of coefficients."""

    rows: int
    positives: int
    predicted_positives: int
    correct: int
    log_loss: float


@dataclass(frozen=True)
class LocalCells:
    """Cells held in driver memory as a pandas DataFrame."""

    table: pd.DataFrame

    def split(self, column: str, value: int) -> tuple["LocalCells", "LocalCells"]:
        """Split into the cells where `column` equals `value` and the rest."""
        is_match = self.table[column] == value
        return LocalCells(self.table[is_match]), LocalCells(self.table[~is_match])

    def for_terms(self, terms: Sequence[str]) -> "Cells":
        """Return the cells unchanged, as they are already cheap to fit on any subset of terms."""
        return self

    def likelihood(self, terms: Sequence[str], estimates: np.ndarray) -> Likelihood:
        """Evaluate the log-likelihood and its derivatives at the given coefficients."""
        design, positives, negatives = self._arrays(terms)
        log_p1, log_p0 = (
            -np.logaddexp(0, sign * (design @ estimates)) for sign in (-1, 1)
        )
        residuals = positives * np.exp(log_p0) - negatives * np.exp(log_p1)
        variance = (positives + negatives) * np.exp(log_p1 + log_p0)
        return Likelihood(
            float(positives @ log_p1 + negatives @ log_p0),
            design.T @ residuals,
            design.T @ (design * variance[:, None]),
        )

    def tally(self, terms: Sequence[str], estimates: np.ndarray) -> EvaluationCounts:
        """Compute classification counts and log loss for the given coefficients."""
        design, positives, negatives = self._arrays(terms)
        is_predicted_positive = design @ estimates > 0
        return EvaluationCounts(
            int(positives.sum() + negatives.sum()),
            int(positives.sum()),
            int((positives + negatives)[is_predicted_positive].sum()),
            int(np.where(is_predicted_positive, positives, negatives).sum()),
            -self.likelihood(terms, estimates).value,
        )

    def _arrays(
        self, terms: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = (
            self.table["_positives"].to_numpy(),
            self.table["_negatives"].to_numpy(),
        )
        return self.table[list(terms)].to_numpy(float), *counts


@dataclass(frozen=True)
class SparkCells:
    """Cells held in a Spark DataFrame, with the same interface as `LocalCells`."""

    table: DataFrame

    def split(self, column: str, value: int) -> tuple["SparkCells", "SparkCells"]:
        """Split into the cells where `column` equals `value` and the rest."""
        is_match = col(column).eqNullSafe(value)
        return SparkCells(self.table.where(is_match)), SparkCells(
            self.table.where(~is_match)
        )

    def for_terms(self, terms: Sequence[str]) -> "Cells":
        """Re-aggregate the cells by `terms` to reduce the cost of fitting on only those terms."""
        return _aggregate_cells(self.table, terms)

    def likelihood(self, terms: Sequence[str], estimates: np.ndarray) -> Likelihood:
        """Evaluate the log-likelihood and its derivatives at the given coefficients."""
        log_likelihood, *totals = self._sums(
            terms,
            estimates,
            "_log_likelihood",
            *(f"_surprise * `{term}`" for term in terms),
            *(
                f"_variance * `{terms[i]}` * `{terms[j]}`"
                for i, j in column_pairs(len(terms))
            ),
        )
        information = np.zeros((len(terms), len(terms)))
        for (i, j), total in zip(column_pairs(len(terms)), totals[len(terms) :]):
            information[i, j] = information[j, i] = total
        return Likelihood(log_likelihood, np.array(totals[: len(terms)]), information)

    def tally(self, terms: Sequence[str], estimates: np.ndarray) -> EvaluationCounts:
        """Compute classification counts and log loss for the given coefficients."""
        count_exprs = (
            "_positives + _negatives",
            "_positives",
            "IF(_score > 0, _positives + _negatives, 0)",
            "IF(_score > 0, _positives, _negatives)",
        )
        return EvaluationCounts(
            *self._sums(terms, estimates, *count_exprs, "-_log_likelihood")
        )

    def _sums(
        self, terms: Sequence[str], estimates: np.ndarray, *exprs: str
    ) -> Sequence:
        score_sql = "".join(
            f" + {b!r}D * `{term}`" for term, b in zip(terms, estimates.tolist())
        )
        scored_df = (
            self.table.selectExpr("*", f"0D{score_sql} AS _score")
            .selectExpr(
                "*",
                "least(_score, 0) - log1p(exp(-abs(_score))) AS _log_yes",
                "least(-_score, 0) - log1p(exp(-abs(_score))) AS _log_no",
            )
            .selectExpr(
                "*",
                "_positives * _log_yes + _negatives * _log_no AS _log_likelihood",
                "_positives * exp(_log_no) - _negatives * exp(_log_yes) AS _surprise",
                "(_positives + _negatives) * exp(_log_yes + _log_no) AS _variance",
            )
        )
        return scored_df.selectExpr(
            *(f"coalesce(sum({expr}), 0)" for expr in exprs)
        ).first()


Cells = LocalCells | SparkCells


def count_cells(df: DataFrame, label: str, columns: Sequence[str]) -> Cells:
    """Count positives and negatives grouped by `columns`, using complete rows labelled 0 or 1."""
    valid_df = drop_missing(df, *columns).where(col(label).isin(0, 1))
    outcome = col(label).cast("int")
    counts_df = valid_df.withColumns({"_positives": outcome, "_negatives": 1 - outcome})
    return _aggregate_cells(counts_df, columns)


def _aggregate_cells(counts_df: DataFrame, columns: Sequence[str]) -> Cells:
    totals_df = counts_df.groupBy(*columns).agg(*sums("_positives", "_negatives"))
    cells = materialize_for_join(totals_df).withColumn(INTERCEPT, lit(1))
    rows = cells.limit(MAX_LOCAL_CELLS + 1).collect()
    if len(rows) > MAX_LOCAL_CELLS:
        return SparkCells(cells)
    return LocalCells(pd.DataFrame(sorted(rows), columns=cells.columns, dtype=float))

"""Logistic regression: a penalised fit for prediction and an unpenalised one for inference."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, exp, lit

from tallyhouse.errors import ConvergenceError, SingularFitError
from tallyhouse.models.cells import Cells, Likelihood
from tallyhouse.models.distributions import (
    chi_squared_p_value,
    normal_critical,
    normal_p_value,
    reported_p_value,
)
from tallyhouse.models.linear import ALIAS_TOLERANCE, INTERCEPT
from tallyhouse.sources.results import replace_table, create_small_df

_MAX_ITERATIONS = 100
_STEP_TOLERANCE = 1e-9
_MODEL_SCHEMA = "term_no int, term string, estimate double, train_rows bigint"


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model with named coefficients that scores rows in one column expression."""

    terms: tuple[str, ...]
    estimates: tuple[float, ...]
    train_rows: int

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        contributions = (
            lit(estimate) if term == INTERCEPT else col(term) * estimate
            for term, estimate in zip(self.terms, self.estimates)
        )
        return 1 / (1 + exp(-sum(contributions, lit(0.0))))

    def coefficients(self) -> list[dict]:
        """Return one record per term, in order."""
        return [
            {
                "term": term,
                "term_no": term_no,
                "estimate": estimate,
                "train_rows": self.train_rows,
            }
            for term_no, (term, estimate) in enumerate(zip(self.terms, self.estimates))
        ]

    def measure(self, cells: Cells) -> dict:
        """Evaluate accuracy and log loss on `cells`, along with the majority-class baseline."""
        totals = cells.tally(self.terms, np.array(self.estimates))
        sums = {
            "positive_rate": totals.positives,
            "predicted_rate": totals.predicted_positives,
            "accuracy": totals.correct,
            "baseline_accuracy": max(totals.positives, totals.rows - totals.positives),
            "log_loss": totals.log_loss,
        }
        means = {
            name: total / totals.rows if totals.rows else None
            for name, total in sums.items()
        }
        return {"rows": totals.rows, **means}

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the coefficients to a Parquet table."""
        replace_table(create_small_df(spark, self.coefficients(), _MODEL_SCHEMA), path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model written by `save`."""
        rows = sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
        _, terms, estimates, train_rows = zip(*rows)
        return LogisticModel(terms, estimates, train_rows[0])


@dataclass(frozen=True)
class LogitFit(LogisticModel):
    """A maximum-likelihood fit with a standard error for each coefficient."""

    std_errors: tuple[float, ...]
    log_likelihood: float
    null_log_likelihood: float

    def coefficients(self, level: float = 0.95) -> list[dict]:
        """Return one record per term, in order, with its Wald test and confidence interval."""
        critical_value, records = normal_critical(level), super().coefficients()
        return [
            {
                **record,
                "std_error": std_error,
                "z_value": estimate / std_error,
                "p_value": reported_p_value(normal_p_value(estimate / std_error)),
                "ci_low": estimate - critical_value * std_error,
                "ci_high": estimate + critical_value * std_error,
            }
            for record, estimate, std_error in zip(
                records, self.estimates, self.std_errors
            )
        ]

    def statistics(self) -> dict:
        """Compare the fit with the intercept-only null model, even if the fit has no intercept."""
        model_ll = self.log_likelihood
        null_ll = self.null_log_likelihood
        lr_statistic = 2 * (model_ll - null_ll)
        return {
            "train_rows": self.train_rows,
            "log_likelihood": model_ll,
            "null_log_likelihood": null_ll,
            "pseudo_r_squared": 1 - model_ll / null_ll if null_ll else None,
            "lr_statistic": lr_statistic,
            "lr_p_value": reported_p_value(
                chi_squared_p_value(lr_statistic, len(self.terms) - 1)
            ),
        }


def fit_penalized(
    cells: Cells, features: Sequence[str], penalty: float = 1.0
) -> LogisticModel:
    """Minimise total log loss plus the L2 term, `penalty` / 2 * sum of squared coefficients.

    An intercept is added and penalised like the other terms, and features are not scaled. MLlib's
    estimator does not penalise the intercept, so its coefficients differ.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive; fit_logit fits without one")
    terms = (INTERCEPT, *features)
    estimates, _ = _maximize_likelihood(cells, terms, penalty)
    return LogisticModel(
        terms, tuple(estimates.tolist()), cells.tally(terms, estimates).rows
    )


def fit_logit(
    cells: Cells, features: Sequence[str], intercept: bool = False
) -> LogitFit:
    """Fit an unpenalised logistic regression by maximum likelihood.

    Raises:
        SingularFitError: a term is always 0 or is collinear with the preceding terms.
        ConvergenceError: the terms separate the classes, so no finite optimum exists.
    """
    terms = (INTERCEPT, *features) if intercept else tuple(features)
    estimates, optimum = _maximize_likelihood(cells, terms, penalty=0.0)
    n_rows, positives, *_ = cells.tally(terms, estimates)
    return LogitFit(
        terms,
        tuple(estimates.tolist()),
        n_rows,
        std_errors=tuple(
            np.sqrt(np.linalg.inv(optimum.information).diagonal()).tolist()
        ),
        log_likelihood=optimum.value,
        null_log_likelihood=sum(
            n * log(n / n_rows) for n in (positives, n_rows - positives) if n
        ),
    )


def _maximize_likelihood(
    cells: Cells, terms: Sequence[str], penalty: float
) -> tuple[np.ndarray, Likelihood]:
    """Run Newton's method with step halving, starting from zero coefficients."""

    def objective(estimates: np.ndarray) -> Likelihood:
        value, gradient, information = cells.likelihood(terms, estimates)
        return Likelihood(
            value - penalty * float(estimates @ estimates) / 2,
            gradient - penalty * estimates,
            information + penalty * np.eye(len(terms)),
        )

    estimates = step = np.zeros(len(terms))
    current = objective(estimates)
    if (
        not penalty
        and (aliased_idx := _first_aliased_term(current.information)) is not None
    ):
        raise SingularFitError(terms[aliased_idx])

    for _ in range(_MAX_ITERATIONS):
        # As an estimate diverges, perfectly predicted rows stop contributing Fisher information.
        if not penalty and _first_aliased_term(current.information) is not None:
            break
        step = np.linalg.solve(current.information, current.gradient)
        gain = step @ current.gradient
        scale = 1 + abs(current.value)
        while (
            trial := objective(estimates + step)
        ).value < current.value - 1e-12 * scale:
            step = step / 2
        estimates, current = estimates + step, trial
        # Without a penalty the gain also vanishes as estimates diverge, so check the step size too.
        if gain <= _STEP_TOLERANCE**2 * scale and (
            penalty or (abs(step) <= 1e-6).all()
        ):
            return estimates, current
    diverging_term = terms[int(abs(step).argmax())]
    raise ConvergenceError(
        f"no finite optimum: the term '{diverging_term}' separates the outcomes"
    )


def _first_aliased_term(information: np.ndarray) -> int | None:
    """Return the index of the first term that is collinear with the preceding terms, or None."""
    residual = information.copy()
    for k in range(len(residual)):
        if residual[k, k] <= ALIAS_TOLERANCE * information[k, k]:
            return k
        residual -= np.outer(residual[k], residual[k]) / residual[k, k]
    return None

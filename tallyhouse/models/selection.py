"""Feature selection and penalty tuning for logistic models. All refits reuse one aggregation."""

from collections.abc import Iterator, Sequence

from tallyhouse.models.cells import Cells
from tallyhouse.models.logistic import LogitFit, fit_logit, fit_penalized


def get_significant_terms(fit: LogitFit, alpha: float) -> list[str]:
    """Return the terms whose two-sided p-value is at most `alpha`."""
    return [
        record["term"] for record in fit.coefficients() if record["p_value"] <= alpha
    ]


def eliminate_backward(
    cells: Cells, features: Sequence[str], alpha: float
) -> tuple[list[str], LogitFit]:
    """Drop the least significant term and refit until all remaining terms are significant.

    Returns the dropped terms in order and the final fit, which has no terms if all were dropped.
    """
    dropped: list[str] = []
    while True:
        fit = fit_logit(cells, [term for term in features if term not in dropped])
        least_significant = max(
            fit.coefficients(), key=lambda record: record["p_value"], default=None
        )
        if least_significant is None or least_significant["p_value"] <= alpha:
            return dropped, fit
        dropped.append(least_significant["term"])


def cross_validate(
    cells: Cells, features: Sequence[str], n_folds: int, penalties: Sequence[float]
) -> Iterator[dict]:
    """Yield validation metrics per penalty and non-empty `fold`, training on the other folds."""
    for fold in range(n_folds):
        validation_cells, train_cells = cells.split("fold", fold)
        for penalty in penalties:
            metrics = fit_penalized(train_cells, features, penalty).measure(
                validation_cells
            )
            if metrics["rows"]:
                yield {"penalty": penalty, "fold": fold, **metrics}

"""Least squares on a few numeric features and categorical factors with hundreds of levels.

Factors are never one-hot encoded. Cross products of indicators are counts, so each block of the
`Gram` matrix comes from a grouping set: factor-by-numeric blocks from per-level means, and
factor-by-factor blocks from contingency tables. The cost per row is independent of cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.errors import FitError
from tallyhouse.models.gram import Gram
from tallyhouse.models.linear import INTERCEPT, LinearFit
from tallyhouse.models.moments import column_pairs, compute_moments, cross_product_name
from tallyhouse.operators.missing import drop_missing
from tallyhouse.sources.workspace import cached

# At this many levels, the Gram matrix takes 128 MB in the Python process.
MAX_LEVELS = 4_000

TERM_SCHEMA = (
    "factor string, level string, n_rows bigint, estimate double, std_error double, "
    "is_baseline boolean"
)


class Term(NamedTuple):
    """A numeric feature (`level` is None) or a factor level. `estimate` is None unless fitted."""

    factor: str
    level: str | None
    n_rows: int
    estimate: float | None = None
    std_error: float | None = None
    is_baseline: bool = False


@dataclass(frozen=True)
class FactorFit:
    """All `terms` in order, and the `model` over the fitted ones (None for empty input)."""

    terms: Sequence[Term]
    model: LinearFit | None


@dataclass(frozen=True)
class FactorDesign:
    """All `terms` in order, and the `gram` matrix of the `entered` terms and the label.

    For empty input, `terms` is empty and `gram` is None.
    """

    terms: Sequence[Term]
    gram: Gram | None

    @property
    def entered(self) -> list[Term]:
        """All terms except the intercept and the baselines."""
        return [term for term in self.terms[1:] if not term.is_baseline]

    def fit(self) -> FactorFit:
        """Solve the normal equations."""
        if self.gram is None:
            return FactorFit([], None)
        is_fitted, results = self.gram.regress()
        terms = self.with_estimates(
            is_fitted, results["estimates"], results["std_errors"]
        )
        features = list(map(_term_name, compress(self.entered, is_fitted)))
        return FactorFit(terms, LinearFit(features, **results))

    def with_estimates(
        self,
        is_fitted: np.ndarray,
        estimates: Sequence[float],
        std_errors: Sequence[float | None],
    ) -> list[Term]:
        """Return all terms, with results filled in for the intercept and fitted `entered` terms."""
        fitted = self.terms[0], *compress(self.entered, is_fitted)
        updated = {
            term: term._replace(estimate=estimate, std_error=std_error)
            for term, estimate, std_error in zip(
                fitted, estimates, std_errors, strict=True
            )
        }
        return [updated.get(term, term) for term in self.terms]


def fit_with_factors(
    df: DataFrame, label: str, numeric_cols: Sequence[str], factors: Sequence[str]
) -> FactorFit:
    """Regress the label on an intercept, the numeric columns and an indicator per factor level.

    Only complete rows are used. Levels are compared as strings and sorted by code point. Each
    factor's baseline, which gets no indicator, is its most frequent level (the first on ties).
    Terms that are collinear with earlier ones are excluded from the fit.

    Raises:
        FitError: the factors have more than `MAX_LEVELS` levels in total. Use
            `absorbed.factor_terms` to allow unlimited levels in one factor.
    """
    with cached(cell_moments(df, label, numeric_cols, factors)) as cells:
        return factor_design(cells, numeric_cols, factors).fit()


def cell_moments(
    df: DataFrame, label: str, numeric_cols: Sequence[str], factors: Sequence[str]
) -> DataFrame:
    """Compute moments of the numeric columns and the label per observed combination of levels."""
    valid_df = drop_missing(df, *factors).withColumns(
        {name: col(name).cast("string") for name in factors}
    )
    return compute_moments(valid_df, [*numeric_cols, label], factors).where("n > 0")


def factor_design(
    cells: DataFrame, numeric_cols: Sequence[str], factors: Sequence[str]
) -> FactorDesign:
    """Build the design for some or all factors of a `cell_moments` result. Scans `cells` twice.

    Raises:
        FitError: the factors have more than `MAX_LEVELS` levels in total.
    """
    if design := try_factor_design(cells, numeric_cols, factors):
        return design
    raise FitError(f"{', '.join(factors)} have more than {MAX_LEVELS} levels in all")


def try_factor_design(
    cells: DataFrame, numeric_cols: Sequence[str], factors: Sequence[str]
) -> FactorDesign | None:
    """Like `factor_design`, but return None if there are more than `MAX_LEVELS` levels."""
    width = len(numeric_cols) + 1
    margins = _marginal_moments(cells, factors, width).limit(MAX_LEVELS + 2).collect()
    if len(margins) > MAX_LEVELS + 1:
        return None
    if not margins:
        return FactorDesign([], None)

    total = margins[0]
    levels = _margins_by_level(margins, factors)
    cooccurrences = _cooccurrence_counts(cells, factors, list(levels))
    gram = _build_gram(total, list(levels.values()), cooccurrences, width)
    terms = [Term(name, None, total.n) for name in numeric_cols] + list(levels)
    indices = [*(i for i, term in enumerate(terms) if not term.is_baseline), len(terms)]
    reduced_gram = Gram(
        gram.n, gram.means[indices], gram.products[np.ix_(indices, indices)]
    )
    return FactorDesign([Term(INTERCEPT, None, total.n), *terms], reduced_gram)


def _marginal_moments(
    cells: DataFrame, factors: Sequence[str], width: int
) -> DataFrame:
    """Return the overall moments followed by per-level moments, sorted within each factor."""

    def mean_sql(i: int) -> str:
        return f"sum(n * mean_{i}) / sum(n)"

    def cross_product_sql(i: int, j: int) -> str:
        between = f"covar_pop(n * mean_{i}, mean_{j}) - {mean_sql(i)} * covar_pop(n, mean_{j})"
        return f"count(*) * ({between}) + sum({cross_product_name(i, j)})"

    products_sql = ", ".join(cross_product_sql(*pair) for pair in column_pairs(width))
    margins = cells.groupingSets([[], *([name] for name in factors)], *factors).agg(
        F.sum("n").alias("n"),
        expr(f"array({', '.join(map(mean_sql, range(width)))}) AS means"),
        expr(f"array({products_sql}) AS products"),
    )
    return margins.orderBy(*factors, "n")


def _margins_by_level(
    margins: Sequence[Row], factors: Sequence[str]
) -> dict[Term, Row]:
    """Map each level's `Term` to its marginal moments, in term order."""
    levels = {}
    for name in factors:
        rows = [row for row in margins if row[name] is not None]
        baseline = max(rows, key=lambda row: row.n, default=None)
        levels |= {
            Term(name, row[name], row.n, is_baseline=row is baseline): row
            for row in rows
        }
    return levels


def _cooccurrence_counts(
    cells: DataFrame, factors: Sequence[str], levels: list[Term]
) -> np.ndarray:
    """Return a matrix counting the rows in which each pair of levels co-occurs."""
    counts = np.diag(np.array([term.n_rows for term in levels], float))
    if not (pairs := list(combinations(factors, 2))):
        return counts
    pair_counts = (
        cells.groupingSets(list(map(list, pairs)), *factors).sum("n").toArrow()
    )

    def get_level_indices(name: str, table: pa.Table) -> np.ndarray:
        indices = np.flatnonzero([term.factor == name for term in levels])
        return indices[
            pc.index_in(table[name], pa.array(levels[i].level for i in indices))
        ]

    for left, right in pairs:
        block = pair_counts.filter(
            pc.field(left).is_valid() & pc.field(right).is_valid()
        )
        row_indices = get_level_indices(left, block)
        col_indices = get_level_indices(right, block)
        counts[row_indices, col_indices] = counts[col_indices, row_indices] = block[
            "sum(n)"
        ]
    return counts


def _build_gram(
    total: Row, levels: Sequence[Row], cooccurrences: np.ndarray, width: int
) -> Gram:
    """Build the Gram matrix over the numeric columns, level indicators and label, in that order."""
    counts = cooccurrences.diagonal()
    numeric_block = np.zeros((width, width))
    numeric_block[np.triu_indices(width)] = total.products
    numeric_block += np.triu(numeric_block, 1).T
    cross_block = (
        np.reshape([row.means for row in levels], (-1, width)) - total.means
    ) * counts[:, None]
    level_block = cooccurrences - np.outer(counts, counts / total.n)

    products = np.block([[numeric_block, cross_block.T], [cross_block, level_block]])
    means = np.concatenate([total.means, counts / total.n])
    order = [*range(width - 1), *range(width, len(means)), width - 1]
    return Gram(total.n, means[order], products[np.ix_(order, order)])


def _term_name(term: Term) -> str:
    return term.factor if term.level is None else f"{term.factor}={term.level}"

"""Least squares with one high-cardinality factor, such as a provider ID.

That factor is absorbed (Frisch and Waugh, 1933; Lovell, 1963): the other terms are fitted on data
demeaned within each level, and each level's estimate and standard error are then recovered from
its means. The levels stay in a DataFrame, and only matrices over the other terms are collected.
The solver is non-iterative, so the result matches a fit with an indicator for every level.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import nan
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.models.factors import (
    TERM_SCHEMA,
    FactorDesign,
    Term,
    cell_moments,
    try_factor_design,
    factor_design,
)
from tallyhouse.models.gram import Gram
from tallyhouse.models.triangular import cholesky, invert_lower
from tallyhouse.models.vector_sums import VectorAggregator
from tallyhouse.sources.results import create_small_df
from tallyhouse.sources.workspace import cached, materialize

# Number of levels densified per block: 16 MB at the maximum design width.
_BLOCK_LEVELS = 512

# Tolerance, in standard deviations, for treating two means as equal.
_MEAN_TOLERANCE = 1e-5

Batches = Iterable[pa.RecordBatch]


def factor_terms(
    df: DataFrame, label: str, numeric_cols: Sequence[str], factors: Sequence[str]
) -> DataFrame:
    """Return the `fit_with_factors` terms as a DataFrame, allowing one high-cardinality factor.

    If there are too many levels for one matrix, the factor with the highest cardinality is
    absorbed. This affects neither the baselines nor which terms are dropped as collinear.

    Raises:
        FitError: the remaining factors still have more than `MAX_LEVELS` levels in total.
    """
    with cached(cell_moments(df, label, numeric_cols, factors)) as cells:
        if design := try_factor_design(cells, numeric_cols, factors):
            return _terms_to_dataframe(df.sparkSession, design.fit().terms)
        cardinalities = cells.select(*map(count_distinct, factors)).first()
        index = int(np.argmax(cardinalities))
        before = factors[:index]
        absorbed = factors[index]
        after = factors[index + 1 :]
        design = factor_design(cells, numeric_cols, [*before, *after])
        levels = materialize(_level_sums(cells, absorbed, design))

    total, columns = design.gram, design.entered
    between = VectorAggregator(levels).add_up(
        partial(_accumulate_between_products, total.means), total.products.size
    )
    within = total.products - between.reshape(total.products.shape)
    (baseline,) = levels.orderBy(desc("n"), "level").limit(1).toArrow().to_batches()
    directions = _within_null_space(
        total, within, sum(term.factor not in after for term in columns)
    )
    unfitted = pa.concat_batches(
        [baseline, *_dependent_levels(levels, baseline, directions)]
    )
    fit = _WithinFit.solve(total, within, unfitted, cardinalities[index])

    other_terms = _terms_to_dataframe(
        df.sparkSession, design.with_estimates(fit.is_fitted, *fit.coefficients())
    )
    return other_terms.unionByName(_level_terms(levels, absorbed, unfitted, fit))


@dataclass(frozen=True)
class _WithinFit:
    """Within-level fit of the non-absorbed terms, with unfitted levels pooled into the baseline.

    `root` is the inverse Cholesky factor of the fitted terms' within-level cross products.
    `variance` is the residual variance, or NaN if there are no residual degrees of freedom.
    """

    is_fitted: np.ndarray
    slopes: np.ndarray
    root: np.ndarray
    variance: float
    baseline_rows: int
    baseline_means: np.ndarray

    @classmethod
    def solve(
        cls, total: Gram, within: np.ndarray, unfitted: pa.RecordBatch, n_levels: int
    ) -> Self:
        """Fit from the `within` cross products after pooling the `unfitted` levels into one."""
        counts = unfitted["n"].to_numpy()
        baseline = counts @ _means(unfitted, len(within)) / counts.sum()
        pooled = within + _between_cross_products(baseline, unfitted)
        chol = cholesky(pooled, total.alias_floors)
        is_fitted = chol.diagonal()[:-1] > 0
        chol_inv = invert_lower(chol[:-1, :-1][np.ix_(is_fitted, is_fitted)])
        explained = chol[-1, :-1][is_fitted]
        dof = total.n - 1 - len(chol_inv) - (n_levels - len(unfitted))
        variance = (
            max(0.0, pooled[-1, -1] - explained @ explained) / dof if dof > 0 else nan
        )
        return cls(
            is_fitted,
            chol_inv.T @ explained,
            chol_inv,
            variance,
            counts.sum(),
            baseline,
        )

    def coefficients(self) -> tuple[list[float], list[float | None]]:
        """Return the estimates and standard errors of the intercept and the fitted terms."""
        intercept, intercept_scale = self._adjusted(self.baseline_means[None])
        scales = np.concatenate([intercept_scale, np.square(self.root).sum(axis=0)])
        return [*intercept.tolist(), *self.slopes.tolist()], self._errors(
            scales
        ).to_pylist()

    def of_levels(self, levels: pa.RecordBatch) -> pa.RecordBatch:
        """Return `n_rows`, `estimate` and `std_error` for each `level`."""
        mean_diffs = _means(levels, len(self.baseline_means)) - self.baseline_means
        estimates, scales = self._adjusted(mean_diffs)
        std_errors = self._errors(scales + 1 / levels["n"].to_numpy())
        columns = {"level": levels["level"], "n_rows": levels["n"]}
        return pa.record_batch(
            columns | {"estimate": estimates, "std_error": std_errors}
        )

    def _adjusted(self, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return adjusted label means and their unscaled variance from the slopes and baseline."""
        term_means = means[:, :-1][:, self.is_fitted]
        scales = 1 / self.baseline_rows + np.square(term_means @ self.root.T).sum(
            axis=1
        )
        return means[:, -1] - term_means @ self.slopes, scales

    def _errors(self, scales: np.ndarray) -> pa.Array:
        return pa.array(np.sqrt(self.variance * scales), from_pandas=True)


def _level_sums(cells: DataFrame, absorbed: str, design: FactorDesign) -> DataFrame:
    """Aggregate each `level` to its row count `n` and a sparse vector of design column sums.

    `places` holds the column indices and `sums` the values. Array length is bounded by the design
    width, regardless of the level's row count.
    """

    def make_entry(source: str, value: Column, mean: Column) -> Column:
        return struct(
            lit(source).alias("source"), value.alias("value"), mean.alias("mean")
        )

    indicators = [term[:2] for term in design.entered if term.level is not None]
    *numeric_cols, label = (
        f"mean_{i}" for i in range(len(design.entered) - len(indicators) + 1)
    )
    entries = [make_entry(name, lit(""), col(name)) for name in (*numeric_cols, label)]
    entries += [make_entry(name, col(name), lit(1.0)) for name in dict(indicators)]
    columns = enumerate(
        [*((name, "") for name in numeric_cols), *indicators, (label, "")]
    )
    rows = (
        {"source": source, "value": value, "place": i} for i, (source, value) in columns
    )
    index_df = create_small_df(
        cells.sparkSession, rows, "source string, value string, place int"
    )
    return (
        cells.select(col(absorbed).alias("level"), "n", inline(array(entries)))
        .join(broadcast(index_df), ["source", "value"])
        .groupBy("level", "place")
        .agg(expr("sum(n) AS n"), expr("sum(n * mean) AS total"))
        .groupBy("level")
        .agg(expr("max(n) AS n"), expr("collect_list(struct(place, total)) AS entries"))
        .selectExpr("level", "n", "entries.place AS places", "entries.total AS sums")
    )


def _within_null_space(total: Gram, within: np.ndarray, n_terms: int) -> np.ndarray:
    """Return the linear combinations of the first `n_terms` terms with no within-level variance.

    Each is a column scaled to unit variance, and makes one level collinear with earlier terms.
    """
    thresholds = total.alias_floors[:n_terms]
    terms = np.flatnonzero(
        cholesky(total.products[:n_terms, :n_terms], thresholds).diagonal()
    )
    chol = cholesky(within[np.ix_(terms, terms)], thresholds[terms])
    varies = chol.diagonal() > 0
    weights = chol[np.ix_(~varies, varies)] @ invert_lower(chol[np.ix_(varies, varies)])
    directions = np.zeros((len(within), len(weights)))
    directions[terms[varies]], directions[terms[~varies]] = -weights.T, np.eye(
        len(weights)
    )
    return directions / np.sqrt(
        (directions * (total.products @ directions)).sum(axis=0) / total.n
    )


def _dependent_levels(
    levels: DataFrame, baseline: pa.RecordBatch, directions: np.ndarray
) -> Batches:
    """Find levels collinear with earlier terms. Each task emits at most one per direction."""
    if not directions.size:
        return []
    selector = partial(
        _last_independent_levels, directions, _means(baseline, len(directions))
    )
    candidates = levels.mapInArrow(selector, levels.schema)
    return (
        candidates.repartition(1)
        .mapInArrow(selector, levels.schema)
        .toArrow()
        .to_batches()
    )


def _last_independent_levels(
    directions: np.ndarray, origin: np.ndarray, batches: Batches
) -> Batches:
    """Select levels with linearly independent projected means, scanning in descending order."""
    selected = []
    for block in _blocks(batches):
        levels = pa.concat_batches([*selected, block]).sort_by(
            [("level", "descending")]
        )
        residuals = (_means(levels, len(directions)) - origin) @ directions
        indices = []
        while len(
            nonzero := np.flatnonzero(
                np.linalg.norm(residuals, axis=1) > _MEAN_TOLERANCE
            )
        ):
            unit_vector = residuals[nonzero[0]] / np.linalg.norm(residuals[nonzero[0]])
            residuals -= np.outer(residuals @ unit_vector, unit_vector)
            indices.append(nonzero[0])
        selected = [levels.take(np.array(indices, np.int64))]
    yield from selected


def _level_terms(
    levels: DataFrame, factor: str, unfitted: pa.RecordBatch, fit: _WithinFit
) -> DataFrame:
    """Build one `Term` row per level. The first `unfitted` level is the baseline."""
    estimate = partial(
        _estimate_levels, levels.sparkSession.sparkContext.broadcast(fit)
    )
    schema = "level string, n_rows bigint, estimate double, std_error double"
    unfitted_names = unfitted["level"].to_pylist()
    is_fitted = ~col("level").isin(unfitted_names)
    result_cols = {
        name: when(is_fitted, col(name)) for name in ("estimate", "std_error")
    }
    metadata_cols = {
        "factor": lit(factor),
        "is_baseline": col("level") == unfitted_names[0],
    }
    return levels.mapInArrow(estimate, schema).withColumns(result_cols | metadata_cols)


def _estimate_levels(fit: Broadcast, batches: Batches) -> Batches:
    return map(fit.value.of_levels, _blocks(batches))


def _accumulate_between_products(
    centre: np.ndarray, batch: pa.RecordBatch, total: np.ndarray
) -> None:
    for block in _blocks([batch]):
        total += _between_cross_products(centre, block).ravel()


def _between_cross_products(centre: np.ndarray, levels: pa.RecordBatch) -> np.ndarray:
    """Compute the cross products of the level means about `centre`, weighted by row count."""
    deviations = _means(levels, len(centre)) - centre
    return (deviations.T * levels["n"].to_numpy()) @ deviations


def _means(levels: pa.RecordBatch, width: int) -> np.ndarray:
    sums = np.zeros((len(levels), width))
    row_indices = np.repeat(
        np.arange(len(levels)), pc.list_value_length(levels["places"])
    )
    sums[row_indices, levels["places"].flatten().to_numpy()] = (
        levels["sums"].flatten().to_numpy()
    )
    return sums / levels["n"].to_numpy()[:, None]


def _blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_LEVELS):
            yield batch.slice(start, _BLOCK_LEVELS)


def _terms_to_dataframe(spark: SparkSession, terms: Sequence[Term]) -> DataFrame:
    return create_small_df(spark, map(Term._asdict, terms), TERM_SCHEMA)

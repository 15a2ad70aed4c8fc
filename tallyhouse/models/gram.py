"""Gram matrix for models with too many terms to use one SQL expression per cross product."""

from dataclasses import dataclass
from math import sqrt
from typing import Self

import numpy as np

from tallyhouse.models.moments import ROUNDING_NOISE
from tallyhouse.models.triangular import cholesky, invert_lower

# A feature is aliased (collinear) if earlier features leave at most this fraction of its variance
# unexplained. The value allows for rounding error accumulated over hundreds of elimination steps.
_ALIAS_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Gram:
    """Row count `n`, column `means` and centred cross `products` of a set of rows.

    Adding two instances gives the statistics of the combined rows, without loss of precision when
    the means are large (Chan, Golub and LeVeque, 1979).
    """

    n: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def of_rows(cls, rows: np.ndarray) -> Self:
        """Build a `Gram` from a block of rows with a single matrix multiplication."""
        means = rows.sum(axis=0) / max(len(rows), 1)
        deviations = rows - means
        return cls(len(rows), means, deviations.T @ deviations)

    def __add__(self, other: Self) -> Self:
        weight = other.n / max(self.n + other.n, 1)
        delta = other.means - self.means
        products = (
            self.products + other.products + np.outer(delta, delta) * (self.n * weight)
        )
        return type(self)(self.n + other.n, self.means + delta * weight, products)

    @property
    def alias_floors(self) -> np.ndarray:
        """The residual sum of squares at or below which each column is treated as collinear."""
        return _ALIAS_TOLERANCE * self.products.diagonal() + self._noise

    @property
    def _noise(self) -> np.ndarray:
        return ROUNDING_NOISE * self.n * self.means**2

    def regress(self) -> tuple[np.ndarray, dict]:
        """Regress the last column on an intercept and the other columns. Requires at least one row.

        Columns that are constant or collinear with earlier ones are dropped. Returns a mask of the
        fitted columns and a dict of all `LinearFit` fields except `features`.
        """
        chol = cholesky(self.products, self.alias_floors)
        is_fitted = chol.diagonal()[:-1] > 0
        chol_inv = invert_lower(chol[:-1, :-1][np.ix_(is_fitted, is_fitted)])
        explained = chol[-1, :-1][is_fitted]
        means = self.means[:-1][is_fitted]
        slopes = chol_inv.T @ explained
        inverse = chol_inv.T @ chol_inv

        total_ss = float(self.products[-1, -1])
        residual_ss = max(0.0, total_ss - float(explained @ explained))
        dof = self.n - len(slopes) - 1
        scales = (1 / self.n + np.square(chol_inv @ means).sum(), *inverse.diagonal())
        return is_fitted, {
            "n_rows": self.n,
            "estimates": [float(self.means[-1] - means @ slopes), *slopes.tolist()],
            "std_errors": [
                sqrt(residual_ss / dof * scale) if dof > 0 else None for scale in scales
            ],
            "r_squared": (
                1 - residual_ss / total_ss if total_ss > self._noise[-1] else None
            ),
            "residual_ss": residual_ss,
            "total_ss": total_ss,
            "means": means.tolist(),
            "inverse": list(inverse),
        }

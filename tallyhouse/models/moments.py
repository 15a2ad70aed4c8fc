"""Sufficient statistics for linear models: counts, means and centred cross products.

A moments table over k columns has `n`, `mean_i` for each column i, and `s_i_j` for i <= j, the sum
of products of the two columns' deviations from their means. The many similar expressions are built
as SQL strings, so each needs only one JVM call.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.missing import drop_missing

# A column is treated as constant when its variance is at most this fraction of its squared mean.
ROUNDING_NOISE = 1e-24


def cross_product_name(i: int, j: int) -> str:
    """Return the column name for the cross product of columns i and j."""
    return f"s_{min(i, j)}_{max(i, j)}"


def column_pairs(n_cols: int) -> list[tuple[int, int]]:
    """Return all column index pairs (i, j) with i <= j, one per cross product."""
    return list(combinations_with_replacement(range(n_cols), 2))


def rounding_tolerance_sql(i: int) -> str:
    """Return SQL for the largest sum of squares that rounding can cause in a constant column i."""
    return f"{ROUNDING_NOISE} * n * mean_{i} * mean_{i}"


def compute_moments(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
    spread: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute each group's moments in one pass, skipping rows with missing values in `columns`.

    Args:
        weight: a frequency weight column, giving the number of observations each row represents.
        spread: for pre-aggregated rows, maps a column of means to the column holding the sum of
            squared deviations from that mean. Columns are assumed uncorrelated within a row.
    """
    spread = spread or {}
    complete_df = drop_missing(df, *columns).select(
        *by,
        (col(weight) if weight else lit(1)).alias("w"),
        *(col(name).cast("double").alias(f"x{i}") for i, name in enumerate(columns)),
        *(
            col(ss_col).alias(f"spread{columns.index(name)}")
            for name, ss_col in spread.items()
        ),
    )

    def mean_sql(i: int) -> str:
        return f"sum(w * x{i}) / sum(w)"

    def cross_product_sql(i: int, j: int) -> str:
        # Covariances are accumulated around running means, so large means do not lose precision.
        weighted_cov = f"covar_pop(w * x{i}, x{j}) - {mean_sql(i)} * covar_pop(w, x{j})"
        between_cov = weighted_cov if weight else f"covar_pop(x{i}, x{j})"
        within_ss = f"sum(spread{i})" if i == j and columns[i] in spread else "0"
        return f"count(*) * ({between_cov}) + {within_ss}"

    aggregates = [
        "coalesce(sum(w), 0) AS n",
        *(f"{mean_sql(i)} AS mean_{i}" for i in range(len(columns))),
        *(
            f"{cross_product_sql(i, j)} AS {cross_product_name(i, j)}"
            for i, j in column_pairs(len(columns))
        ),
    ]
    return complete_df.where("w > 0").groupBy(*by).agg(*map(F.expr, aggregates))


def compute_running_moments(
    changes_df: DataFrame, n_cols: int, step: str, sign: str
) -> DataFrame:
    """Compute cumulative moments at each step as observations are added and removed.

    `changes_df` holds the moments of `n_cols` columns per `step` and `sign` (1 for added, -1 for
    removed). The window functions process two aggregated rows per step, not the raw observations.
    """
    indices = range(n_cols)
    pairs = column_pairs(n_cols)
    window = f"OVER (ORDER BY {step})"

    def shifted_product_sql(i: int, j: int) -> str:
        return f"({cross_product_name(i, j)} + n * (mean_{i} - centre_{i}) * (mean_{j} - centre_{j}))"

    centred_df = changes_df.selectExpr(
        "*", *(f"avg(mean_{i}) OVER () AS centre_{i}" for i in indices)
    )
    totals_df = centred_df.selectExpr(
        step,
        f"sum({sign} * n) {window} AS n",
        *(f"centre_{i}" for i in indices),
        *(
            f"sum({sign} * n * (mean_{i} - centre_{i})) {window} AS sum_{i}"
            for i in indices
        ),
        *(
            f"sum({sign} * {shifted_product_sql(i, j)}) {window} AS raw_{i}_{j}"
            for i, j in pairs
        ),
        *(
            f"sum(abs({sign}) * {shifted_product_sql(i, i)}) {window} AS gross_{i}"
            for i in indices
        ),
    )
    return moments_from_sums(totals_df.distinct(), n_cols, by=[step])


def moments_from_sums(sums_df: DataFrame, n_cols: int, by: Sequence[str]) -> DataFrame:
    """Compute the moments of `n_cols` columns from sums of their deviations from shared centres.

    These sums can be added, subtracted and weighted without catastrophic cancellation from large
    means. The input has `n` and, per column, `centre_i`, the sum of deviations `sum_i`, the sums of
    their products `raw_i_j`, and `gross_i`, the total magnitude of all squares accumulated into
    `raw_i_i`.
    """

    def centred_product_sql(i: int, j: int) -> str:
        expr = f"raw_{i}_{j} - try_divide(sum_{i} * sum_{j}, n)"
        # Zero out rounding error left by cancellation so it is not mistaken for variance.
        return f"IF({expr} > 1e-13 * gross_{i}, {expr}, 0)" if i == j else expr

    return sums_df.selectExpr(
        *by,
        "n",
        *(f"centre_{i} + try_divide(sum_{i}, n) AS mean_{i}" for i in range(n_cols)),
        *(
            f"{centred_product_sql(i, j)} AS {cross_product_name(i, j)}"
            for i, j in column_pairs(n_cols)
        ),
    )

"""Least squares on hundreds of numeric columns, fitted globally or per group.

Each task processes its rows in batches and emits one `Gram` matrix per group. The matrices are
summed in a two-stage aggregation so that no task receives output from every other task. Each
group's normal equations are solved in the task that computes its final sum.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, expr, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.models.gram import Gram
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.workers import ship_package

_GRAM_SCHEMA = "n bigint, means array<double>, products array<double>"
_FIT_SCHEMA = (
    "n_rows bigint, aliased_term string, estimates array<double>, std_errors array<double>, "
    "r_squared double, residual_ss double, total_ss double, means array<double>, "
    "inverse array<array<double>>"
)

# Maximum number of partial sums per group in the first aggregation stage.
_NUM_PARTIAL_AGGREGATES = 256

Batches = Iterator[pa.RecordBatch]


def wide_least_squares(
    df: DataFrame, label: str, terms: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Fit like `linear.least_squares`. `terms` is the intercept name followed by the features."""
    ship_package(df.sparkSession)
    width = len(terms)
    values_sql = ", ".join(f"double(`{name}`)" for name in (*terms[1:], label))
    values_df = df.select(*by, expr(f"array({values_sql}) AS _values"))
    if by:
        salted_df = values_df.withColumn("_part", find_hot_keys(df, by).own_slice())
        grams_df = _aggregate_grams_by_group(
            salted_df,
            by,
            ["_part"],
            partial(_compute_batch_gram, width),
            _serialize_gram,
            _GRAM_SCHEMA,
        )
    else:
        # The fit ignores this all-null row, but it guarantees a task and a result for empty input.
        null_values = array_repeat(lit(None).cast("double"), width)
        values_df = values_df.union(
            df.sparkSession.range(0, 1, 1, 1).select(null_values)
        )
        grams_df = values_df.mapInArrow(
            partial(_compute_partition_gram, width), _GRAM_SCHEMA
        )
    bucketed_df = grams_df.withColumn(
        "_part", spark_partition_id() % _NUM_PARTIAL_AGGREGATES
    )
    subtotals_df = _aggregate_grams_by_group(
        bucketed_df, by, ["_part"], _deserialize_grams, _serialize_gram, _GRAM_SCHEMA
    )
    fit_input_df = subtotals_df.where("n > 0") if by else subtotals_df
    return _aggregate_grams_by_group(
        fit_input_df, by, [], _deserialize_grams, partial(_fit, terms), _FIT_SCHEMA
    )


def _aggregate_grams_by_group(
    df: DataFrame,
    by: Sequence[str],
    salt_cols: Sequence[str],
    read_grams: Callable[[pa.RecordBatch], Iterator[Gram]],
    to_record: Callable[[Gram], dict],
    schema: str,
) -> DataFrame:
    """Sum the matrices from `read_grams` per group, holding one batch in memory at a time."""
    record_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(record_schema)

    def aggregate_group(batches: Batches) -> Batches:
        first_batch = next(batches)
        total = reduce(
            add, chain.from_iterable(map(read_grams, chain([first_batch], batches)))
        )
        result = pa.RecordBatch.from_pylist([to_record(total)], arrow_schema)
        yield pa.record_batch(
            [*(first_batch[name][:1] for name in by), *result],
            [*by, *record_schema.names],
        )

    result_schema = StructType([*df.select(*by).schema, *record_schema])
    return df.groupBy(*by, *salt_cols).applyInArrow(aggregate_group, result_schema)


def _compute_partition_gram(width: int, batches: Batches) -> Batches:
    grams = chain.from_iterable(_compute_batch_gram(width, batch) for batch in batches)
    total = reduce(add, grams, Gram.of_rows(np.zeros((0, width))))
    yield pa.RecordBatch.from_pylist([_serialize_gram(total)])


def _compute_batch_gram(width: int, batch: pa.RecordBatch) -> Iterator[Gram]:
    rows = batch["_values"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    yield Gram.of_rows(rows[~np.isnan(rows).any(axis=1)])


def _serialize_gram(gram: Gram) -> dict:
    return {"n": gram.n, "means": gram.means, "products": gram.products.ravel()}


def _deserialize_grams(batch: pa.RecordBatch) -> Iterator[Gram]:
    for n, means, products in zip(batch["n"], batch["means"], batch["products"]):
        matrix = products.values.to_numpy().reshape(len(means), -1)
        yield Gram(n.as_py(), means.values.to_numpy(), matrix)


def _fit(terms: Sequence[str], gram: Gram) -> dict:
    if not gram.n:
        return {"n_rows": 0, "aliased_term": terms[0]}
    fitted_mask, results = gram.regress()
    if not fitted_mask.all():
        return {"n_rows": gram.n, "aliased_term": terms[1 + int(fitted_mask.argmin())]}
    return results

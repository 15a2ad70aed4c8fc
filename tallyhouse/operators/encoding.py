"""One-hot encoding with levels that are learned once and then applied to any table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    create_map,
    isnotnull,
    isnull,
    lit,
    overlay,
    repeat,
    when,
)

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.flags import flag
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.profiling import count_levels
from tallyhouse.operators.ranking import number_rows


def one_hot_encode(
    column: ColumnOrName, levels: Mapping[str, str]
) -> dict[str, Column]:
    """Return one 0/1 column per name in `levels`. Null and unlisted values encode as all zeros."""
    return {name: flag(as_column(column) == level) for name, level in levels.items()}


def learn_levels(
    df: DataFrame, factors: Mapping[str, Column], baselines: Mapping[str, str]
) -> DataFrame:
    """Return each `factor`'s non-null `level`s with the 1-based `position` of their dummy variable.

    Positions are ordered by factor, then by level in code point order. Baseline levels have no
    dummy variable and a null position; they are included only to mark them as seen.
    """
    baseline_map = create_map(
        *(lit(item) for pair in baselines.items() for item in pair)
    )
    is_baseline = col("level").eqNullSafe(baseline_map[col("factor")])
    factor_order = array_position(array(*map(lit, factors)), col("factor"))
    numbered_df = number_rows(
        count_levels(df, factors), [is_baseline, factor_order, "level"]
    )
    position = when(~is_baseline, col("row_no").cast("int"))
    return numbered_df.select("factor", "level", position.alias("position"))


def encode_levels(
    df: DataFrame, factors: Mapping[str, Column], levels_df: DataFrame
) -> DataFrame:
    """Add a `dummies` string, with one 0 or 1 per learned position, and a count of `unseen` levels.

    Levels are looked up with a join, so there is no limit on their cardinality.
    """
    n_dummies = levels_df.agg(count("position")).first()[0]
    encoded_df = df.withColumns(
        {"dummies": repeat(lit("0"), n_dummies), "unseen": lit(0)}
    )
    for factor, column in factors.items():
        lookup_df = levels_df.where(col("factor") == factor).selectExpr(
            "level AS _level", "position AS _position", "true AS _seen"
        )
        updated_dummies = overlay("dummies", lit("1"), "_position")
        is_unseen = flag(isnotnull("_level"), isnull("_seen"))
        keyed_df = encoded_df.withColumn("_level", column.cast("string"))
        encoded_df = join_lookup(keyed_df, lookup_df, ["_level"]).select(
            *df.columns,
            coalesce(updated_dummies, "dummies").alias("dummies"),
            (col("unseen") + is_unseen).alias("unseen"),
        )
    return encoded_df

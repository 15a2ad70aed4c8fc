"""Exploratory column profiles and outcome counts used for feature selection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from tallyhouse.operators.missing import drop_missing
from tallyhouse.operators.profiling import column_info, count_levels
from tallyhouse.operators.totals import sums
from tallyhouse.outcome import LABEL
from tallyhouse.outcome.features import (
    MODEL_FACTORS,
    get_factor_columns,
    has_known_cabin,
)
from tallyhouse.sources.tables import HOLDOUT, TRAINING


def column_profile(training: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return the data type and completeness of every training and holdout column."""
    training_profile, holdout_profile = (
        column_info(df).select(lit(table.name).alias("table_name"), "*")
        for table, df in ((TRAINING, training), (HOLDOUT, holdout))
    )
    return training_profile.unionByName(holdout_profile)


def count_outcomes_by_factor(training: DataFrame) -> DataFrame:
    """Count outcomes by factor and level for the `all` and `known_cabin` passenger subsets."""
    labelled_df = drop_missing(training, LABEL).withColumn(
        "known_cabin", has_known_cabin()
    )
    counts = count_levels(
        labelled_df, get_factor_columns(*MODEL_FACTORS), by=[LABEL, "known_cabin"]
    )
    subsets = expr("IF(known_cabin, array('all', 'known_cabin'), array('all'))")
    return (
        counts.withColumn("subset", explode(subsets))
        .groupBy("subset", "factor", "level", LABEL)
        .agg(*sums("n_rows"))
    )

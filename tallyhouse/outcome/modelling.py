"""Training, summary tables and scoring for the outcome models.

Each set of terms is fitted twice: `l2` is L2-regularised with an intercept, while `logit` has no
penalty or intercept and provides standard errors.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, count, when

from tallyhouse.functions.flags import predicted_class
from tallyhouse.models.cells import Cells, count_cells
from tallyhouse.models.logistic import LogisticModel, LogitFit, fit_logit, fit_penalized
from tallyhouse.outcome import LABEL
from tallyhouse.outcome.features import (
    FULL_TERMS,
    REDUCED_TERMS,
    build_full_design,
    has_full_terms,
    is_scorable,
    reduced_design,
    with_full_terms,
    with_reduced_terms,
)
from tallyhouse.sources.results import create_small_df

PENALIZED_SCHEMA = "term string, term_no int, estimate double, train_rows bigint"
LOGIT_SCHEMA = (
    "term string, estimate double, std_error double, z_value double, p_value double, "
    "ci_low double, ci_high double, train_rows bigint"
)


def build_full_cells(training: DataFrame) -> Cells:
    """Aggregate the training data into cell counts for fitting the full (16-term) model."""
    return count_cells(build_full_design(training), LABEL, FULL_TERMS)


def build_reduced_cells(training: DataFrame) -> Cells:
    """Aggregate the training data into cell counts for fitting the reduced (3-term) model."""
    return count_cells(reduced_design(training), LABEL, REDUCED_TERMS)


def fit_l2_and_logit(cells: Cells, terms: tuple[str, ...]) -> dict[str, LogisticModel]:
    """Fit the `l2` and `logit` models on the given terms."""
    return {"l2": fit_penalized(cells, terms), "logit": fit_logit(cells, terms)}


def coefficient_table(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """Return each term's coefficient, with a z-test and 95% CI if the model is unpenalised."""
    schema = LOGIT_SCHEMA if isinstance(model, LogitFit) else PENALIZED_SCHEMA
    return create_small_df(spark, model.coefficients(), schema)


def statistics_table(spark: SparkSession, fit: LogitFit) -> DataFrame:
    """Return one row with the fit's log-likelihood, pseudo R-squared and likelihood-ratio test."""
    return create_small_df(
        spark,
        [fit.statistics()],
        "train_rows bigint, log_likelihood double, null_log_likelihood double, "
        "pseudo_r_squared double, lr_statistic double, lr_p_value double",
    )


def comparison_table(
    spark: SparkSession, models: Mapping[str, LogisticModel], alpha: float
) -> DataFrame:
    """Compare `l2` and `logit` coefficients, flagging terms significant in the `logit` model."""
    logit_results = {
        coef["term"]: {
            **coef,
            "logit_estimate": coef["estimate"],
            "keep": coef["p_value"] <= alpha,
        }
        for coef in models["logit"].coefficients()
    }
    return create_small_df(
        spark,
        (
            {"term": term, "l2_estimate": estimate, **logit_results.get(term, {})}
            for term, estimate in zip(models["l2"].terms, models["l2"].estimates)
        ),
        "term string, l2_estimate double, logit_estimate double, std_error double, "
        "p_value double, keep boolean",
    )


def score(passengers: DataFrame, models: Mapping[str, LogisticModel]) -> DataFrame:
    """Return scorable passengers with the reduced terms and both reduced models' predictions."""
    return with_reduced_terms(passengers.where(is_scorable())).withColumns(
        {
            "l2_class": predicted_class(models["l2"].probability()),
            "logit_probability": models["logit"].probability(),
            "logit_class": predicted_class(models["logit"].probability()),
        }
    )


def predict_with_fallback(
    passengers: DataFrame, full_model: LogisticModel, reduced_model: LogisticModel
) -> DataFrame:
    """Return all passengers with each applicable model's probability and a predicted class.

    The class comes from the full model, falling back to the reduced model. It is null if neither
    model can score the row.
    """
    full_probability = when(has_full_terms(), full_model.probability())
    reduced_probability = when(is_scorable(), reduced_model.probability())
    return with_reduced_terms(with_full_terms(passengers)).select(
        *passengers.columns,
        full_probability.alias("full_probability"),
        reduced_probability.alias("reduced_probability"),
        predicted_class(coalesce(full_probability, reduced_probability)).alias(
            "predicted"
        ),
    )


def predicted_rates(scored_df: DataFrame) -> DataFrame:
    """Return the scored row count and predicted survival rate for each model."""
    rates = scored_df.agg(
        count("*").alias("scored_rows"),
        avg("l2_class").alias("l2"),
        avg("logit_class").alias("logit"),
    )
    unpivoted_df = rates.unpivot(
        "scored_rows", ["l2", "logit"], "model", "predicted_rate"
    )
    return unpivoted_df.select("model", "scored_rows", "predicted_rate")

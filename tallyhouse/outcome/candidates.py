"""Likelihood-ratio tests for candidate features that the models do not use."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, log, log1p

from tallyhouse.errors import FitError
from tallyhouse.functions.flags import flag
from tallyhouse.models.cells import count_cells
from tallyhouse.models.distributions import chi_squared_p_value, reported_p_value
from tallyhouse.models.logistic import LogitFit, fit_logit
from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.operators.missing import drop_missing
from tallyhouse.outcome import LABEL

BASE_TERMS = ("pclass", "female")

# Candidate terms derived from each unused column.
CANDIDATE_TERMS = {
    "fare": ("log_fare",),
    "ticket": ("log_party",),
    "name": ("master", "mrs"),
}


def build_candidate_design(passengers: DataFrame) -> DataFrame:
    """Return the label, base terms and candidate terms for passengers with a fare.

    Party size is the number of passengers sharing a ticket. The titles Master and Mrs identify
    boys and married women.
    """
    terms_df = passengers.select(
        LABEL,
        "ticket",
        "pclass",
        flag(col("sex") == "female").alias("female"),
        log1p("fare").alias("log_fare"),
        flag(col("name").contains(", Master.")).alias("master"),
        flag(col("name").contains(", Mrs.")).alias("mrs"),
    )
    design_df = with_group_aggregates(
        terms_df, ["ticket"], log(count("*")).alias("log_party")
    )
    return drop_missing(design_df, "log_fare").fillna(0.0, "log_party").drop("ticket")


def likelihood_ratio_tests(passengers: DataFrame) -> Iterator[dict]:
    """Yield a likelihood-ratio test per unused column against a logistic model of class and sex.

    If a column's terms cannot be fitted, its record has a `reason` naming the failing term instead
    of a test statistic.
    """
    extra_terms = [term for terms in CANDIDATE_TERMS.values() for term in terms]
    cells = count_cells(
        build_candidate_design(passengers), LABEL, [*BASE_TERMS, *extra_terms]
    )

    def fit_terms(*terms: str) -> LogitFit:
        return fit_logit(cells.for_terms(terms), terms, intercept=True)

    base_fit = fit_terms(*BASE_TERMS)
    for column, terms in CANDIDATE_TERMS.items():
        record = {
            "column_name": column,
            "terms": len(terms),
            "train_rows": base_fit.train_rows,
        }
        try:
            extended_fit = fit_terms(*BASE_TERMS, *terms)
        except FitError as error:
            yield record | {"reason": str(error)}
            continue
        lr_statistic = 2 * (extended_fit.log_likelihood - base_fit.log_likelihood)
        p_value = reported_p_value(chi_squared_p_value(lr_statistic, len(terms)))
        yield record | {"lr_statistic": lr_statistic, "lr_p_value": p_value}

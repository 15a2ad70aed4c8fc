"""Feature engineering for the full and reduced outcome models.

Terms use predefined category levels rather than levels inferred from the data, so the training
and holdout sets always get the same columns in the same order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, isnan, isnotnull, lit, when

from tallyhouse.functions.flags import all_zero_flag, bucketize, first_char, flag
from tallyhouse.operators.encoding import one_hot_encode
from tallyhouse.operators.missing import drop_missing
from tallyhouse.outcome import LABEL

# Upper bound of each age band. Older passengers fall into OLDEST_BAND.
AGE_BANDS = {"Child": 15, "Twenties": 30, "Thirties": 40, "Forties": 50, "Fifties": 60}
OLDEST_BAND = "Seniors"

# Reference level of each factor, omitted from the dummy encoding.
BASELINES = {"sex": "male", "age_band": "Forties", "deck": "A", "embarked": "Q"}

# This deck letter is treated as a data entry error.
INVALID_DECK = "T"

# Dummy variables of the full model, as {factor: {term: level}}.
_DUMMIES = {
    "sex": {"female": "female"},
    "age_band": {
        band.lower(): band
        for band in (*AGE_BANDS, OLDEST_BAND)
        if band != BASELINES["age_band"]
    },
    "deck": {f"cabin_{deck.lower()}": deck for deck in "BCDEFG"},
    "embarked": {"embarked_c": "C", "embarked_s": "S"},
}

MODEL_FACTORS = ("pclass", "alone", *_DUMMIES)
FULL_TERMS = (
    "pclass",
    "alone",
    *(term for levels in _DUMMIES.values() for term in levels),
)
REDUCED_TERMS = ("male_c", "male_s", "female")


def factor(name: str) -> Column:
    """Return a derived factor (deck, alone, age_band or age_years), or else the named column."""
    match name:
        case "deck":
            return first_char("cabin")
        case "alone":
            return all_zero_flag(["sibsp", "parch"])
        case "age_band":
            return bucketize("age", AGE_BANDS, OLDEST_BAND)
        case "age_years":
            return when(~isnan("age"), floor("age"))
    return col(name)


def get_factor_columns(*names: str) -> dict[str, Column]:
    """Map each factor name to its column expression."""
    return {name: factor(name) for name in names}


def filter_labelled(passengers: DataFrame) -> DataFrame:
    """Return passengers whose label is 0 or 1."""
    return passengers.where(col(LABEL).isin(0, 1))


def has_known_cabin() -> Column:
    """Return a predicate for rows whose deck is neither null nor `INVALID_DECK`."""
    return coalesce(factor("deck") != INVALID_DECK, lit(False))


def filter_complete_cases(passengers: DataFrame) -> DataFrame:
    """Return passengers with a known cabin, age and embarkation port."""
    return passengers.where(_is_complete_case())


def has_full_terms() -> Column:
    """Return a predicate for rows with the inputs required by the full models."""
    return _is_complete_case() & isnotnull("pclass")


def with_full_terms(passengers: DataFrame) -> DataFrame:
    """Add the derived columns in `FULL_TERMS`."""
    terms = get_factor_columns("alone")
    for name, levels in _DUMMIES.items():
        terms |= one_hot_encode(factor(name), levels)
    return passengers.withColumns(terms)


def build_full_design(passengers: DataFrame) -> DataFrame:
    """Return the ID, label and `FULL_TERMS` for labelled complete cases with a passenger class."""
    features_df = with_full_terms(filter_labelled(passengers.where(has_full_terms())))
    return features_df.select("passenger_id", LABEL, *FULL_TERMS)


def with_reduced_terms(passengers: DataFrame) -> DataFrame:
    """Add `REDUCED_TERMS`: indicators for men from port C, men from port S, and women."""
    sex, port = col("sex"), col("embarked")
    return passengers.withColumns(
        {
            "male_c": flag(sex == "male", port == "C"),
            "male_s": flag(sex == "male", port == "S"),
            "female": flag(sex == "female"),
        }
    )


def reduced_design(passengers: DataFrame) -> DataFrame:
    """Return the ID, label and `REDUCED_TERMS` for labelled passengers with a known port."""
    features_df = with_reduced_terms(
        filter_labelled(drop_missing(passengers, "embarked"))
    )
    return features_df.select("passenger_id", LABEL, *REDUCED_TERMS)


def is_scorable() -> Column:
    """Return a predicate for rows with the inputs required by the reduced models."""
    return isnotnull("sex") & isnotnull("embarked")


def _is_complete_case() -> Column:
    return has_known_cabin() & isnotnull("age") & ~isnan("age") & isnotnull("embarked")

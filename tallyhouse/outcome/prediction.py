"""A prediction model that trains on all labelled passengers and can score any passenger.

Each factor is one-hot encoded with predefined levels. Missing, invalid and unseen values encode
as all zeros, so they share the estimate for all such values in the training data. No levels are
inferred from the data, so preprocessing is independent of the dataset being scored.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    pmod,
    trim,
    upper,
    when,
)

from tallyhouse.functions.flags import first_char, flag, predicted_class
from tallyhouse.models.cells import count_cells
from tallyhouse.models.logistic import LogisticModel, fit_penalized
from tallyhouse.operators.encoding import one_hot_encode
from tallyhouse.outcome import LABEL
from tallyhouse.outcome.features import AGE_BANDS, OLDEST_BAND, factor, filter_labelled

FOLDS = 5

_LEVELS = {
    "sex": ("MALE", "FEMALE"),
    "class": (1, 2, 3),
    "age": (*AGE_BANDS, OLDEST_BAND),
    "deck": "ABCDEFG",
    "port": "CQS",
}


@dataclass(frozen=True)
class Predictor:
    """A model trained on all labelled rows, plus one cross-validation model per held-out fold."""

    model: LogisticModel
    without_fold: tuple[LogisticModel, ...]

    @classmethod
    def fit(cls, training: DataFrame) -> Self:
        """Fit all models from a single pass over the training data."""
        terms = list(_build_terms())
        cells = count_cells(
            _assign_folds(training).withColumns(_build_terms()), LABEL, [*terms, "fold"]
        )
        train_splits = (cells.split("fold", fold)[1] for fold in range(FOLDS))
        return cls(
            fit_penalized(cells, terms),
            tuple(fit_penalized(split, terms) for split in train_splits),
        )

    def predict(self, passengers: DataFrame) -> DataFrame:
        """Score every passenger, adding `probability` and `predicted` columns."""
        return _with_predictions(passengers, self.model.probability())

    def predict_unseen(self, training: DataFrame) -> DataFrame:
        """Return the labelled rows with their `fold` and out-of-fold predictions."""
        probability = lit(None)
        for fold, model in enumerate(self.without_fold):
            probability = when(col("fold") == fold, model.probability()).otherwise(
                probability
            )
        return _with_predictions(_assign_folds(training), probability)


def validation(out_of_fold_df: DataFrame) -> DataFrame:
    """Evaluate `predict_unseen` output: one row of accuracy, majority baseline and log loss."""
    label = col(LABEL)
    probability = col("probability")
    return out_of_fold_df.agg(
        count("*").alias("labelled_rows"),
        avg(flag(label == col("predicted"))).alias("accuracy"),
        greatest(avg(label), 1 - avg(label)).alias("baseline_accuracy"),
        avg(-log(when(label == 1, probability).otherwise(1 - probability))).alias(
            "log_loss"
        ),
    )


def _build_terms() -> dict[str, Column]:
    sex, cabin, port = (upper(trim(name)) for name in ("sex", "cabin", "embarked"))
    factor_columns = sex, col("pclass"), factor("age_band"), first_char(cabin), port
    terms = {"alone": factor("alone")}
    for (name, levels), column in zip(_LEVELS.items(), factor_columns):
        terms |= one_hot_encode(
            column, {f"{name}_{level}".lower(): level for level in levels}
        )
    return terms | {
        f"male_{code.lower()}": flag(sex == "MALE", port == code) for code in "CS"
    }


def _assign_folds(training: DataFrame) -> DataFrame:
    return filter_labelled(training).withColumn(
        "fold", pmod("passenger_id", lit(FOLDS)).cast("int")
    )


def _with_predictions(passengers: DataFrame, probability: Column) -> DataFrame:
    scored_df = passengers.withColumns(_build_terms()).withColumn(
        "probability", probability
    )
    predicted = predicted_class(col("probability")).alias("predicted")
    return scored_df.select(*passengers.columns, "probability", predicted)

"""Per-language decision thresholds, since the classifier's accuracy varies by language."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    isnotnull,
    least,
    lit,
    min_by,
    sqrt,
    struct,
)

from tallyhouse.llm.toxicity.training import clean_labels
from tallyhouse.operators.totals import sums
from tallyhouse.operators.windows import sum_preceding, unbounded_frame
from tallyhouse.sources.workspace import materialize

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 100


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame
) -> tuple[DataFrame, float]:
    """Calibrate a `threshold` per labelled `lang`, and a pooled one, from all labelled scores.

    Thresholds are multiples of 0.01. Among those within one standard error of a language's minimum
    error count, the closest to the pooled threshold is selected, with ties going to the lower one.
    A language therefore deviates from the pooled threshold only as far as its labels require, and
    keeps it if there are few or none. The same rule shrinks the pooled threshold towards 0.5.
    """
    histograms = materialize(
        _score_histograms(scores.join(clean_labels(labels), "doc_id"))
    )
    overall = histograms.groupBy(lit("all").alias("lang"), "step").agg(
        *sums("toxic", "clean")
    )
    _, pooled = _select_thresholds(overall, DEFAULT_THRESHOLD).first() or (
        None,
        DEFAULT_THRESHOLD,
    )
    return _select_thresholds(histograms.where(isnotnull("lang")), pooled), pooled


def _select_thresholds(histograms: DataFrame, prior_threshold: float) -> DataFrame:
    window = Window.partitionBy("lang").orderBy("step")
    total_clean = F.sum("clean").over(unbounded_frame(window))
    min_errors = F.min("mistakes").over(unbounded_frame(window))
    distance = F.abs(col("step") - round(prior_threshold * _THRESHOLD_STEPS))
    errors = (
        sum_preceding("toxic", window) + total_clean - sum_preceding("clean", window)
    )
    return (
        histograms.withColumn("mistakes", errors)
        .where("step > 0")
        .withColumn("tolerated", min_errors + sqrt(min_errors + 1))
        .where("mistakes <= tolerated")
        .groupBy("lang")
        .agg(
            min_by(col("step") / _THRESHOLD_STEPS, struct(distance, "step")).alias(
                "threshold"
            )
        )
    )


def _score_histograms(labelled_scores: DataFrame) -> DataFrame:
    """Count `toxic` and `clean` rows per language and score bin (`step`), including empty bins."""
    step = least(
        floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    counts = labelled_scores.groupBy("lang", step).agg(
        F.sum("toxic").alias("toxic"), count_if(col("toxic") == 0).alias("clean")
    )
    empty_bins = counts.selectExpr(
        "lang", f"explode(sequence(0, {_THRESHOLD_STEPS - 1}))", "0", "0"
    )
    return counts.union(empty_bins).groupBy("lang", "step").agg(*sums("toxic", "clean"))

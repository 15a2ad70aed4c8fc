"""Outcome study and passenger prediction pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.models.logistic import fit_logit, fit_penalized
from tallyhouse.operators.profiling import describe_numeric
from tallyhouse.outcome import LABEL, exploration, modelling, prediction
from tallyhouse.outcome.features import FULL_TERMS, REDUCED_TERMS
from tallyhouse.parallel import run_concurrently
from tallyhouse.sources.results import ResultFolder, create_small_df
from tallyhouse.sources.tables import HOLDOUT, TRAINING, read_all
from tallyhouse.sources.workspace import output_folder

_SUMMARY_SCHEMA = (
    "model string, train_rows bigint, train_rate double, accuracy double, "
    "baseline_accuracy double, scored_rows bigint, predicted_rate double"
)


def outcome_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_format: str | None = None,
) -> DataFrame:
    """Profile the training data, fit the full and reduced models, and score the holdout set.

    Each step's output is written as a table. Returns one row per reduced model with its training
    metrics and predicted holdout survival rate. If a model cannot be fitted, its existing table is
    left unchanged, the other steps finish, and an error naming the failing term is raised.
    """
    training, holdout = read_all(
        spark, data_dir, TRAINING, HOLDOUT, input_format=input_format
    )
    results = ResultFolder(output_folder(spark, output_dir))
    summary, *_ = run_concurrently(
        spark,
        lambda: _fit_and_score(training, holdout, results),
        lambda: _fit_full(training, results),
        lambda: results.store(
            "column_profile", exploration.column_profile(training, holdout)
        ),
        lambda: results.store("numeric_summary", describe_numeric(training)),
        lambda: results.store(
            "outcome_breakdown", exploration.count_outcomes_by_factor(training)
        ),
    )
    return results.store("summary", create_small_df(spark, summary, _SUMMARY_SCHEMA))


def outcome_prediction_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_format: str | None = None,
) -> DataFrame:
    """Train on all labelled rows, cross-validate the model, and score the entire holdout set.

    Returns a probability for each holdout row and an out-of-fold probability for each labelled
    training row. Rows with missing or invalid feature values are still scored.
    """
    training, holdout = read_all(
        spark, data_dir, TRAINING, HOLDOUT, input_format=input_format
    )
    results = ResultFolder(output_folder(spark, output_dir))
    predictor = prediction.Predictor.fit(training)
    columns = ("passenger_id", "fold", LABEL, "probability", "predicted")
    out_of_fold_df, scored_holdout_df, _ = run_concurrently(
        spark,
        lambda: results.store(
            "unseen_predictions", predictor.predict_unseen(training)[columns]
        ),
        lambda: results.store("holdout_predictions", predictor.predict(holdout)),
        lambda: predictor.model.save(spark, f"{results.path}/prediction_model"),
    )
    results.store("validation", prediction.validation(out_of_fold_df))
    return out_of_fold_df.select(lit("train").alias("source"), "*").unionByName(
        scored_holdout_df.selectExpr(
            "'holdout' AS source", "passenger_id", "probability", "predicted"
        ),
        allowMissingColumns=True,
    )


def _fit_full(training: DataFrame, results: ResultFolder) -> None:
    spark = training.sparkSession
    cells = modelling.build_full_cells(training)
    for name, fit_model in (("l2", fit_penalized), ("logit", fit_logit)):
        model = fit_model(cells, FULL_TERMS)
        results.store(f"full_model_{name}", modelling.coefficient_table(spark, model))


def _fit_and_score(
    training: DataFrame, holdout: DataFrame, results: ResultFolder
) -> list[dict]:
    spark = training.sparkSession
    cells = modelling.build_reduced_cells(training)
    models = modelling.fit_l2_and_logit(cells, REDUCED_TERMS)
    for name, model in models.items():
        results.store(
            f"reduced_model_{name}", modelling.coefficient_table(spark, model)
        )
    scored_df = results.store("scored_holdout", modelling.score(holdout, models))
    summary = []
    for rate_row in modelling.predicted_rates(scored_df).collect():
        metrics = models[rate_row.model].measure(cells)
        train_stats = {
            "train_rows": metrics["rows"],
            "train_rate": metrics["positive_rate"],
        }
        summary.append(metrics | train_stats | rate_row.asDict())
    return summary

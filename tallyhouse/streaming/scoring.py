"""Streaming inference on passenger records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tallyhouse.functions.flags import predicted_class
from tallyhouse.models.logistic import LogisticModel, fit_penalized
from tallyhouse.outcome.features import REDUCED_TERMS, is_scorable, with_reduced_terms
from tallyhouse.outcome.modelling import build_reduced_cells
from tallyhouse.sources.folders import is_complete
from tallyhouse.sources.tables import HOLDOUT, TRAINING
from tallyhouse.sources.workspace import output_folder
from tallyhouse.streaming.runner import run
from tallyhouse.streaming.stores import LiveTables


def stream_score_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming passengers with a model trained only once, and append the predictions.

    Passengers with a missing sex or port are passed through unscored. The `live_scores` folder is
    plain Parquet, which Spark can read at any time.
    """
    live_tables = LiveTables(spark, output_folder(spark, output_dir))
    state_dir = live_tables.state("score_holdout")
    scores_path = f"{live_tables.output_dir}/live_scores"
    model_path = f"{state_dir}/model"
    if not is_complete(spark, model_path):
        training_cells = build_reduced_cells(TRAINING.read(spark, data_dir))
        fit_penalized(training_cells, REDUCED_TERMS).save(spark, model_path)
    probability = when(
        is_scorable(), LogisticModel.load(spark, model_path).probability()
    )

    scores = with_reduced_terms(HOLDOUT.stream(spark, data_dir)).select(
        "passenger_id",
        is_scorable().alias("scored"),
        probability.alias("probability"),
        predicted_class(probability).alias("predicted"),
    )
    run(
        scores.writeStream.format("parquet").option("path", scores_path),
        state_dir,
        every,
    )
    return spark.read.schema(scores.schema).parquet(scores_path)

"""Outcome study jobs that read their inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from tallyhouse.models import selection
from tallyhouse.models.cells import count_cells
from tallyhouse.models.logistic import fit_logit, fit_penalized
from tallyhouse.operators import association, encoding, profiling
from tallyhouse.operators.missing import nan_to_null
from tallyhouse.operators.ranking import get_first_rows
from tallyhouse.outcome import LABEL, candidates, exploration, features, modelling
from tallyhouse.outcome.features import FULL_TERMS, REDUCED_TERMS, get_factor_columns
from tallyhouse.sources.results import replace_table, create_small_df
from tallyhouse.sources.tables import HOLDOUT, TRAINING, read_all
from tallyhouse.sources.workspace import output_folder

DEFAULT_ALPHA = 0.05
PENALTIES = (1, 10, 100)


def preview_rows(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the training rows with the lowest IDs as a deterministic preview."""
    training = nan_to_null(TRAINING.read(spark, data_dir))
    key, *other_columns = training.columns
    return get_first_rows(training, key, limit).select(key, "row_no", *other_columns)


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored data type and completeness of every training and holdout column."""
    tables = (table.read_as_stored(spark, data_dir) for table in (TRAINING, HOLDOUT))
    return exploration.column_profile(*tables)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation and exact quartiles per numeric training column."""
    return profiling.describe_numeric(TRAINING.read(spark, data_dir))


def missing_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise missing cabin, age and port values by passenger class."""
    training = TRAINING.read(spark, data_dir)
    return profiling.missing_by_group(training, ["cabin", "age", "embarked"], "pclass")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank decks, family sizes, ports and ages by frequency."""
    factors = get_factor_columns(
        "deck", "sibsp", "parch", "embarked", "age_years", "age_band"
    )
    return profiling.value_counts(TRAINING.read(spark, data_dir), factors)


def known_cabin_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank decks and ages by frequency for passengers with a known cabin, age and port."""
    passengers = features.filter_complete_cases(TRAINING.read(spark, data_dir))
    return profiling.value_counts(
        passengers, get_factor_columns("deck", "age_years", "age_band")
    )


def holdout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training and holdout sets."""
    factors = get_factor_columns(*features.MODEL_FACTORS)
    return profiling.compute_drift(
        *read_all(spark, data_dir, TRAINING, HOLDOUT), factors
    )


def outcome_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes by candidate factor, for all passengers and for those with a known cabin."""
    return exploration.count_outcomes_by_factor(TRAINING.read(spark, data_dir))


def interaction_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each of the reduced model's sex and port indicators against the outcome."""
    design_df = features.reduced_design(TRAINING.read(spark, data_dir))
    crosstab_df = association.outcome_crosstab(
        design_df, get_factor_columns(*REDUCED_TERMS), LABEL
    )
    renamed_df = crosstab_df.withColumnsRenamed({"factor": "term", "level": "flag"})
    return renamed_df.withColumn("flag", col("flag").cast("int"))


def interaction_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for pairwise interactions between levels of sex, port, class and travelling alone."""
    factors = get_factor_columns("sex", "embarked", "pclass", "alone")
    return association.screen_interactions(
        TRAINING.read(spark, data_dir), factors, LABEL
    )


def unused_column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the unused fare, ticket and name columns help predict survival."""
    return create_small_df(
        spark,
        candidates.likelihood_ratio_tests(TRAINING.read(spark, data_dir)),
        "column_name string, terms int, train_rows bigint, lr_statistic double, "
        "lr_p_value double, reason string",
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full model's design matrix (label and 16 terms) from the usable training rows."""
    return features.build_full_design(TRAINING.read(spark, data_dir))


def holdout_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the training set's category levels and use them to one-hot encode the holdout set."""
    training, holdout = read_all(spark, data_dir, TRAINING, HOLDOUT)
    factors = get_factor_columns(*features.BASELINES)
    training_levels = encoding.learn_levels(training, factors, features.BASELINES)
    saved_levels = replace_table(
        training_levels, f"{output_folder(spark, output_dir)}/levels"
    )
    encoded_df = encoding.encode_levels(holdout, factors, saved_levels)
    return encoded_df.select("passenger_id", "dummies", "unseen")


def full_model_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full model with the default L2 penalty and return its coefficients."""
    cells = modelling.build_full_cells(TRAINING.read(spark, data_dir))
    return modelling.coefficient_table(spark, fit_penalized(cells, FULL_TERMS))


def full_model_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full model without a penalty and test each term for significance."""
    cells = modelling.build_full_cells(TRAINING.read(spark, data_dir))
    return modelling.coefficient_table(spark, fit_logit(cells, FULL_TERMS))


def full_logit_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full logit's log-likelihood, pseudo R-squared and likelihood-ratio test."""
    fit = fit_logit(
        modelling.build_full_cells(TRAINING.read(spark, data_dir)), FULL_TERMS
    )
    return modelling.statistics_table(spark, fit)


def full_outcome_model(
    spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Compare the penalised and unpenalised full models and flag significant terms."""
    models = modelling.fit_l2_and_logit(
        modelling.build_full_cells(TRAINING.read(spark, data_dir)), FULL_TERMS
    )
    return modelling.comparison_table(spark, models, alpha)


def full_model_calibration(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Evaluate the full model's probability calibration and its performance at each threshold."""
    design_df = features.build_full_design(TRAINING.read(spark, data_dir))
    model = fit_penalized(count_cells(design_df, LABEL, FULL_TERMS), FULL_TERMS)
    return association.compute_calibration(design_df, model.probability(), LABEL, bins)


def full_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the full model's training accuracy with the majority-class baseline."""
    cells = modelling.build_full_cells(TRAINING.read(spark, data_dir))
    model = fit_penalized(cells, FULL_TERMS)
    return create_small_df(
        spark,
        [{"train_rows": model.train_rows, **model.measure(cells)}],
        "train_rows bigint, positive_rate double, predicted_rate double, accuracy double, "
        "baseline_accuracy double",
    )


def full_model_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Cross-validate the full model at three regularisation strengths."""
    design_df = features.build_full_design(TRAINING.read(spark, data_dir))
    folds_df = design_df.withColumn("fold", pmod("passenger_id", lit(folds)))
    cells = count_cells(folds_df, LABEL, [*FULL_TERMS, "fold"])
    results = selection.cross_validate(cells, FULL_TERMS, folds, PENALTIES)
    return create_small_df(
        spark,
        ({**result, "test_rows": result["rows"]} for result in results),
        "penalty int, fold int, test_rows bigint, log_loss double, accuracy double",
    )


def significant_terms_refit(
    spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Drop all insignificant terms from the full model in one step, then refit."""
    cells = modelling.build_full_cells(TRAINING.read(spark, data_dir))
    initial_fit = fit_logit(cells, FULL_TERMS)
    refit = fit_logit(cells, selection.get_significant_terms(initial_fit, alpha))
    rows_by_term = {
        coef["term"]: {**coef, "kept": False} for coef in initial_fit.coefficients()
    }
    for term, estimate, std_error in zip(
        refit.terms, refit.estimates, refit.std_errors
    ):
        rows_by_term[term].update(
            kept=True, refit_estimate=estimate, refit_std_error=std_error
        )
    return create_small_df(
        spark,
        rows_by_term.values(),
        "term string, z_value double, kept boolean, refit_estimate double, refit_std_error double",
    )


def backward_elimination(
    spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Select terms from the full model by iteratively dropping the least significant one."""
    cells = modelling.build_full_cells(TRAINING.read(spark, data_dir))
    dropped, fit = selection.eliminate_backward(cells, FULL_TERMS, alpha)
    removals = [
        {"term": term, "dropped_in_round": n} for n, term in enumerate(dropped, start=1)
    ]
    return create_small_df(
        spark,
        removals + fit.coefficients(),
        "term string, dropped_in_round int, estimate double, std_error double",
    )


def reduced_model_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the reduced model with the default L2 penalty and return its coefficients."""
    cells = modelling.build_reduced_cells(TRAINING.read(spark, data_dir))
    return modelling.coefficient_table(spark, fit_penalized(cells, REDUCED_TERMS))


def reduced_model_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the reduced model without a penalty and test each term for significance."""
    cells = modelling.build_reduced_cells(TRAINING.read(spark, data_dir))
    return modelling.coefficient_table(spark, fit_logit(cells, REDUCED_TERMS))


def reduced_logit_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reduced logit's log-likelihood, pseudo R-squared and likelihood-ratio test."""
    fit = fit_logit(
        modelling.build_reduced_cells(TRAINING.read(spark, data_dir)), REDUCED_TERMS
    )
    return modelling.statistics_table(spark, fit)


def reduced_outcome_model(
    spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Compare the penalised and unpenalised reduced models and flag significant terms."""
    cells = modelling.build_reduced_cells(TRAINING.read(spark, data_dir))
    return modelling.comparison_table(
        spark, modelling.fit_l2_and_logit(cells, REDUCED_TERMS), alpha
    )


def score_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score usable holdout rows with both reduced models; save predictions and survival rates."""
    training, holdout = read_all(spark, data_dir, TRAINING, HOLDOUT)
    output_path = output_folder(spark, output_dir)
    models = modelling.fit_l2_and_logit(
        modelling.build_reduced_cells(training), REDUCED_TERMS
    )
    scored_df = replace_table(
        modelling.score(holdout, models), f"{output_path}/scored_holdout"
    )
    replace_table(
        modelling.predicted_rates(scored_df), f"{output_path}/predicted_rates"
    )
    return scored_df.select("passenger_id", *scored_df.drop(*holdout.columns).columns)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add full and reduced model predictions to the holdout set, preserving every row."""
    training, holdout = read_all(spark, data_dir, TRAINING, HOLDOUT)
    full_model = fit_penalized(modelling.build_full_cells(training), FULL_TERMS)
    reduced_model = fit_penalized(
        modelling.build_reduced_cells(training), REDUCED_TERMS
    )
    return modelling.predict_with_fallback(holdout, full_model, reduced_model)

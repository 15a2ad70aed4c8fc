"""Test that outcome models fitted on aggregated cells match reference row-level fits."""

from math import erfc, exp, pi, sqrt

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tallyhouse.errors import SingularFitError
from tallyhouse.models import cells
from tallyhouse.outcome import queries
from tallyhouse.outcome.prediction import Predictor
from tallyhouse.parallel import run_for_each
from tallyhouse.plans.outcome import outcome_prediction_run, outcome_study_run
from tallyhouse.sources.tables import HOLDOUT, TRAINING
from tallyhouse.streaming.scoring import stream_score_holdout
from tests.brute_force import (
    log_loss,
    fit_logistic,
    zero_tiny_p_value,
    table,
    add_intercept,
)
from tests.support import assert_rows, create_df

Z_95 = 1.959963984540054


def full_rows(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    pdf = table(data_dir, "FROM {{design_matrix}}").set_index("passenger_id")
    return pdf.drop(columns="survived"), pdf.survived


def build_reduced_features(pdf: pd.DataFrame) -> pd.DataFrame:
    is_male = pdf.sex == "male"
    terms = {
        "male_c": is_male & (pdf.embarked == "C"),
        "male_s": is_male & (pdf.embarked == "S"),
    }
    return pd.DataFrame({**terms, "female": pdf.sex == "female"}).astype(int)


def reduced_rows(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    pdf = table(
        data_dir, "FROM passengers_train WHERE survived IN (0, 1) AND embarked NOT NULL"
    )
    return build_reduced_features(pdf), pdf.survived


def scored_holdout(data_dir: str) -> pd.DataFrame:
    features, label = reduced_rows(data_dir)
    holdout_pdf = table(data_dir, "FROM passengers_holdout").set_index("passenger_id")
    terms = build_reduced_features(holdout_pdf)
    return terms.assign(
        l2=fit_logistic(add_intercept(features), label, 1).probability(
            add_intercept(terms)
        ),
        logit=fit_logistic(features, label).probability(terms),
        scored=holdout_pdf.sex.notna() & holdout_pdf.embarked.notna(),
    )


def build_expected_penalized_rows(
    features: pd.DataFrame, label: pd.Series
) -> list[tuple]:
    fit = fit_logistic(add_intercept(features), label, penalty=1)
    terms = enumerate(zip(["intercept", *features], fit.estimates))
    return [(term, index, estimate, len(label)) for index, (term, estimate) in terms]


def build_expected_logit_rows(features: pd.DataFrame, label: pd.Series) -> list[tuple]:
    fit = fit_logistic(features, label)
    return [
        (
            term,
            b,
            se,
            b / se,
            zero_tiny_p_value(p),
            b - Z_95 * se,
            b + Z_95 * se,
            len(label),
        )
        for term, b, se, p in zip(features, fit.estimates, fit.std_errors, fit.p_values)
    ]


def test_penalized_coefficients(spark, any_dir):
    assert_rows(
        queries.full_model_l2(spark, any_dir),
        build_expected_penalized_rows(*full_rows(any_dir)),
    )
    assert_rows(
        queries.reduced_model_l2(spark, any_dir),
        build_expected_penalized_rows(*reduced_rows(any_dir)),
    )


def test_logit_coefficients(spark, any_dir):
    assert_rows(
        queries.full_model_logit(spark, any_dir),
        build_expected_logit_rows(*full_rows(any_dir)),
    )
    assert_rows(
        queries.reduced_model_logit(spark, any_dir),
        build_expected_logit_rows(*reduced_rows(any_dir)),
    )


@pytest.mark.parametrize(
    "job, rows_of",
    [
        (queries.full_logit_fit_statistics, full_rows),
        (queries.reduced_logit_fit_statistics, reduced_rows),
    ],
)
def test_logit_fit_statistics(spark, any_dir, job, rows_of):
    features, label = rows_of(any_dir)
    model_ll = -len(label) * log_loss(
        label, fit_logistic(features, label).probability(features)
    )
    null_ll = -len(label) * log_loss(label, label.mean())
    lr_stat = 2 * (model_ll - null_ll)
    # Chi-squared tail probabilities from Abramowitz and Stegun 26.4.4 and 26.4.5.
    series = np.cumprod([lr_stat / odd for odd in range(1, 14, 2)]).sum() / sqrt(
        lr_stat
    )
    decay = exp(-lr_stat / 2)
    tail_probs = {2: decay, 15: erfc(sqrt(lr_stat / 2)) + sqrt(2 / pi) * decay * series}
    p_value = zero_tiny_p_value(tail_probs[features.shape[1] - 1])
    expected = len(label), model_ll, null_ll, 1 - model_ll / null_ll, lr_stat, p_value
    assert_rows(job(spark, any_dir), [expected])


@pytest.mark.parametrize(
    "job, rows_of",
    [
        (queries.full_outcome_model, full_rows),
        (queries.reduced_outcome_model, reduced_rows),
    ],
)
def test_outcome_model_combines_l2_and_logit_fits(spark, any_dir, job, rows_of):
    data = rows_of(any_dir)
    logit_stats = {
        term: (b, se, p, bool(p <= 0.05))
        for term, b, se, _, p, *_ in build_expected_logit_rows(*data)
    }
    expected = [
        (term, b, *logit_stats.get(term, [None] * 4))
        for term, _, b, _ in build_expected_penalized_rows(*data)
    ]
    assert_rows(job(spark, any_dir), expected)


def test_calibration(spark, any_dir):
    features, label = full_rows(any_dir)
    probs = fit_logistic(add_intercept(features), label, 1).probability(
        add_intercept(features)
    )
    bins = np.floor(probs * 20)
    expected = [
        (
            bin_index / 20,
            int((bins == bin_index).sum()),
            probs[bins == bin_index].mean(),
            label[bins == bin_index].mean(),
            (bins[label == 1] >= bin_index).mean(),
            (bins[label == 0] >= bin_index).mean(),
        )
        for bin_index in np.unique(bins)
    ]
    assert_rows(queries.full_model_calibration(spark, any_dir), expected)


def test_training_accuracy(spark, any_dir):
    features, label = full_rows(any_dir)
    predicted = (
        fit_logistic(add_intercept(features), label, 1).probability(
            add_intercept(features)
        )
        > 0.5
    )
    rate = label.mean()
    expected = (
        len(label),
        rate,
        predicted.mean(),
        (predicted == label).mean(),
        max(rate, 1 - rate),
    )
    assert_rows(queries.full_model_accuracy(spark, any_dir), [expected])


def test_cross_validation(spark, any_dir):
    features, label = full_rows(any_dir)
    design, expected = add_intercept(features), []
    for penalty in (1, 10, 100):
        for fold in range(5):
            in_fold = label.index % 5 == fold
            probs = fit_logistic(
                design[~in_fold], label[~in_fold], penalty
            ).probability(design[in_fold])
            accuracy = ((probs > 0.5) == label[in_fold]).mean()
            expected.append(
                (penalty, fold, len(probs), log_loss(label[in_fold], probs), accuracy)
            )
    assert_rows(queries.full_model_cross_validation(spark, any_dir), expected)


def test_refit_of_significant_terms(spark, any_dir):
    features, label = full_rows(any_dir)
    initial_fit = fit_logistic(features, label)
    significant_terms = features.columns[initial_fit.p_values <= 0.05]
    refit = dict(
        zip(significant_terms, zip(*fit_logistic(features[significant_terms], label)))
    )
    expected = [
        (term, z, term in refit, *refit.get(term, (None, None)))
        for term, z in zip(features, initial_fit.estimates / initial_fit.std_errors)
    ]
    assert_rows(queries.significant_terms_refit(spark, any_dir), expected)


def test_backward_elimination(spark, any_dir):
    features, label = full_rows(any_dir)
    expected = []
    while (fit := fit_logistic(features, label)).p_values.max() > 0.05:
        least_significant = features.columns[fit.p_values.argmax()]
        expected.append((least_significant, len(expected) + 1, None, None))
        features = features.drop(columns=least_significant)
    expected += [
        (term, None, estimate, se) for term, estimate, se in zip(features, *fit)
    ]
    assert_rows(queries.backward_elimination(spark, any_dir), expected)


def test_holdout_scores(spark, any_dir):
    scored_pdf = scored_holdout(any_dir).query("scored")
    expected = [
        (*ids_and_terms, int(l2 > 0.5), logit, int(logit > 0.5))
        for *ids_and_terms, l2, logit, _ in scored_pdf.itertuples()
    ]
    result_df = queries.score_holdout(spark, any_dir)
    assert_rows(result_df, expected)
    baseline_df = result_df.where("male_c + male_s + female = 0")[
        ["logit_probability", "logit_class"]
    ]
    assert set(baseline_df.collect()) == {(0.5, 0)}


def test_holdout_predictions_fall_back_to_reduced_model(spark, any_dir):
    features, label = full_rows(any_dir)
    holdout_cte = (
        "WITH passengers_train AS (SELECT *, 0 AS survived FROM passengers_holdout)"
    )
    design = table(any_dir, holdout_cte + " FROM {{design_matrix}}").set_index(
        "passenger_id"
    )
    probs = fit_logistic(add_intercept(features), label, 1).probability(
        add_intercept(design[list(features)])
    )
    full_probs_by_id = dict(zip(design.index, probs))
    expected = []
    for row in scored_holdout(any_dir).itertuples():
        full_prob = full_probs_by_id.get(row.Index)
        reduced_prob = row.l2 if row.scored else None
        best_prob = full_prob or reduced_prob
        expected.append(
            (row.Index, full_prob, reduced_prob, best_prob and int(best_prob > 0.5))
        )
    result_df = queries.holdout_predictions(spark, any_dir)
    assert_rows(result_df.select("passenger_id", *result_df.columns[-3:]), expected)


def test_unused_column_likelihood_ratios(spark, any_dir):
    pdf = table(
        any_dir,
        """SELECT survived, pclass, sex IS NOT DISTINCT FROM 'female' AS female,
                  ln(1 + fare) AS fare,
                  ln(greatest(count(ticket) OVER (PARTITION BY ticket), 1)) AS party,
                  coalesce(name LIKE '%, Master.%', false) AS master,
                  coalesce(name LIKE '%, Mrs.%', false) AS mrs
           FROM passengers_train QUALIFY survived IN (0, 1)""",
    ).dropna()

    def compute_deviance(*terms: str) -> float:
        design = add_intercept(pdf[["pclass", "female", *terms]])
        probs = fit_logistic(design, pdf.survived).probability(design)
        return 2 * len(pdf) * log_loss(pdf.survived, probs)

    chi2_sf_by_dof = {1: lambda x: erfc(sqrt(x / 2)), 2: lambda x: exp(-x / 2)}
    expected = []
    for column, terms in {
        "fare": ["fare"],
        "ticket": ["party"],
        "name": ["master", "mrs"],
    }.items():
        lr_stat = (
            compute_deviance() - compute_deviance(*terms)
            if pdf[terms].any().all()
            else None
        )
        p_value = lr_stat and zero_tiny_p_value(chi2_sf_by_dof[len(terms)](lr_stat))
        reason = str(SingularFitError(terms[0])) if lr_stat is None else None
        expected.append((column, len(terms), len(pdf), lr_stat, p_value, reason))
    assert_rows(queries.unused_column_tests(spark, any_dir), expected)


def test_streaming_holdout_scores(spark, any_dir):
    expected = [
        (
            row.Index,
            row.scored,
            *((row.l2, int(row.l2 > 0.5)) if row.scored else (None, None)),
        )
        for row in scored_holdout(any_dir).itertuples()
    ]
    assert_rows(stream_score_holdout(spark, any_dir), expected)


def test_study_summary(spark, any_dir):
    features, label = reduced_rows(any_dir)
    holdout_pdf = scored_holdout(any_dir).query("scored")
    rate = label.mean()
    expected = []
    for name, design, penalty in (
        ("l2", add_intercept(features), 1),
        ("logit", features, 0),
    ):
        accuracy = (
            (fit_logistic(design, label, penalty).probability(design) > 0.5) == label
        ).mean()
        holdout_stats = len(holdout_pdf), (holdout_pdf[name] > 0.5).mean()
        expected.append(
            (name, len(label), rate, accuracy, max(rate, 1 - rate), *holdout_stats)
        )
    assert_rows(outcome_study_run(spark, any_dir), expected)


def test_distributed_fits_match_local_fits(spark, awkward_dir, monkeypatch):
    jobs = (
        queries.full_model_logit,
        queries.full_model_accuracy,
        queries.reduced_outcome_model,
        queries.score_holdout,
        queries.unused_column_tests,
    )
    local_results = run_for_each(
        spark, lambda job: job(spark, awkward_dir).collect(), jobs
    )
    monkeypatch.setattr(cells, "MAX_LOCAL_CELLS", 1)
    monkeypatch.delattr(cells.LocalCells, "likelihood")
    run_for_each(
        spark,
        lambda job: assert_rows(job(spark, awkward_dir), local_results[job]),
        jobs,
    )


class TestPredictionRun:
    def test_beats_sex_and_class_baseline_out_of_fold(self, spark, data_dir, tmp_path):
        result_pdf = outcome_prediction_run(spark, data_dir, str(tmp_path)).toPandas()
        baseline_pdf = table(
            data_dir,
            """SELECT passenger_id, passenger_id % 5 AS fold, survived,
                      (sum(survived) OVER alike - sum(survived) OVER in_fold + 1)
                          / (count(*) OVER alike - count(*) OVER in_fold + 2) AS probability
               FROM passengers_train WHERE survived IN (0, 1)
               WINDOW alike AS (PARTITION BY sex, pclass),
                      in_fold AS (PARTITION BY sex, pclass, fold)""",
        )
        cv_pdf = result_pdf[result_pdf.source == "train"]
        columns = ["passenger_id", "fold", "survived"]
        assert_rows(
            cv_pdf[columns].astype(int).values, baseline_pdf[columns].astype(int).values
        )
        loss = log_loss(cv_pdf.survived, cv_pdf.probability)
        assert loss < 0.97 * log_loss(baseline_pdf.survived, baseline_pdf.probability)

        accuracy = (cv_pdf.predicted == cv_pdf.survived).mean()
        rate = cv_pdf.survived.mean()
        (metrics,) = pq.read_table(tmp_path / "validation").to_pylist()
        assert_rows(
            [metrics.values()], [(len(cv_pdf), accuracy, max(rate, 1 - rate), loss)]
        )

    def test_predicts_all_holdout_rows_including_edge_cases(self, spark, awkward_dir):
        rows = (
            outcome_prediction_run(spark, awkward_dir)
            .where("source = 'holdout'")
            .collect()
        )
        assert sorted(row.passenger_id for row in rows) == list(range(1_000, 1_200))
        for row in rows:
            assert 0 < row.probability < 1
            assert (row.fold, row.survived, row.predicted) == (
                None,
                None,
                row.probability > 0.5,
            )

    def test_out_of_fold_predictions_have_no_label_leakage(self, spark, awkward_dir):
        training_df = TRAINING.read(spark, awkward_dir)
        flipped_label = expr("IF(pmod(passenger_id, 5) = 2, 1 - survived, survived)")
        before_df, after_df = (
            Predictor.fit(df)
            .predict_unseen(df)
            .select("passenger_id", "fold", "probability")
            for df in (training_df, training_df.withColumn("survived", flipped_label))
        )
        assert {
            row.fold for row in set(before_df.collect()) ^ set(after_df.collect())
        } == {0, 1, 3, 4}

    def test_empty_training_set_predicts_probability_of_one_half(self, spark):
        scored_df = Predictor.fit(create_df(spark, TRAINING, [])).predict(
            create_df(spark, HOLDOUT, [(1,)])
        )
        assert_rows(scored_df.select("probability", "predicted"), [(0.5, 0)])

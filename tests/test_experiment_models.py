"""Tests that the experiment's regressions match reference fits on the fully joined data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyhouse.errors import SingularFitError
from tallyhouse.experiment import DEFAULT_CUTOFF, panel, queries, roas, scatter
from tallyhouse.plans.experiment import roas_study_run
from tallyhouse.sources.tables import AD_SPEND, ASSIGNMENT, SALES
from tests.brute_force import (
    f_tail,
    regress,
    zero_tiny_p_value,
    t_quantile,
    t_tests,
    table,
    add_intercept,
)
from tests.support import assert_rows, append_parquet_file, create_df

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday")


def fit_seasonal_models(data_dir: str) -> dict:
    rows = table(
        data_dir,
        """SELECT gma_group, month(obs_date) AS month, isodow(obs_date) AS weekday, sales
           FROM {{experiment_panel}} WHERE obs_date IS NOT NULL AND sales IS NOT NULL""",
    )
    control = rows[rows.gma_group == 0]
    test = rows[rows.gma_group == 1]
    march = test[test.month == 3]
    return {
        "control_months": regress(
            np.equal.outer(control.month.values, [2, 3]), control.sales
        ),
        "test_months": regress(np.equal.outer(test.month.values, [2, 3]), test.sales),
        "test_weekdays": regress(
            np.equal.outer(march.weekday.values, range(1, 7)), march.sales
        ),
    }


def load_cities(data_dir: str) -> pd.DataFrame:
    return table(
        data_dir,
        """SELECT * FROM {{pre_post_means}} JOIN (
               SELECT gma, avg(cost_clicks) AS cost_pre FROM {{dated_pairs}}
               WHERE obs_date < DATE '2014-03-02' GROUP BY gma
           ) USING (gma) WHERE test_rows > 0""",
    )


def spend_effect(fit) -> tuple:
    """Return the estimate, standard error and 99% confidence interval of the last coefficient."""
    estimate = fit.estimates[-1]
    std_error = fit.std_errors[-1]
    margin = t_quantile(0.99, fit.df) * std_error
    return estimate, std_error, estimate - margin, estimate + margin


def summarise_fit(fit) -> tuple:
    n = len(fit.residuals)
    n_terms = len(fit.estimates) - 1
    r2 = fit.r_squared
    f = r2 / n_terms / ((1 - r2) / fit.df)
    adj_r2 = 1 - (1 - r2) * (n - 1) / fit.df
    residual_se = np.sqrt(sum(fit.residuals**2) / fit.df)
    return (
        n,
        n_terms,
        fit.df,
        r2,
        adj_r2,
        residual_se,
        f,
        zero_tiny_p_value(f_tail(f, n_terms, fit.df)),
    )


def make_dated_pairs(spark, rows):
    """Build dated spend/sales pairs from (city, days after the cutoff, cost, sales) tuples."""
    dated_rows = [
        (city, DEFAULT_CUTOFF + timedelta(day), *amounts)
        for city, day, *amounts in rows
    ]
    spend_df = create_df(
        spark, AD_SPEND, [(city, day, 1, cost) for city, day, cost, _ in dated_rows]
    )
    sales_df = create_df(
        spark, SALES, [(city, day, sales) for city, day, _, sales in dated_rows]
    )
    return panel.dated_pairs(panel.city_days(spend_df, sales_df))


def test_monthly_trend_by_arm(spark, any_dir):
    fits = fit_seasonal_models(any_dir)
    expected = [
        (arm, term, *stats, len(fits[name].residuals))
        for arm, name in enumerate(("control_months", "test_months"))
        for term, stats in zip(("intercept", "february", "march"), t_tests(fits[name]))
    ]
    assert_rows(queries.monthly_trend_by_arm(spark, any_dir), expected)


def test_weekday_effect(spark, any_dir):
    fit = fit_seasonal_models(any_dir)["test_weekdays"]
    terms = zip(("intercept", *WEEKDAYS), t_tests(fit))
    expected = [(term, *stats, len(fit.residuals)) for term, stats in terms]
    assert_rows(queries.weekday_effect(spark, any_dir), expected)


def test_seasonality_fit_statistics(spark, any_dir):
    expected = [
        (name, *summarise_fit(fit))
        for name, fit in fit_seasonal_models(any_dir).items()
    ]
    assert_rows(queries.seasonality_fit_statistics(spark, any_dir), expected)


def test_singular_fit_error_reports_missing_month(spark, tmp_path):
    days = (date(2014, 1, 5), date(2014, 1, 6), date(2014, 3, 5))
    append_parquet_file(
        tmp_path, SALES, [(city, day, 1.0 * day.day) for city in (0, 1) for day in days]
    )
    append_parquet_file(tmp_path, ASSIGNMENT, [(0, 0), (1, 1)])
    append_parquet_file(tmp_path, AD_SPEND, [])
    with pytest.raises(SingularFitError, match="february"):
        queries.monthly_trend_by_arm(spark, str(tmp_path))


def test_roas_coefficients(spark, any_dir):
    cities = load_cities(any_dir)
    fit = regress(cities[["sales_pre", "cost_test"]], cities.sales_test)
    t_critical = t_quantile(0.99, fit.df)
    expected = [
        (
            term,
            i,
            b,
            se,
            t,
            p,
            b - t_critical * se,
            b + t_critical * se,
            p < 0.01,
            len(cities),
        )
        for i, (term, (b, se, t, p)) in enumerate(
            zip(("intercept", "sales_pre", "cost_test"), t_tests(fit))
        )
    ]
    assert_rows(queries.roas_coefficients(spark, any_dir), expected)


def test_roas_estimate_and_fit_statistics(spark, any_dir):
    cities = load_cities(any_dir)
    fit = regress(cities[["sales_pre", "cost_test"]], cities.sales_test)
    assert_rows(
        queries.roas_estimate(spark, any_dir), [(*spend_effect(fit), len(cities))]
    )
    assert_rows(queries.roas_fit_statistics(spark, any_dir), [summarise_fit(fit)])


def test_roas_corrected_counts_each_day_once(spark, any_dir):
    cities = table(
        any_dir,
        """SELECT avg(sales) FILTER (obs_date < '2014-03-02') AS early,
                  avg(sales) FILTER (obs_date >= '2014-03-02') AS late,
                  avg(cost_clicks) FILTER (obs_date >= '2014-03-02') AS cost
           FROM {{experiment_panel_corrected}} WHERE sales + cost_clicks NOT NULL GROUP BY gma""",
    ).dropna()
    fit = regress(cities[["early", "cost"]], cities.late)
    assert_rows(
        queries.roas_corrected(spark, any_dir), [(*spend_effect(fit), len(cities))]
    )


def test_roas_instrumented_matches_two_stage_least_squares(spark, any_dir):
    assignments = table(any_dir, "FROM gma_assignment WHERE gma_group IN (0, 1)")
    cities = load_cities(any_dir).merge(assignments)
    stage1 = regress(cities[["sales_pre", "gma_group"]], cities.cost_test)
    fitted_cost = cities.cost_test - stage1.residuals
    stage2 = regress(
        np.column_stack([cities.sales_pre, fitted_cost]), cities.sales_test
    )
    residuals = (
        cities.sales_test
        - add_intercept(cities[["sales_pre", "cost_test"]]) @ stage2.estimates
    )
    std_error = (
        stage2.std_errors[2]
        * np.linalg.norm(residuals)
        / np.linalg.norm(stage2.residuals)
    )
    restricted_fit = regress(cities[["sales_pre"]], cities.cost_test)
    partial_r2 = 1 - stage1.residuals.var() / restricted_fit.residuals.var()
    expected = len(cities), stage2.estimates[2], std_error, partial_r2
    assert_rows(queries.roas_instrumented(spark, any_dir), [expected])


def test_roas_robust_interval(spark, any_dir):
    cities = load_cities(any_dir)
    fit = regress(cities[["sales_pre", "cost_test"]], cities.sales_test)
    design_pinv = np.linalg.pinv(add_intercept(cities[["sales_pre", "cost_test"]]))
    hc1_cov = (
        design_pinv @ np.diag(fit.residuals**2) @ design_pinv.T * len(cities) / fit.df
    )
    estimate, *robust_stats = spend_effect(
        fit._replace(std_errors=np.sqrt(hc1_cov.diagonal()))
    )
    expected = len(cities), estimate, fit.std_errors[-1], *robust_stats
    assert_rows(queries.roas_robust_interval(spark, any_dir), [expected])


def test_roas_placebo(spark, any_dir):
    cities = table(
        any_dir,
        """SELECT avg(sales) FILTER (obs_date < '2014-01-31') AS early,
                  avg(sales) FILTER (obs_date BETWEEN '2014-01-31' AND '2014-03-01') AS late,
                  avg(cost_clicks) FILTER (obs_date > '2014-03-01') AS cost
           FROM {{dated_pairs}} GROUP BY gma""",
    ).dropna()
    result_df = queries.roas_placebo(spark, any_dir)[
        ["estimate", "std_error", "t_value", "p_value"]
    ]
    assert_rows(result_df, t_tests(regress(cities[["early", "cost"]], cities.late)))


def test_roas_by_city_size(spark, any_dir):
    cities, expected = load_cities(any_dir), []
    for quartile, rows in cities.groupby(pd.qcut(cities.sales_pre, 4, labels=False)):
        fit = regress(rows[["sales_pre", "cost_test"]], rows.sales_test)
        expected.append(
            (quartile + 1, len(rows), rows.sales_pre.mean(), *spend_effect(fit)[:2])
        )
    assert_rows(queries.roas_by_city_size(spark, any_dir), expected)


def test_roas_with_pre_spend(spark, any_dir):
    cities = load_cities(any_dir).eval("change = cost_test - cost_pre")
    fit = regress(cities[["sales_pre", "change"]], cities.sales_test)
    expected = len(cities), int((cities.cost_pre > 0).sum()), *spend_effect(fit)
    assert_rows(queries.roas_with_pre_spend(spark, any_dir), [expected])


def test_study_summary(spark, any_dir):
    merged = table(any_dir, "FROM {{experiment_panel}}")
    cities = load_cities(any_dir)
    fit = regress(cities[["sales_pre", "cost_test"]], cities.sales_test)
    days = merged.obs_date.dropna()
    stats = len(merged), int(merged.isna().values.sum()), days.min(), days.max()
    expected = (
        *stats,
        int((merged.sales < 0).sum()),
        len(cities),
        *spend_effect(fit),
        fit.r_squared,
    )
    assert_rows(roas_study_run(spark, any_dir), [expected])


def test_fixed_effects_match_dummy_variable_regression(spark, any_dir):
    pairs = table(any_dir, "FROM {{dated_pairs}}")
    dummies = pd.get_dummies(pairs[["gma", "obs_date"]].astype(str), drop_first=True)
    fit = regress(np.column_stack([dummies, pairs.cost_clicks]), pairs.sales)
    counts = len(pairs), pairs.gma.nunique(), pairs.obs_date.nunique()
    expected = *counts, fit.estimates[-1], fit.residuals @ fit.residuals
    assert_rows(queries.roas_fixed_effects(spark, any_dir), [expected])


def test_bootstrap_is_deterministic_and_close_to_reference(spark, data_dir):
    cities = load_cities(data_dir)
    design = add_intercept(cities[["sales_pre", "cost_test"]])
    label = cities.sales_test.values
    resamples = np.random.default_rng(1).integers(
        len(cities), size=(20_000, len(cities))
    )
    reference_roas = np.array(
        [np.linalg.lstsq(design[idx], label[idx])[0][2] for idx in resamples]
    )

    (result,) = queries.roas_bootstrap_interval(spark, data_dir).collect()
    assert result.cities == len(cities)
    assert result.roas == pytest.approx(np.linalg.lstsq(design, label)[0][2])
    assert result.std_error == pytest.approx(reference_roas.std(), rel=0.1)
    assert [result.ci_low, result.ci_high] == pytest.approx(
        np.quantile(reference_roas, [0.005, 0.995]), abs=0.6 * reference_roas.std()
    )
    assert queries.roas_bootstrap_interval(spark, data_dir).collect() == [result]


def test_approximate_quantiles_are_within_rank_error_bound(spark, any_dir):
    rows = table(any_dir, "FROM {{calendar_features}}").dropna()
    actual = queries.approx_sales_quantiles(spark, any_dir).collect()
    assert len(actual) == 2 * 2 * 5
    for group, phase, pct, n_rows, value in actual:
        sales = rows.sales[
            (rows.arm == ("control", "test")[group]) & (rows.phase == phase)
        ]
        target_rank = pct / 100 * len(sales)
        tolerance = 0.001 * len(sales) + 1
        assert n_rows == len(sales)
        assert (sales < value).sum() <= target_rank + tolerance
        assert (sales <= value).sum() >= target_rank - tolerance


def test_running_estimate_is_null_on_days_without_a_valid_fit(spark):
    pre_period = [(city, -1, 0.0, 10.0 * city**2) for city in range(5)]
    no_baseline = [(9, 0, 1.0, 1.0), (9, 4, 1.0, 1.0)]
    too_few_cities = [(city, 1, 0.1, 20.0 + city) for city in range(3)]
    constant_spend = [(city, 2, 0.1, 30.0 + city) for city in range(5)]
    rows = (
        pre_period + no_baseline + too_few_cities + constant_spend + [(0, 3, 6.1, 70.0)]
    )
    fit = regress(
        [[0, 2.1], [10, 0.1], [40, 0.1], [90, 0.1], [160, 0.1]],
        [40.0, 26.0, 27.0, 33.0, 34.0],
    )
    actual = sorted(
        roas.compute_running_estimate(
            make_dated_pairs(spark, rows), DEFAULT_CUTOFF
        ).collect()
    )
    assert [row.cities for row in actual] == [0, 3, 5, 5, 5]
    expected = pytest.approx((fit.estimates[2], fit.std_errors[2]))
    assert [(row.roas, row.std_error) for row in actual] == [(None, None)] * 3 + [
        expected
    ] * 2


def test_constant_axis_has_one_bin_and_null_correlation(spark):
    day = date(2014, 3, 5)
    spend_df = create_df(
        spark, AD_SPEND, [(1, day, 1, 0.1)] * 3 + [(2, day, 1, 0.1), (3, day, 1, 9.0)]
    )
    sales_df = create_df(spark, SALES, [(1, day, 10.0), (2, day, 30.0), (4, day, 99.0)])
    assert_rows(
        scatter.compute_histogram_2d(spend_df, sales_df),
        [(0, 0, 3, 0.1, 10.0), (0, 19, 1, 0.1, 30.0)],
    )
    assert_rows(
        scatter.compute_correlation(spend_df, sales_df), [(4, 0.1, 15.0, 0.0, None)]
    )

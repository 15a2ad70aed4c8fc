"""Tests for the generic model fitting routines on edge cases and ill-conditioned inputs."""

from datetime import date, timedelta
from math import log

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.errors import ConvergenceError, SingularFitError
from tallyhouse.models import distributions, selection
from tallyhouse.models.bootstrap import resample
from tallyhouse.models.cells import LocalCells, SparkCells, count_cells
from tallyhouse.models.fixed_effects import fit_two_way
from tallyhouse.models.instruments import fit_two_stage_least_squares
from tallyhouse.models.linear import fit_linear, line_fits
from tallyhouse.models.logistic import LogisticModel, fit_logit, fit_penalized
from tests.brute_force import f_tail, fit_logistic, regress, add_intercept
from tests.support import assert_rows, create_df

XY_SCHEMA = "a double, b double, y double"
PANEL_SCHEMA = "unit int, day date, weight bigint, x double, y double, x_spread double, y_spread double"


class TestDistributions:
    @settings(deadline=None)
    @given(st.floats(0.01, 40), st.integers(1, 15), st.integers(1, 500_000))
    def test_f_p_value_matches_tail_integral(self, statistic, df_model, df_residual):
        actual = distributions.f_p_value(statistic, df_model, df_residual)
        assert actual == pytest.approx(
            f_tail(statistic, df_model, df_residual), rel=1e-7
        )

    @pytest.mark.parametrize(
        "level, df, tabulated",
        [
            (0.95, 1, 12.7062047),
            (0.99, 2, 9.9248432),
            (0.99, 30, 2.7499957),
            (0.99, 10**12, 2.5758293),
        ],
    )
    def test_critical_values(self, level, df, tabulated):
        assert distributions.t_critical(level, df) == pytest.approx(tabulated)

    @pytest.mark.parametrize(
        "df, tabulated", [(1, 3.8414588), (2, 5.9914645), (15, 24.9957901)]
    )
    def test_chi_squared_five_percent_critical_values(self, df, tabulated):
        assert distributions.chi_squared_p_value(tabulated, df) == pytest.approx(0.05)

    def test_t_p_value_is_continuous_at_large_sample_threshold(self):
        below, above = (distributions.t_p_value(2.0, df) for df in (10**8 - 1, 10**8))
        assert below == pytest.approx(above, rel=1e-5)


class TestLeastSquares:
    def test_numerically_stable_with_large_means(self, spark):
        noise = np.random.default_rng(0).normal(size=(200, 3))
        rows = noise @ [[1, 0, 2], [0, 1, -3], [0, 0, 1]]
        fit = fit_linear(
            create_df(spark, XY_SCHEMA, (rows + 1e8).tolist()), "y", ["a", "b"]
        )
        expected = regress(rows[:, :2], rows[:, 2])
        assert fit.estimates[1:] == pytest.approx(expected.estimates[1:])
        assert fit.std_errors[1:] == pytest.approx(expected.std_errors[1:])

    def test_drops_rows_with_null_or_nan(self, spark):
        complete = [(0.0, 1.0, 1.0), (1.0, 0.0, 3.0), (2.0, 2.0, 2.0), (5.0, 1.0, 9.0)]
        incomplete = [(None, 1.0, 1.0), (1.0, float("nan"), 1.0), (1.0, 1.0, None)]
        fit = fit_linear(
            create_df(spark, XY_SCHEMA, complete + incomplete), "y", ["a", "b"]
        )
        expected = regress(np.array(complete)[:, :2], np.array(complete)[:, 2])
        assert (fit.n_rows, fit.estimates) == (4, pytest.approx(expected.estimates))

    @pytest.mark.parametrize("b", [lambda a: 0.1, lambda a: 0.3 * a - 7])
    def test_error_names_constant_or_collinear_term(self, spark, b):
        df = create_df(
            spark, XY_SCHEMA, [(float(a), b(a), float(a * a)) for a in range(50)]
        )
        with pytest.raises(SingularFitError, match="'b'"):
            fit_linear(df, "y", ["a", "b"])

    def test_exact_fit_has_estimates_but_no_significance_tests(self, spark):
        df = create_df(
            spark, XY_SCHEMA, [(0.0, 0.0, 1.0), (1.0, 0.0, 3.0), (0.0, 1.0, 4.0)]
        )
        fit = fit_linear(df, "y", ["a", "b"])
        assert fit.estimates == pytest.approx([1, 2, 3])
        assert {term["p_value"] for term in fit.coefficients()} == {None}
        assert fit.statistics()["f_statistic"] is None

    def test_degenerate_groups_remain_in_output(self, spark):
        rows = [("two rows", x, x) for x in (1.0, 2.0)]
        rows += [("one x", 0.1, y) for y in (1.0, 2.0, 3.0)]
        rows += [("one y", x, 0.1) for x in (1.0, 2.0, 4.0)]
        assert_rows(
            line_fits(
                create_df(spark, "kind string, x double, y double", rows),
                "x",
                "y",
                ["kind"],
            ),
            [
                ("two rows", 2, None, None, None, None),
                ("one x", 3, None, None, None, None),
                ("one y", 3, 0.1, 0.0, 0.0, None),
            ],
        )


@pytest.mark.parametrize("instrument", ["1", "0.3 * id + 0.1"])
def test_constant_or_collinear_instrument_returns_null_slope(spark, instrument):
    df = spark.range(20).selectExpr(
        "id", "id % 3 AS x", "id % 7 AS y", f"{instrument} AS z"
    )
    assert_rows(
        fit_two_stage_least_squares(df, "y", "x", "z", control="id"),
        [(20, None, None, None)],
    )


class TestFixedEffects:
    @staticmethod
    def staircase(x_fn) -> list[tuple]:
        """Build a slow-converging panel: two chains of units where only adjacent units overlap."""
        rng = np.random.default_rng(3)
        return [
            (
                unit,
                date(2014, 1, 1) + timedelta(day),
                1,
                x_fn(unit, day),
                rng.normal(),
                0.0,
                0.0,
            )
            for unit in (*range(5), *range(20, 23))
            for day in range(unit, unit + 3)
        ]

    def test_sparsely_connected_panel_matches_dummy_variable_regression(self, spark):
        rows = self.staircase(lambda unit, day: float(unit * day % 7))
        units, days, _, x, y, *_ = map(np.array, zip(*rows))
        dummies = (
            np.equal.outer(labels, np.unique(labels)) for labels in (units, days)
        )
        expected = regress(np.column_stack([*dummies, x]), y)
        fit = fit_two_way(create_df(spark, PANEL_SCHEMA, rows))
        assert fit.slope == pytest.approx(expected.estimates[-1])
        assert fit.residual_ss == pytest.approx(sum(expected.residuals**2))

    @pytest.mark.parametrize(
        "x_of", [lambda unit, day: unit / 3 + day**2 / 7, lambda unit, _: unit / 10]
    )
    def test_slope_is_none_when_fixed_effects_absorb_x(self, spark, x_of):
        assert (
            fit_two_way(create_df(spark, PANEL_SCHEMA, self.staircase(x_of))).slope
            is None
        )

    def test_raises_when_not_converged(self, spark):
        rows = self.staircase(lambda unit, day: float(unit * day % 7))
        with pytest.raises(ConvergenceError):
            fit_two_way(create_df(spark, PANEL_SCHEMA, rows), max_iterations=1)

    def test_empty_input(self, spark):
        assert fit_two_way(create_df(spark, PANEL_SCHEMA, [])).n_rows == 0


class TestLogistic:
    @staticmethod
    def cells(spark, rows):
        return count_cells(
            create_df(spark, "a int, b int, y int", rows), "y", ["a", "b"]
        )

    def test_cells_above_local_limit_stay_distributed_and_match_local_fit(
        self, spark, monkeypatch
    ):
        rng = np.random.default_rng(5)
        features = rng.normal(size=(60, 2))
        label = (rng.random(60) < 1 / (1 + np.exp(-features @ [1, -2]))).astype(float)
        df = create_df(spark, XY_SCHEMA, np.column_stack([features, label]).tolist())
        df = df.withColumn("fold", (col("a") > 0).cast("int"))
        local = count_cells(df, "y", ["a", "b", "fold"])
        monkeypatch.setattr("tallyhouse.models.cells.MAX_LOCAL_CELLS", 10)
        distributed = count_cells(df, "y", ["a", "b", "fold"])
        assert (type(local), type(distributed)) == (LocalCells, SparkCells)

        model = fit_penalized(distributed, ["a", "b"])
        logit = fit_logit(distributed, ["a", "b"])
        assert model.estimates == pytest.approx(
            fit_logistic(add_intercept(features), label, 1).estimates
        )
        assert logit.std_errors == pytest.approx(
            fit_logistic(features, label).std_errors
        )
        for spark_split, local_split in zip(
            distributed.split("fold", 1), local.split("fold", 1)
        ):
            assert model.measure(spark_split) == pytest.approx(
                model.measure(local_split)
            )

        fold_cells = distributed.for_terms(["fold"])
        assert type(fold_cells) is LocalCells
        assert fit_logit(fold_cells, ["fold"]).estimates == pytest.approx(
            fit_logit(local, ["fold"]).estimates
        )

    def test_mutually_exclusive_terms_estimate_group_log_odds(self, spark):
        rows = [(1, 0, 1)] * 5_000 + [(1, 0, 0), (0, 1, 1), (0, 1, 0), (0, 0, 1)]
        fit = fit_logit(self.cells(spark, rows), ["a", "b"])
        assert fit.estimates == (pytest.approx(log(5_000)), 0)

    @pytest.mark.parametrize("outcome", [0, 1])
    def test_error_names_term_causing_separation(self, spark, outcome):
        cells = self.cells(spark, [(1, 0, 1), (1, 0, 0), (1, 0, 0), (0, 1, outcome)])
        with pytest.raises(ConvergenceError, match="'b'"):
            fit_logit(cells, ["a", "b"])
        assert np.isfinite(fit_penalized(cells, ["a", "b"]).estimates).all()

    def test_separation_by_combination_of_terms_raises(self, spark):
        cells = self.cells(spark, [(1, 1, 1), (1, 1, 0)] * 500 + [(1, 0, 1)])
        with pytest.raises(ConvergenceError):
            fit_logit(cells, ["a", "b"])

    def test_all_zero_term_is_singular_unless_penalized(self, spark):
        cells = self.cells(spark, [(1, 0, 1), (1, 0, 0), (0, 0, 1)])
        with pytest.raises(SingularFitError, match="'b'"):
            fit_logit(cells, ["a", "b"])
        assert fit_penalized(cells, ["a", "b"]).estimates[2] == 0

    def test_numerically_stable_with_large_feature_scale(self, spark):
        rows = [
            (a, b, y)
            for a in (1, 2, 3)
            for b in (0, 1)
            for y in [0] * a + [1] * (b + 1)
        ]
        unscaled = fit_logit(self.cells(spark, rows), ["a", "b"])
        scaled = fit_logit(
            self.cells(spark, [(a * 10**8, b, y) for a, b, y in rows]), ["a", "b"]
        )
        assert np.multiply(scaled.estimates, [10**8, 1]) == pytest.approx(
            unscaled.estimates
        )

    def test_backward_elimination_can_drop_every_term(self, spark):
        cells = self.cells(spark, [(1, 0, 1), (1, 0, 0), (0, 1, 1), (0, 1, 0)])
        dropped, fit = selection.eliminate_backward(cells, ["a", "b"], alpha=0.05)
        assert (dropped, fit.coefficients()) == (["a", "b"], [])

    def test_model_save_load_round_trip(self, spark, tmp_path):
        model = LogisticModel(
            ("intercept", "b", "a"), (0.1, -1 / 3, 2e-17), train_rows=9
        )
        model.save(spark, str(tmp_path / "model"))
        assert LogisticModel.load(spark, str(tmp_path / "model")) == model


def test_bootstrap_weights_have_unit_mean_and_are_independent_of_partitioning(spark):
    single_df, multi_df = (
        resample(spark.range(0, 200, 1, n), "id", 100, seed=1) for n in (1, 7)
    )
    draws = np.array([row.draws for row in single_df.collect()])
    assert draws.sum() / 20_000 == pytest.approx(1, abs=0.03)
    assert (draws**2).sum() / 20_000 == pytest.approx(2, abs=0.1)
    assert_rows(multi_df, single_df.collect())

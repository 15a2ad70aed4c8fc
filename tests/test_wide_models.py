"""Test models with hundreds or thousands of terms against reference fits on the dense matrix."""

import pickle
from datetime import date
from math import e, nan

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.errors import FitError, SingularFitError
from tallyhouse.marketplace.queries import bid_price_index
from tallyhouse.models import factors, vector_sums
from tallyhouse.models.gram import Gram
from tallyhouse.models.linear import fit_linear, least_squares
from tallyhouse.sources.tables import BIDS, JOBS
from tests.brute_force import dense_least_squares
from tests.support import assert_rows, connect_duckdb, append_parquet_file, create_df


class TestManyNumbers:
    NAMES = [f"x{n}" for n in range(200)]

    @pytest.fixture(scope="class")
    @classmethod
    def values(cls) -> np.ndarray:
        rng = np.random.default_rng(0)
        features = rng.normal(size=(1_500, 200)) + rng.normal(size=(1_500, 1)) + 100
        label = features @ rng.normal(size=200) + rng.normal(size=1_500)
        features[::100, 7] = nan
        return np.column_stack([features, label])

    def table(self, spark, values: np.ndarray, **extra_columns):
        columns = dict(zip([*self.NAMES, "y"], values.T.copy()))
        return spark.createDataFrame(pa.table(columns | extra_columns))

    @staticmethod
    def assert_fits(fit, values: np.ndarray) -> None:
        valid = values[~np.isnan(values).any(axis=1)]
        expected = dense_least_squares(
            np.insert(valid[:, :-1], 0, 1, axis=1), valid[:, -1]
        )
        assert fit.n_rows == len(valid)
        np.testing.assert_allclose(
            [fit.estimates, fit.std_errors], np.transpose(expected), 1e-6
        )

    def test_single_model_matches_dense_fit(self, spark, values):
        df = self.table(spark, values)
        fit = fit_linear(df, "y", self.NAMES)
        self.assert_fits(fit, values)
        residuals = np.array(df.select(df.y - fit.prediction()).collect())
        assert np.nansum(residuals**2) == pytest.approx(fit.residual_ss)

    @pytest.mark.usefixtures("as_if_large")
    def test_fits_one_model_per_group(self, spark, values):
        groups = ["hot"] * 1_000 + [None] * 400 + ["incomplete"] + ["small"] * 99
        df = self.table(spark, values, group=groups)
        fits = {
            fit.group: fit
            for fit in least_squares(df, "y", self.NAMES, ["group"]).collect()
        }
        self.assert_fits(fits.pop("hot"), values[:1_000])
        self.assert_fits(fits.pop(None), values[1_000:1_400])
        assert [fit[:4] for fit in fits.values()] == [("small", 99, "x98", None)]

    def test_empty_input_raises_singular_fit_error(self, spark, values):
        with pytest.raises(SingularFitError, match="intercept"):
            fit_linear(self.table(spark, values[:0]), "y", self.NAMES)

    def test_merges_gram_blocks_with_different_means(self):
        rows = np.random.default_rng(1).normal(size=(90, 3)).cumsum(axis=0)
        first, empty, rest = map(Gram.of_rows, np.split(rows + 1e9, [20, 20]))
        total = empty + first + empty + rest
        np.testing.assert_allclose(total.products, 89 * np.cov(rows.T), 1e-5)


class TestPriceIndex:
    def test_all_terms_match_dense_fit(self, spark, any_dir):
        with connect_duckdb(any_dir) as connection:
            bids = connection.sql(
                """SELECT ln(rev_cents) AS y, ln(time_hours) AS log_hours, bid_type, area,
                          posted_date::VARCHAR AS posted_date
                   FROM bids JOIN jobs USING (job_id)
                   WHERE rev_cents > 0 AND time_hours > 0 AND NOT isnan(time_hours)"""
            ).df()
        bids = bids.dropna()
        columns = {
            ("intercept", None): np.ones(len(bids)),
            ("log_hours", None): bids.log_hours,
        }
        for factor in ("bid_type", "area", "posted_date"):
            levels, counts = sorted(set(bids[factor])), bids[factor].value_counts()
            levels.remove(max(levels, key=counts.get))
            columns |= {(factor, level): bids[factor] == level for level in levels}
        sizes = [
            len(bids) if term[1] is None else int(col.sum())
            for term, col in columns.items()
        ]
        fits = dense_least_squares(
            np.column_stack(list(columns.values())), bids.y.to_numpy()
        )
        expected = [
            (*term, size, *fit) for term, size, fit in zip(columns, sizes, fits)
        ]
        assert_rows(bid_price_index(spark, any_dir), expected)

    def test_writes_daily_index_and_leaves_collinear_terms_null(self, spark, tmp_path):
        days = [date(2015, 1, day) for day in (1, 2, 3)]
        append_parquet_file(
            tmp_path, JOBS, [("u", str(n), days[n], None, "aab"[n]) for n in range(3)]
        )
        prices = {"0": (50, 200), "1": (100, 400), "2": (900,)}
        bids = [
            (job_id, "p", cents, e, "fixed")
            for job_id in prices
            for cents in prices[job_id]
        ]
        append_parquet_file(tmp_path, BIDS, bids)
        terms_df = bid_price_index(spark, str(tmp_path), str(tmp_path / "out"))
        collinear_df = terms_df.where("estimate IS NULL")["factor", "level"]
        assert_rows(collinear_df, [("log_hours", None), ("posted_date", "2015-01-03")])
        assert_rows(
            spark.read.parquet(str(tmp_path / "out" / "daily_price_index")),
            [
                (days[0], 2, 100.0, True),
                (days[1], 2, 200.0, False),
                (days[2], 1, None, False),
            ],
        )

    def test_empty_bids_return_no_terms(self, spark, empty_dir):
        assert bid_price_index(spark, empty_dir).isEmpty()

    def test_exact_fit_has_null_std_errors_and_too_many_levels_raises(
        self, spark, monkeypatch
    ):
        df = create_df(
            spark,
            "y double, f string",
            [(1.0, "a"), (3.0, "b"), (4.0, "c"), (9.0, None)],
        )
        fit = factors.fit_with_factors(df, "y", [], ["f"])
        assert fit.model.estimates == pytest.approx([1, 2, 3])
        assert {term.std_error for term in fit.terms} == {None}
        monkeypatch.setattr(factors, "MAX_LEVELS", 2)
        with pytest.raises(FitError, match="more than 2 levels"):
            factors.fit_with_factors(df, "y", [], ["f"])


class TestSparseLogistic:

    def test_sums_large_vectors_with_tree_aggregation(self, spark, monkeypatch):
        monkeypatch.setattr(vector_sums, "MAX_COLLECTED_BYTES", 8)
        monkeypatch.setattr(vector_sums, "_FAN_IN", 3)
        aggregator = vector_sums.VectorAggregator(
            spark.range(0, 100, 1, 7).selectExpr("id % 3 AS cell")
        )
        counts = aggregator.add_up(
            lambda batch, acc: np.add.at(acc, batch["cell"].to_numpy(), 1), 3
        )
        assert counts.tolist() == [34, 33, 33]


class TestWhatAFitCollects:
    @pytest.fixture
    def collected(self, spark, monkeypatch) -> list[int]:
        """Record the pickled size in bytes of each result collected to the driver."""
        sizes, df_class = [], type(spark.range(0))

        def track_result_size(action):
            def wrapper(df):
                result = action(df)
                sizes.append(len(pickle.dumps(result)))
                return result

            return wrapper

        for name in ("collect", "toArrow"):
            monkeypatch.setattr(
                df_class, name, track_result_size(getattr(df_class, name))
            )
        return sizes

    def test_collected_bytes_stay_within_limit_with_many_partitions(
        self, spark, collected
    ):
        aggregator = vector_sums.VectorAggregator(
            spark.range(0, 6, 1, 6), max_bytes=100_000
        )
        counts = aggregator.add_up(
            lambda batch, acc: np.add.at(acc, batch["id"], 1), 10_000
        )
        assert counts.sum() == 6 and sum(collected) <= 100_000

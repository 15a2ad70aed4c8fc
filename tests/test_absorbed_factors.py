"""Test regression with an absorbed fixed effect against dense OLS with dummy variables."""

from math import exp

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyhouse.errors import FitError
from tallyhouse.marketplace.queries import provider_price_index
from tallyhouse.models import factors
from tallyhouse.models.absorbed import factor_terms
from tests.brute_force import dense_least_squares
from tests.support import assert_rows, connect_duckdb, create_df, with_settings


def fit_dense_reference(
    pdf: pd.DataFrame, numeric_cols: list[str], factor_cols: list[str]
) -> list[tuple]:
    columns = {("intercept", None): np.ones(len(pdf))} | {
        (c, None): pdf[c] for c in numeric_cols
    }
    baselines = []
    for name in factor_cols:
        levels, counts = sorted(set(pdf[name])), pdf[name].value_counts()
        baseline = max(levels, key=counts.get)
        baselines.append((name, baseline, int(counts[baseline]), None, None, True))
        columns |= {
            (name, level): pdf[name] == level for level in levels if level != baseline
        }
    row_counts = [
        len(pdf) if term[1] is None else int(col.sum()) for term, col in columns.items()
    ]
    fits = dense_least_squares(
        np.column_stack(list(columns.values())), pdf.y.to_numpy()
    )
    return baselines + [
        (*term, n, *fit, False) for term, n, fit in zip(columns, row_counts, fits)
    ]


def make_shop_sales(n_rows: int, shops: int) -> pd.DataFrame:
    """Generate skewed sales data in which one shop has about a third of the rows.

    `region` and `floor_area` are constant within each shop.
    """
    rng = np.random.default_rng(shops)
    shop = np.where(rng.random(n_rows) < 1 / 3, 7, rng.integers(shops, size=n_rows))
    x = rng.normal(size=n_rows) + shop % 3 + 1e3
    weekday = rng.integers(7, size=n_rows)
    covariates = {"x": x, "twice_x": 2 * x, "floor_area": np.sqrt(shop % 11)}
    levels = {"shop": shop, "region": shop % 4, "weekday": weekday}
    y = 2 * x + weekday / 4 + np.sin(shop) + rng.normal(size=n_rows)
    return pd.DataFrame(
        {"y": y} | covariates | {name: col.astype(str) for name, col in levels.items()}
    )


@pytest.mark.parametrize(
    "numbers, names",
    [
        ([], ["shop"]),
        (["x", "twice_x", "floor_area"], ["weekday", "region", "shop"]),
        (["x"], ["weekday", "shop", "region"]),
    ],
)
def test_all_terms_match_dense_fit(spark, monkeypatch, numbers, names):
    monkeypatch.setattr(factors, "MAX_LEVELS", 11)
    sales = make_shop_sales(600, shops=90)
    small_batch_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    with with_settings(spark, small_batch_settings):
        actual = factor_terms(
            spark.createDataFrame(pa.table(sales)), "y", numbers, names
        )
        assert_rows(actual, fit_dense_reference(sales, numbers, names))


def test_high_cardinality_fit_satisfies_normal_equations(spark):
    sales = make_shop_sales(150_000, shops=30_000)
    df = spark.createDataFrame(pa.table(sales))
    terms = factor_terms(df, "y", ["x"], ["weekday", "shop"]).toArrow().to_pandas()
    coefs = {
        name: group.set_index("level").estimate.fillna(0)
        for name, group in terms.groupby("factor")
    }
    residuals = sales.y - coefs["intercept"].item() - coefs["x"].item() * sales.x
    residuals -= sales.weekday.map(coefs["weekday"]) + sales.shop.map(coefs["shop"])
    assert len(coefs["shop"]) == sales.shop.nunique() > 5 * factors.MAX_LEVELS
    assert (residuals * (sales.x - sales.x.mean())).mean() == pytest.approx(0, abs=1e-8)
    for name in ("weekday", "shop"):
        np.testing.assert_allclose(residuals.groupby(sales[name]).mean(), 0, atol=1e-8)


def test_saturated_fit_has_null_std_errors_and_only_one_factor_can_be_absorbed(
    spark, monkeypatch
):
    monkeypatch.setattr(factors, "MAX_LEVELS", 2)
    df = create_df(
        spark, "y double, f string", [(1.0, ""), (3.0, "b"), (4.0, "é"), (9.0, None)]
    )
    actual = factor_terms(df, "y", [], ["f"])["level", "estimate", "std_error"]
    assert_rows(
        actual,
        [(None, 1.0, None), ("", None, None), ("b", 2.0, None), ("é", 3.0, None)],
    )
    with pytest.raises(FitError, match="g have more than 2 levels"):
        factor_terms(df.withColumn("g", df.f), "y", [], ["f", "g"])


def test_provider_price_index_matches_dense_fit(spark, any_dir, monkeypatch):
    with connect_duckdb(any_dir) as connection:
        bids = connection.sql(
            """SELECT ln(rev_cents) AS y, ln(time_hours) AS log_hours, bid_type, area, provider_id
               FROM bids JOIN jobs USING (job_id)
               WHERE rev_cents > 0 AND time_hours > 0 AND NOT isnan(time_hours)"""
        ).df()
    bids = bids.dropna()
    monkeypatch.setattr(
        factors, "MAX_LEVELS", bids.bid_type.nunique() + bids.area.nunique()
    )
    terms = fit_dense_reference(
        bids, ["log_hours"], ["bid_type", "area", "provider_id"]
    )
    expected = [
        (
            level,
            n,
            100.0 if is_baseline else estimate and 100 * exp(estimate),
            std_error,
            is_baseline,
        )
        for factor, level, n, estimate, std_error, is_baseline in terms
        if factor == "provider_id"
    ]
    assert_rows(provider_price_index(spark, any_dir), expected)


def test_provider_price_index_is_empty_without_bids(spark, empty_dir):
    assert provider_price_index(spark, empty_dir).isEmpty()

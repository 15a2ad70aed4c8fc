"""Test jobs on small datasets with nulls and ties against results computed by hand, not in SQL."""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from math import erf, nan, sqrt

import pytest

from tallyhouse import catalog
from tallyhouse.sources import tables
from tests.support import assert_rows, append_parquet_file


def jan(day: int) -> date:
    return date(2015, 1, day)


def july(day: int) -> datetime:
    return datetime(2015, 7, day)


DEC_1, DEC_30, DEC_31 = (date(2014, 12, day) for day in (1, 30, 31))
EVE, START = date(2014, 3, 1), date(2014, 3, 2)

JOBS = [
    ("ann", "j1", DEC_30, DEC_31, "Moving"),
    ("ann", "j2", DEC_31, jan(5), "Moving"),
    ("ann", "j3", DEC_30, jan(5), "moving "),
    ("bo", "j4", jan(3), jan(2), None),
    ("bo", "j5", None, jan(2), None),
    ("cy", "j6", jan(3), None, "Signs"),
    ("dee", "j7", jan(3), jan(3), "SIGNS"),
]
# Updates 2 and 3 share an event time, 3 is delivered twice, and the oldest change arrives last.
UPDATES = [
    (1, "eve", "j8", jan(9), None, None, july(1), july(1)),
    (2, "cy", "j6", jan(3), jan(4), "Signs", july(2), july(2)),
    (3, "cy", "j6", DEC_30, None, None, july(2), july(3)),
    (3, "cy", "j6", DEC_30, None, None, july(2), july(3)),
    (4, "cy", "j6", jan(3), jan(20), "Signs", july(1), july(5)),
]
BIDS = [
    *(
        (job, "p1", 100, None, bid_type)
        for job, bid_type in [("j1", None), ("j4", "fixed")] * 4
    ),
    ("j1", "p2", 101, None, None),
    ("j5", None, 7, None, "fixed"),
    ("j5", "p2", None, None, "fixed"),
    ("j2", "p2", 9_000, None, "fixed"),
    ("unknown", "p3", 1, None, None),
]
TABLES = {
    tables.JOBS: JOBS,
    tables.JOB_UPDATES: UPDATES,
    tables.BIDS: BIDS,
    tables.CATEGORIES: [
        ("ann", "search"),
        ("bo", None),
        ("cy", "radio"),
        ("zed", "print"),
    ],
    tables.ASSIGNMENT: [(1, 0), (2, 1), (3, 1), (4, None)],
    tables.SALES: [
        *(
            (1, day, sales)
            for day, sales in [(EVE, 10.0), (EVE, 10.0), (START, 12.0), (None, 5.0)]
        ),
        *(
            (2, day, sales)
            for day, sales in [(EVE, 20.0), (START, 28.0), (START, 32.0)]
        ),
        (3, EVE, nan),
    ],
    tables.AD_SPEND: [
        (1, EVE, 0, 0.0),
        (2, EVE, 1, 0.5),
        (2, START, 4, 2.0),
        (2, START, 4, 2.0),
        (5, START, None, 1.0),
        (5, None, 1, 9.0),
    ],
    tables.TRAINING: [
        {"pclass": 1, "sex": "male", "age": 14.9, "cabin": "A1", "embarked": "C"},
        {"pclass": 3, "sex": "female", "age": 15.0, "cabin": "A3 B2", "embarked": "S"},
        {"cabin": "T"},
    ],
    tables.HOLDOUT: [
        {"pclass": 3, "sex": "male", "age": 60.0, "cabin": "A2"},
        {"pclass": 3, "sex": "female", "age": nan, "sibsp": 0, "parch": 0},
    ],
}

# At this confidence level z = 1, so the Wilson interval for n of n successes is [n / (n + 1), 1].
OPTIONS = {"channel_rate_intervals": {"level": erf(1 / sqrt(2))}}

EXPECTED = {
    "booking_rate_by_area_corrected": [
        (False, "SIGNS", 1, 1, 100.0, 1),
        (False, "moving ", 1, 1, 100.0, 2),
        (False, "Moving", 2, 2, 100.0, 3),
        (False, None, 2, 2, 100.0, 4),
        (False, "Signs", 1, 0, 0.0, 5),
        (True, None, 7, 6, 85.71, 6),
    ],
    "booking_rate_by_channel_corrected": [
        (False, None, 2, 2, 100.0, 1),
        (False, "search", 3, 3, 100.0, 2),
        (False, "radio", 1, 0, 0.0, 3),
        (True, None, 6, 5, 83.33, 4),
    ],
    "channel_rate_intervals": [
        (None, 2, 2, 1.0, 2 / 3, 1.0),
        ("search", 3, 3, 1.0, 0.75, 1.0),
        ("radio", 1, 0, 0.0, 0.0, 0.5),
    ],
    "single_booking_users_corrected": [(1,)],
    "fast_bookings": [
        ("j1", "ann", DEC_30, DEC_31, 1),
        ("j2", "ann", DEC_31, jan(5), 5),
        ("j4", "bo", jan(3), jan(2), -1),
        ("j7", "dee", jan(3), jan(3), 0),
    ],
    "first_month_bookings": [
        ("j1", "ann", DEC_31),
        ("j4", "bo", jan(2)),
        ("j5", "bo", jan(2)),
        ("j7", "dee", jan(3)),
    ],
    "repeat_bookings": [("j2", "ann", jan(5)), ("j3", "ann", jan(5))],
    "single_day_bookings": [
        ("j4", "bo", jan(2)),
        ("j5", "bo", jan(2)),
        ("j7", "dee", jan(3)),
    ],
    "monthly_active_customers": [(DEC_1, 3, 1, 1), (jan(1), 3, 3, 2)],
    "rebooking_gaps": [(5, 1, 100.0)],
    "open_jobs_by_day": [
        (DEC_30, 2, 0, 2),
        (DEC_31, 1, 1, 2),
        (jan(3), 3, 2, 3),
        (jan(5), 0, 2, 1),
    ],
    "label_variants": [("area", "moving ", 1, "Moving"), ("area", "Signs", 1, "SIGNS")],
    "bid_outliers": [
        ("j1", "p2", "Moving", None, 101, 100.0, 100.0),
        ("j5", None, None, "fixed", 7, 100.0, 100.0),
    ],
    "provider_concentration": [
        ("Moving", 2, 6, 4 / 6, 20 / 36),
        (None, 2, 5, 0.8, 17 / 25),
    ],
    "job_history": [
        *(
            (job, None, user, *rest, None, None)
            for user, job, *rest in JOBS
            if job != "j6"
        ),
        ("j6", None, "cy", jan(3), None, "Signs", None, july(1)),
        ("j6", 4, "cy", jan(3), jan(20), "Signs", july(1), july(2)),
        ("j6", 2, "cy", jan(3), jan(4), "Signs", july(2), july(2)),
        ("j6", 3, "cy", DEC_30, None, None, july(2), None),
        ("j8", 1, "eve", jan(9), None, None, july(1), None),
    ],
    "job_change_kinds": [
        (july(1).date(), 2, 1, 1, 0, 0, 0),
        (july(2).date(), 2, 0, 0, 1, 1, 2),
    ],
    "booking_report_backfill": [
        (july(1).date(), DEC_1, 3, 3, 2),
        (july(1).date(), jan(1), 4, 2, 2),
        (july(2).date(), DEC_1, 3, 3, 2),
        (july(2).date(), jan(1), 4, 3, 3),
        (july(3).date(), DEC_1, 4, 3, 2),
        (july(3).date(), jan(1), 3, 2, 2),
        (july(5).date(), DEC_1, 4, 3, 2),
        (july(5).date(), jan(1), 3, 2, 2),
    ],
    "experiment_panel_corrected": [
        (1, EVE, 0, 0.0, 10.0, False),
        (1, START, 0, None, 12.0, False),
        (2, EVE, 1, 0.5, 20.0, False),
        (2, START, 1, 2.0, 30.0, True),
        (5, START, None, 1.0, None, False),
    ],
    "daily_lift": [(EVE, 1.0, 1.0, 0.0), (START, 1.2, 1.5, 0.25)],
    "spend_compliance": [
        (0, 1, 0, 0, 0.0, 0.0),
        (1, 2, 1, 1, 0.5, 4.0),
        (None, 2, 0, 1, 0.0, 1.0),
    ],
    "holdout_drift": [
        ("pclass", 2, 0, 0, 0.5),
        ("sex", 2, 0, 0, 0.0),
        ("alone", 2, 1, 1, 0.5),
        ("age_band", 3, 1, 1, 1.0),
        ("deck", 2, 0, 0, 1 / 3),
        ("embarked", 2, 0, 0, None),
    ],
    "known_cabin_value_counts": [
        ("deck", "A", 2, 1),
        ("age_years", "14", 1, 1),
        ("age_years", "15", 1, 1),
        ("age_band", "Child", 1, 1),
        ("age_band", "Twenties", 1, 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, Future]:
    input_dir = tmp_path_factory.mktemp("by_hand")
    for table, rows in TABLES.items():
        append_parquet_file(input_dir, table, rows)

    def run_job(name: str) -> list:
        return catalog.jobs()[name](
            spark, str(input_dir), **OPTIONS.get(name, {})
        ).collect()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(results, name):
    assert_rows(results[name].result(), EXPECTED[name])

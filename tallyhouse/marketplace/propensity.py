"""Booking propensity model that trains on historical jobs and scores recent ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, least, lit, xxhash64

from tallyhouse.functions.flags import flag
from tallyhouse.marketplace.bids import with_bid_count
from tallyhouse.marketplace.facts import with_channel
from tallyhouse.models.cells import count_cells
from tallyhouse.models.logistic import fit_penalized
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.missing import drop_missing
from tallyhouse.sources.workspace import materialize

SCORING_START = date(2015, 5, 1)

_TERMS = ("has_bids", "bid_level", "area_lift", "channel_lift")

# Pseudo-count for target encoding. Shrinks rare levels toward the overall booking rate.
_SMOOTHING_JOBS = 30
_MIN_PROBABILITY = 1e-6


def booking_propensity(
    jobs: DataFrame,
    bids: DataFrame,
    categories: DataFrame,
    scoring_start: date = SCORING_START,
) -> DataFrame:
    """Predict the booking `probability` of each job posted on or after `scoring_start`.

    A logistic regression is trained on the earlier jobs. Area and channel are free text, so each
    is target-encoded as its level's lift in booking rate. Unseen levels get zero lift.
    """
    dated_jobs = with_channel(drop_missing(jobs, "posted_date"), categories)
    num_bids = col("num_bids")
    features = materialize(
        with_bid_count(dated_jobs, bids).select(
            "job_id",
            "num_bids",
            flag(isnotnull("booked_date")).alias("booked"),
            (col("posted_date") >= scoring_start).alias("is_recent"),
            flag(num_bids > 0).alias("has_bids"),
            # Saturate the bid count so that a job with millions of bids cannot dominate the fit.
            (num_bids / (num_bids + 3)).alias("bid_level"),
            # Hashes are compact, non-null join keys, so missing values form their own level.
            xxhash64("area").alias("area"),
            xxhash64("channel").alias("channel"),
        )
    )
    training_set = features.where("NOT is_recent")
    counts = materialize(
        training_set.groupBy("area", "channel").agg(
            count("*").alias("jobs"), F.sum("booked").alias("bookings")
        )
    )
    (base_rate,) = counts.agg(F.sum("bookings") / F.sum("jobs")).first()
    for factor in ("area", "channel"):
        lift = (F.sum("bookings") - F.sum("jobs") * base_rate) / (
            F.sum("jobs") + _SMOOTHING_JOBS
        )
        lift_by_level = counts.groupBy(factor).agg(lift.alias(f"{factor}_lift"))
        features = join_lookup(features, lift_by_level, [factor]).fillna(
            0.0, f"{factor}_lift"
        )

    model = fit_penalized(
        count_cells(features.where("NOT is_recent"), "booked", _TERMS), _TERMS
    )
    lower_clipped = greatest(model.probability(), lit(_MIN_PROBABILITY))
    probability = least(lower_clipped, lit(1 - _MIN_PROBABILITY)).alias("probability")
    return features.where("is_recent").select(
        "job_id", "num_bids", "booked", probability
    )

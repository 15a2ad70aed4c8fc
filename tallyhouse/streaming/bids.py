"""Streaming ingestion and aggregation of bids."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from tallyhouse.deliveries import records
from tallyhouse.marketplace.bids import avg_payment, price_totals
from tallyhouse.operators.missing import drop_missing
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.totals import sums
from tallyhouse.sources.tables import BIDS, CSV_LINES
from tallyhouse.sources.workspace import cached, output_folder
from tallyhouse.streaming.runner import run
from tallyhouse.streaming.stores import LiveTables


def stream_bid_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append valid bids to a typed table, quarantine invalid ones, and count both per file."""
    live_tables = LiveTables(spark, output_folder(spark, output_dir))
    ingested = live_tables.ingested_bids()
    quarantine = live_tables.bid_quarantine()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_df = batch_df.where(records.is_ok())
            ingested.write(valid_df.select("file_name", *BIDS.columns), batch_id)
            quarantine.write(records.get_quarantined_records(batch_df), batch_id)

    parsed = records.parse_records(CSV_LINES.stream(spark, data_dir), BIDS)
    run(
        parsed.writeStream.foreachBatch(append_batch),
        live_tables.state("bid_ingest"),
        every,
    )
    written = ingested.read().unionByName(quarantine.read(), allowMissingColumns=True)
    return written.groupBy("file_name").agg(
        count_if(isnull("reason")).alias("good_rows"),
        count("reason").alias("bad_rows"),
        F.sum("rev_cents").alias("total_cents"),
    )


def stream_bid_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the bid count and mean price per job as bids arrive."""
    live_tables = LiveTables(spark, output_folder(spark, output_dir))
    stats_table = live_tables.bid_stats()
    writer = (
        drop_missing(BIDS.stream(spark, data_dir), "job_id")
        .groupBy("job_id")
        .agg(*price_totals())
        .select("job_id", "num_bids", "priced_bids", avg_payment())
        .writeStream.outputMode("update")
    )
    run(writer.foreachBatch(stats_table.upsert), live_tables.state("bid_stats"), every)
    return stats_table.read()


def stream_top_bids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each job's highest price and the providers tied at it, dropping those outbid.

    The number of ties is unbounded, so they are stored as table rows, not a list in stream state.
    """
    live_tables = LiveTables(spark, output_folder(spark, output_dir))
    top_bids_table = live_tables.top_bids()
    offers = drop_missing(
        BIDS.stream(spark, data_dir), "job_id", "rev_cents"
    ).selectExpr("job_id", "provider_id", "rev_cents AS max_cents", "1L AS top_bids")
    merge_batch = partial(top_bids_table.merge, combine=_aggregate_top_bids)
    run(
        offers.writeStream.foreachBatch(merge_batch),
        live_tables.state("top_bids"),
        every,
    )
    return top_bids_table.read()


def _aggregate_top_bids(offers: DataFrame) -> DataFrame:
    highest_bids = top_per_group(offers, ["job_id"], "max_cents")
    return highest_bids.groupBy("job_id", "provider_id", "max_cents").agg(
        *sums("top_bids")
    )

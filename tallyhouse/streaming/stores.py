"""Output table definitions shared by the streaming jobs and their downstream readers."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyhouse.deliveries.records import QUARANTINE_SCHEMA
from tallyhouse.sources.tables import BIDS
from tallyhouse.sources.versioned import BatchFolders, KeyedTable, VersionedReport


@dataclass(frozen=True)
class LiveTables:
    """Result tables under an output directory. Each can be read while its stream is running."""

    spark: SparkSession
    output_dir: str

    def state(self, job_name: str) -> str:
        """Return the directory for a job's internal state, such as its checkpoint."""
        return f"{self.output_dir}/state/{job_name}"

    def ingested_bids(self) -> BatchFolders:
        """Return the table of valid bid records with their source file names."""
        return self._open(
            BatchFolders, "ingested_bids", f"file_name string, {BIDS.schema}"
        )

    def bid_quarantine(self) -> BatchFolders:
        """Return the quarantine table of invalid bid records."""
        return self._open(BatchFolders, "bid_quarantine", QUARANTINE_SCHEMA)

    def bid_stats(self) -> KeyedTable:
        """Return the table of bid counts and mean prices per job."""
        schema = (
            "job_id string, num_bids bigint, priced_bids bigint, avg_payment double"
        )
        return self._open(KeyedTable, "live_bid_stats", schema, key=["job_id"])

    def top_bids(self) -> KeyedTable:
        """Return the table of highest-bidding providers per job."""
        schema = "job_id string, provider_id string, max_cents int, top_bids bigint"
        return self._open(KeyedTable, "live_top_bids", schema, key=["job_id"])

    def new_vs_repeat(self) -> VersionedReport:
        """Return the report of new and repeat customers per channel and month."""
        schema = "channel string, month_start date, new_customers bigint, repeat_customers bigint"
        return self._open(VersionedReport, "live_new_vs_repeat", schema)

    def cohort_conversion(self) -> VersionedReport:
        """Return the report of booking conversion per posting month."""
        schema = "month_start date, posted bigint, booked bigint, booked_fast bigint, booked_pct double"
        return self._open(VersionedReport, "live_cohort_conversion", schema)

    def daily_job_changes(self) -> VersionedReport:
        """Return the report of job updates per day."""
        schema = (
            "change_date date, updates bigint, booked_updates bigint, late_updates bigint, "
            "max_delay_seconds bigint"
        )
        return self._open(VersionedReport, "live_job_changes", schema)

    def experiment_totals(self) -> VersionedReport:
        """Return the report of daily sales and ad spend per experiment arm."""
        schema = (
            "obs_date date, gma_group int, n_rows bigint, total_sales double, total_cost double, "
            "total_clicks bigint, mean_sales double"
        )
        return self._open(VersionedReport, "live_experiment_totals", schema)

    def _open(self, table_cls: type, name: str, schema: str, **options):
        return table_cls(self.spark, f"{self.output_dir}/{name}", schema, **options)

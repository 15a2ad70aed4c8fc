"""Run streaming queries that write to tables with exactly-once semantics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.totals import apply_deltas
from tallyhouse.sources.versioned import KeyedTable, Transform, VersionedReport


def run(writer: DataStreamWriter, state_dir: str, every: str | None) -> None:
    """Run the stream from its checkpoint until caught up, or indefinitely if `every` is set."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class IncrementalReport:
    """An incrementally maintained report of sums over a mutable table.

    Streaming aggregations do not support retractions. Instead, each batch is merged into the
    table, and the report subtracts the totals of the replaced rows and adds those of the new ones.

    Attributes:
        combine: Reduces stored and incoming rows to those the table retains.
        tally: Sums table rows per `group`.
        present: Builds the stored report from the sums, preserving their columns.
    """

    table: KeyedTable
    combine: Transform
    report: VersionedReport
    group: Sequence[str]
    tally: Transform
    present: Transform = lambda totals: totals

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch to the state that preceded it, so replays are idempotent."""
        with self.table.merging(batch_df, batch_id, self.combine) as (before, after):
            previous = self.report.read(before=batch_id)
            totals = apply_deltas(
                previous, self.tally(after), self.tally(before), self.group
            )
            self.report.write(self.present(totals), batch_id)

"""Per-job log of processed messages, used to deduplicate replays by `seq`."""

from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.scratch import broadcast_if_small, checkpoint_with_metrics
from airledger.store import Change, Store, append, collect_partition_names
from airledger.tables import Table


class ProcessedMessageLog:
    """A table of the seqs that a job has processed, committed together with the job's output.

    Entries never expire, because a replay can arrive at any time. Replays keep their original
    `received_at`, so each batch is only checked against the relevant date partitions and seq range.
    """

    def __init__(self, store: Store, job: str):
        self._store = store
        self._table = Table(
            f"{job}_log",
            {"seq": "bigint", "received_date": "date"},
            partition="received_date",
        )

    @staticmethod
    def extent() -> dict[str, Column]:
        """Return the aggregate expressions for the batch bounds that `unseen` requires."""
        return {
            "lowest_seq": F.min("seq"),
            "received_dates": collect_partition_names("received_at"),
        }

    def unseen(self, messages: DataFrame, batch_bounds: dict[str, Any]) -> DataFrame:
        """Return the messages that are not yet in the log."""
        processed_df = self._store.read(self._table, batch_bounds["received_dates"])
        processed_df = processed_df.filter(
            F.col("seq") >= batch_bounds["lowest_seq"]
        ).select("seq")
        return messages.join(broadcast_if_small(processed_df), "seq", "left_anti")

    def admit(self, messages: DataFrame) -> DataFrame:
        """Deduplicate a batch by `seq`, checkpoint it to avoid rereading, and return unprocessed messages."""
        return self.unseen(
            *checkpoint_with_metrics(messages.dropDuplicates(["seq"]), **self.extent())
        )

    def record(self, *message_dfs: DataFrame) -> Change:
        """Build the change that appends messages to the log."""
        entries = (
            df.selectExpr("seq", "date(received_at) as received_date")
            for df in message_dfs
        )
        return append(self._table, reduce(DataFrame.union, entries))

"""Trigger and checkpoint configuration for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.operators.ordered import add_row_numbers
from airledger.scratch import materialize
from airledger.store import Store


@dataclass(frozen=True)
class Run:
    """Configuration for a streaming job.

    `progress` is the checkpoint location, where Spark tracks the files already read. `every` is the
    trigger interval, such as "6 hours"; if unset, the job processes the available files and stops.
    A backlog is committed in chunks of at most `max_seqs` seqs, and a partition is compacted once it
    spans more than `max_folders` folders. Files that the running job wrote and later replaced are
    retained for `keep_seconds`, since reports may still be reading them.
    """

    progress: str
    every: str | None = None
    max_seqs: int | None = None
    max_folders: int = 256
    keep_seconds: float = 6 * 3600

    def start(
        self,
        stream: DataFrame,
        store: Store,
        process_batch: Callable[[Store, DataFrame], None],
    ) -> StreamingQuery:
        """Start the streaming query. Spark may replay a micro-batch, so `process_batch` must be idempotent."""

        def on_batch(batch: DataFrame, _: int) -> None:
            store.reload()
            for chunk in (
                split_by_seq_range(batch, self.max_seqs) if self.max_seqs else [batch]
            ):
                process_batch(store, chunk)
                store.compact(self.max_folders)
                store.remove_own_unused(self.keep_seconds)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(on_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self.progress).start()


def split_by_seq_range(backlog: DataFrame, max_seqs: int) -> list[DataFrame]:
    """Split rows into consecutive ranges of at most `max_seqs` distinct seqs; null seqs go in the first.

    Limiting files per trigger would not work, since the files within a delivery are unordered. The backlog
    is sorted once so that each range reads only its own row groups.
    """
    backlog = materialize(backlog.orderBy("seq"))
    ranked_seqs = add_row_numbers(
        backlog.select("seq").dropna().distinct(), ["seq"], "place"
    )
    boundaries = (
        ranked_seqs.filter(f"place > 1 and (place - 1) % {max_seqs} = 0")
        .select("seq")
        .collect()
    )
    boundary_filters = (
        F.expr(f"seq is not null and seq >= {start}L")
        for (start,) in sorted(boundaries)
    )
    return [
        backlog.filter(start & ~end)
        for start, end in pairwise([F.lit(True), *boundary_filters, F.lit(False)])
    ]

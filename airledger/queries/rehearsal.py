"""A temporary store and landing directories for running a job against exported tables."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.concurrency import run_concurrently
from airledger.plans.setup import import_tables
from airledger.scratch import new_scratch_path
from airledger.sources.bulletin_files import land_bulletins
from airledger.sources.envelopes import MESSAGE_FILES, OBSERVATION_FILES
from airledger.sources.export import Export
from airledger.store import Store
from airledger.streaming.run import Run

RAW_TABLE_WRITERS = {
    "node_messages": MESSAGE_FILES.land,
    "observation_pages": OBSERVATION_FILES.land,
    "bulletin_pages": land_bulletins,
}

STREAM_BATCHES = 3


class JobSandbox:
    """Stages the given export tables: raw tables as landing files, and the rest in `store`.

    `landing` maps a raw table name to a filter that selects the rows the job reads, which avoids
    writing rows that it would ignore.
    """

    def __init__(
        self,
        spark: SparkSession,
        export_folder: str,
        *tables: str,
        landing: dict[str, Column] | None = None,
    ):
        self.export = Export(spark, export_folder)
        self._root = new_scratch_path(spark, "rehearsal")
        self._landing = landing or {}
        self.store = Store(spark, self.folder("store"))
        tasks = [
            partial(self._land, name, self._raw(name))
            for name in tables
            if name in RAW_TABLE_WRITERS
        ]
        if store_tables := self.export.tables(
            *(name for name in tables if name not in RAW_TABLE_WRITERS)
        ):
            tasks.append(
                partial(import_tables, self.store, store_tables, keep_orphans=True)
            )
        run_concurrently(spark, *tasks)

    def folder(self, name: str) -> str:
        """Return a scratch directory path. Each raw table lands in the directory with its name."""
        return f"{self._root}/{name}"

    def replay(
        self, job: Callable[..., StreamingQuery], *tables: str, **job_kwargs
    ) -> Store:
        """Land raw tables in batches ordered by `seq`, restarting the streaming job for each batch."""
        folders = [self.folder(name) for name in tables]
        config = Run(self.folder("progress"))
        for batch in zip(*(self._batches(name) for name in tables)):
            landing_tasks = [
                partial(self._land, name, df) for name, df in zip(tables, batch)
            ]
            run_concurrently(self.store.spark, *landing_tasks)
            job(self.store, *folders, run=config, **job_kwargs).awaitTermination()
        return self.store

    def _raw(self, name: str) -> DataFrame:
        return self.export[name].filter(self._landing.get(name, "true"))

    def _land(self, name: str, df: DataFrame) -> None:
        RAW_TABLE_WRITERS[name](df, self.folder(name))

    def _batches(self, name: str) -> list[DataFrame]:
        df = self._raw(name)
        quantiles = [i / STREAM_BATCHES for i in range(1, STREAM_BATCHES)]
        bounds = df.agg(F.percentile_approx("seq", quantiles, 100)).first()[0] or [
            0
        ] * len(quantiles)
        bound_filters = [
            F.lit(True),
            *(F.col("seq") > bound for bound in bounds),
            F.lit(False),
        ]
        return [
            df.filter(after_start & ~after_end)
            for after_start, after_end in pairwise(bound_filters)
        ]

"""Parallelism helpers for workloads where Spark's size-based partitioning would leave cores idle."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Approximate number of wide rows that one task can group and sort in memory.
ROWS_PER_TASK = 400_000


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently and return their results in order. A failure is raised after all finish."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small, compute-heavy DataFrame across all cores, by `keys` or else round-robin."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with `n_rows` to limit memory use per task."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_cores, math.ceil(n_rows / ROWS_PER_TASK)), *keys)

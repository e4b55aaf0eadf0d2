"""Helpers for iterative per-sensor estimation on groups of any size.

A typical sensor's values fit in an array, so a single task runs all its iterations. The few groups
that exceed the size limit stay distributed and run one aggregation per iteration.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.scratch import checkpoint_with_metrics, materialize_with_metrics

# Maximum number of values per group to process in a single task.
MAX_LOCAL_VALUES = 50_000


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys of groups with more than `max_rows` rows, or None if there are none."""
    oversized_keys = (
        df.groupBy(*keys).count().filter(f"count > {max_rows}").select(*keys)
    )
    oversized_keys, metrics = checkpoint_with_metrics(oversized_keys, n=F.count("*"))
    return oversized_keys if metrics["n"] else None


def iterate_until_converged(
    state: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `update_fn` to unconverged rows of `state` (one per group) until `is_settled` is true for all."""
    while True:
        state, metrics = materialize_with_metrics(
            state, n_open=F.expr("count_if(not is_settled)")
        )
        if not metrics["n_open"]:
            return state
        state = state.filter("is_settled").unionByName(
            update_fn(state.filter("not is_settled"))
        )

"""Skew-tolerant window computations over groups of any size.

A window partitioned by sensor sends all of a high-volume sensor's rows to one task. Here a skewed group
is split into consecutive *slices*. Windows run within a slice, and the contribution of earlier slices
comes from a summary with one row per slice. Group keys must not be null.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.scratch import checkpoint

Aggregates = Mapping[str, Column | str] | None

# A group of up to this many rows fits in one task, regardless of its share of the total.
MAX_UNSLICED_ROWS = 20_000


def has_skewed_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group exceeds both the task row limit and the average shuffle partition size.

    This reads only the keys and shuffles only counts. If no group is skewed, it saves a shuffle and a
    checkpoint of all the rows.
    """
    max_group_size, n_rows = (
        df.groupBy(*keys).count().selectExpr("max(count)", "sum(count)").first()
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        n_rows is not None
        and exceeds_task_row_limit(max_group_size)
        and max_group_size > n_rows / n_partitions
    )


def exceeds_task_row_limit(n_rows: int) -> bool:
    """Return whether `n_rows` is too many for a single task."""
    return n_rows > MAX_UNSLICED_ROWS


def add_range_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    needed: bool = True,
) -> DataFrame:
    """If `needed`, range-partition the rows evenly and add `slice`, ascending with `order_by` in each group.

    The range boundaries are sampled, so a checkpoint keeps them stable for all downstream reads.
    """
    if not needed:
        return df
    partitioned = df.repartitionByRange(*keys, *order_by)
    return checkpoint(partitioned.withColumn("slice", F.spark_partition_id()))


def get_window_partition_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the window partition columns: the group keys, plus `slice` if `df` has it."""
    return [*keys, "slice"] if "slice" in df.columns else list(keys)


def add_window_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sum_before: Aggregates = None,
    max_before: Aggregates = None,
    group_sum: Aggregates = None,
) -> DataFrame:
    """Add named aggregates over each row's group.

    `sum_before` and `max_before` cover the preceding rows, giving 0 and null for the first row.
    `group_sum` covers the whole group. `sliced` either comes from `add_range_slices` or, when the row
    count per calendar period is bounded, uses a period such as the month as its `slice`.
    """
    sum_before, max_before, group_sum = (
        sum_before or {},
        max_before or {},
        group_sum or {},
    )
    partition_keys = get_window_partition_keys(sliced, keys)
    preceding_frame = (Window.unboundedPreceding, -1)

    def build_aggregates(
        full_window: WindowSpec, preceding_window: WindowSpec, inputs: Mapping
    ) -> dict[str, Column]:
        return {
            **{
                name: F.zeroifnull(F.sum(inputs[name]).over(preceding_window))
                for name in sum_before
            },
            **{name: F.max(inputs[name]).over(preceding_window) for name in max_before},
            **{name: F.sum(inputs[name]).over(full_window) for name in group_sum},
        }

    inputs = {**sum_before, **max_before, **group_sum}
    window = Window.partitionBy(*partition_keys)
    df = sliced.withColumns(
        build_aggregates(
            window, window.orderBy(*order_by).rowsBetween(*preceding_frame), inputs
        )
    )
    if "slice" not in partition_keys:
        return df

    summary = sliced.groupBy(*partition_keys).agg(
        *(
            (F.max if name in max_before else F.sum)(value).alias(name)
            for name, value in inputs.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_slices = group_window.orderBy("slice").rowsBetween(*preceding_frame)
    cross_slice_aggs = build_aggregates(
        group_window, preceding_slices, {name: name for name in inputs}
    )
    cross_slice = summary.select(
        *partition_keys,
        *(value.alias(f"_{name}") for name, value in cross_slice_aggs.items()),
    )
    combined = {
        **{name: F.expr(f"{name} + _{name}") for name in sum_before},
        **{name: F.greatest(name, f"_{name}") for name in max_before},
        **{name: F.col(f"_{name}") for name in group_sum},
    }
    return (
        df.join(cross_slice, partition_keys).withColumns(combined).select(*df.columns)
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by `order_by`, as the column `name`.

    Only the slice sizes are collected to the driver, one count per shuffle partition.
    """
    sliced = add_range_slices(df, [], order_by)
    sizes = dict(sliced.groupBy("slice").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[slice]")
    slice_row_number = F.row_number().over(
        Window.partitionBy("slice").orderBy(*order_by)
    )
    return sliced.withColumn(name, offset + slice_row_number).drop("slice")


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, str],
    in_slices: bool = True,
) -> DataFrame:
    """Compute exact order statistics: each group's size `n` and the `value` at each named rank.

    Each rank is 1-based and given as an SQL expression of `n`, such as `(n + 1) div 2`.
    """
    histogram = df.groupBy(*keys, value).agg(F.count("*").alias("copies"))
    ranked = add_window_aggregates(
        add_range_slices(histogram, keys, [value], in_slices),
        keys,
        [value],
        sum_before={"below": "copies"},
        group_sum={"n": "copies"},
    )
    rank_values = [
        F.expr(f"min({value}) filter (where below + copies >= {rank}) as {name}")
        for name, rank in ranks.items()
    ]
    return ranked.groupBy(*keys, "n").agg(*rank_values)

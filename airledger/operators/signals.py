"""Time series analysis of each sensor's resistance `r2`.

A sensor's readings are ordered by `sensor_ts` and then `packet_id`. If a sensor has too many for one
task, they are processed in slices (see `ordered`), and only the few rows at slice boundaries are
combined across slices.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.functions.numbers import correlation
from airledger.functions.times import MICROS_PER_HOUR
from airledger.operators.ordered import (
    has_skewed_group,
    get_window_partition_keys,
    add_range_slices,
    add_window_aggregates,
    get_values_at_ranks,
)
from airledger.operators.reports import join_packet_times

SENSOR_KEY = ["sensor_id"]
TIME_ORDER = ["sensor_ts", "packet_id"]

# Smoothing scales values by up to 2 to this power. That factor is well within the range of a double,
# and its inverse is far below double precision.
HALF_LIVES_PER_PERIOD = 256


def stuck_sensor_runs(
    readings: DataFrame, packets: DataFrame, min_length: int = 10
) -> DataFrame:
    """Find runs in which a sensor repeats the same resistance, a sign of saturation or failure."""
    df = _slice_readings(readings, packets)
    single_reading_runs = df.selectExpr("*", "sensor_ts as end_ts", "1L as n_readings")
    runs = _merge_runs(
        single_reading_runs,
        get_window_partition_keys(df, SENSOR_KEY),
        continues="r2 = previous.r2",
    )
    if "slice" in df.columns:
        # Only the first and last runs of a slice can cross a slice boundary.
        runs = runs.withColumn(
            "is_closed", _has_neighbours(_build_time_window(*SENSOR_KEY, "slice"), 1)
        )
        boundary_runs = _merge_runs(
            runs.filter("not is_closed"),
            SENSOR_KEY,
            continues="r2 = previous.r2 and slice > previous.slice",
        )
        runs = (
            runs.filter("is_closed").select(*boundary_runs.columns).union(boundary_runs)
        )
    return runs.filter(f"n_readings >= {min_length}").selectExpr(
        *SENSOR_KEY,
        "packet_id as first_packet_id",
        "sensor_ts as start_ts",
        "end_ts",
        "r2",
        "n_readings",
    )


def reading_spikes(
    readings: DataFrame, packets: DataFrame, reach: int = 3, factor: int = 3
) -> DataFrame:
    """Find readings more than `factor` times above or below the rolling median (`reach` rows on each side)."""

    def rolling_median(window: WindowSpec) -> Column:
        window_values = (
            F.lag("r2", offset).over(window) for offset in range(-reach, reach + 1)
        )
        return F.when(
            _has_neighbours(window, reach),
            F.get(F.sort_array(F.array(*window_values)), reach),
        )

    df = _slice_readings(readings, packets)
    slice_window = _build_time_window(*get_window_partition_keys(df, SENSOR_KEY))
    df = df.withColumn("median_r2", rolling_median(slice_window))
    if "slice" in df.columns:
        # For a row within `reach` of a slice boundary, all neighbours are within `2 * reach` of some boundary.
        boundary_rows = df.withColumn(
            "is_near", ~_has_neighbours(slice_window, 2 * reach)
        ).filter("is_near")
        boundary_median = F.when(
            F.isnull("median_r2"), rolling_median(_build_time_window(*SENSOR_KEY))
        )
        df = df.union(
            boundary_rows.withColumn("median_r2", boundary_median).drop("is_near")
        )
    direction = f"""case
        when r2 > {factor} * cast(median_r2 as decimal(19)) then 'up'
        when median_r2 > {factor} * cast(r2 as decimal(19)) then 'down'
    end as direction"""
    return (
        df.filter("median_r2 > 0")
        .selectExpr("packet_id", "sensor_id", "sensor_ts", "r2", "median_r2", direction)
        .filter("direction is not null")
    )


def smooth_sensor_signal(
    readings: DataFrame, packets: DataFrame, half_life_hours: float = 1.0
) -> DataFrame:
    """Apply exponential smoothing to each sensor's irregularly sampled, positive resistance values.

    The recurrence `s = w * previous s + (1 - w) * r2` unrolls to a running sum of decaying
    `(1 - w) * r2` terms. Rescaling them to the start of a fixed period (`era`) allows a plain window
    sum. Each period's total carries over only to the next, by the end of which it is negligible.
    """
    half_life_micros = round(half_life_hours * MICROS_PER_HOUR)
    period_micros = HALF_LIVES_PER_PERIOD * half_life_micros
    sliced = _slice_readings(readings.filter("r2 > 0"), packets).withColumn(
        "at", F.unix_micros("sensor_ts")
    )
    terms = (
        add_window_aggregates(
            sliced, SENSOR_KEY, TIME_ORDER, max_before={"previous_at": "at"}
        )
        .selectExpr(
            "*",
            f"(at - pmod(at, {period_micros})) div {period_micros} as era",
            f"pow(2, pmod(at, {period_micros}) / {half_life_micros}) as scale",
            f"coalesce(-expm1(ln(2) * (previous_at - at) / {half_life_micros}), 1) * r2 * scale as term",
        )
        .drop("at", "previous_at")
    )
    partition_keys = get_window_partition_keys(sliced, [*SENSOR_KEY, "era"])
    period_window = Window.partitionBy(*SENSOR_KEY, "era").orderBy(*partition_keys)
    previous_slices_total = F.sum("total").over(
        period_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_period_total = F.sum("total").over(
        Window.partitionBy(*SENSOR_KEY).orderBy("era").rangeBetween(-1, -1)
    )
    carryover = (
        F.zeroifnull(previous_slices_total)
        + F.zeroifnull(previous_period_total) * 0.5**HALF_LIVES_PER_PERIOD
    )
    carryovers = (
        terms.groupBy(*partition_keys)
        .agg(F.sum("term").alias("total"))
        .select(*partition_keys, carryover.alias("carried"))
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*TIME_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        terms.withColumn("running", F.sum("term").over(running_window))
        .join(carryovers, partition_keys)
        .selectExpr(
            "packet_id",
            *SENSOR_KEY,
            "sensor_ts",
            "r2",
            "(carried + running) / scale as smoothed",
        )
    )


def sensor_baseline_drift(
    readings: DataFrame, packets: DataFrame, sensors: DataFrame, min_readings: int = 10
) -> DataFrame:
    """Compare each sensor's exact daily median resistance to that of its first day with at least `min_readings`."""
    df = join_packet_times(readings.filter("r2 > 0"), packets).withColumn(
        "event_date", F.to_date("sensor_ts")
    )
    median_ranks = {"low": "(n + 1) div 2", "high": "n div 2 + 1"}
    daily_medians = (
        get_values_at_ranks(
            df,
            [*SENSOR_KEY, "event_date"],
            "r2",
            median_ranks,
            has_skewed_group(readings, SENSOR_KEY),
        )
        .filter(f"n >= {min_readings}")
        .selectExpr(
            *SENSOR_KEY,
            "event_date",
            "n as n_readings",
            "low / 2 + high / 2 as median_r2",
        )
    )
    date_window = Window.partitionBy(*SENSOR_KEY).orderBy("event_date")
    return daily_medians.join(
        sensors.select(*SENSOR_KEY, "description"), SENSOR_KEY
    ).select(
        *SENSOR_KEY,
        "event_date",
        "description",
        "n_readings",
        "median_r2",
        F.datediff("event_date", F.first("event_date").over(date_window)).alias(
            "days_since_first"
        ),
        F.try_divide("median_r2", F.first("median_r2").over(date_window)).alias(
            "ratio_to_first"
        ),
    )


def twin_sensor_agreement(
    sensors: DataFrame, readings: DataFrame, min_packets: int = 10
) -> DataFrame:
    """Compare sensors with the same description in different slots of a node, over their shared packets.

    Returns one row per pair. The self-join is keyed by packet and description and limited to sensors with
    a counterpart and enough readings, so its fan-out is bounded by the node's slot count.
    """
    group_keys = ["node_id", "description"]
    positive_readings = readings.filter("r2 > 0")
    eligible_sensors = (
        positive_readings.groupBy(*SENSOR_KEY).count().filter(f"count >= {min_packets}")
    )
    labelled_sensors = sensors.filter("description != ''").join(
        eligible_sensors, SENSOR_KEY, "left_semi"
    )
    sensor_groups = labelled_sensors.groupBy(*group_keys).agg(
        F.expr("min(name) != max(name) as has_twins")
    )
    candidates = labelled_sensors.join(
        sensor_groups.filter("has_twins"), group_keys, "left_semi"
    )
    candidate_readings = positive_readings.join(candidates, SENSOR_KEY)

    def build_join_side(alias: str) -> DataFrame:
        return candidate_readings.selectExpr(
            "packet_id", *group_keys, f"struct(sensor_id, name, r2) as {alias}"
        )

    return (
        build_join_side("a")
        .join(build_join_side("b"), ["packet_id", *group_keys])
        .filter("a.sensor_id < b.sensor_id and a.name != b.name")
        .groupBy(
            F.expr("a.sensor_id as sensor_a"),
            F.expr("b.sensor_id as sensor_b"),
            *group_keys,
        )
        .agg(
            F.expr("count(*) as n_packets"),
            F.expr("exp(avg(ln(a.r2) - ln(b.r2))) as mean_ratio"),
            correlation("ln(a.r2)", "ln(b.r2)").alias("correlation"),
        )
        .filter(f"n_packets >= {min_packets}")
    )


def _slice_readings(readings: DataFrame, packets: DataFrame) -> DataFrame:
    df = join_packet_times(readings, packets).select(*SENSOR_KEY, *TIME_ORDER, "r2")
    return add_range_slices(
        df, SENSOR_KEY, TIME_ORDER, needed=has_skewed_group(readings, SENSOR_KEY)
    )


def _build_time_window(*partition_keys: str) -> WindowSpec:
    return Window.partitionBy(*partition_keys).orderBy(*TIME_ORDER)


def _has_neighbours(window: WindowSpec, count: int) -> Column:
    """Return whether a row has at least `count` preceding and `count` following rows."""
    return F.isnotnull(F.lag("r2", count).over(window)) & F.isnotnull(
        F.lead("r2", count).over(window)
    )


def _merge_runs(
    runs: DataFrame, partition_keys: list[str], continues: str
) -> DataFrame:
    """Merge each run into the `previous` one where `continues` is true. Runs are ordered by their first reading."""
    time_window = _build_time_window(*partition_keys)
    running_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    with_previous = runs.withColumn(
        "previous",
        F.lag(F.struct(*get_window_partition_keys(runs, ["r2"]))).over(time_window),
    )
    run_starts = {
        name: F.last(F.expr(f"if({continues}, null, {name})"), ignorenulls=True).over(
            running_window
        )
        for name in TIME_ORDER
    }
    return (
        with_previous.withColumns(run_starts)
        .groupBy(*partition_keys, *TIME_ORDER, "r2")
        .agg(F.max("end_ts").alias("end_ts"), F.sum("n_readings").alias("n_readings"))
    )

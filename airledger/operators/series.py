"""Statistics over the official time series: hourly values per station and pollutant.

A row is *valid* if its timestamp is on the hour and its value is not a negative sentinel. A series has
at most one row per hour, so a month is small enough to serve as the slice for window computations.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.pollutants import (
    MEASUREMENT_KEY,
    MISSING_VALUE,
    SERIES_KEY,
    is_valid_measurement,
    measure_date,
)
from airledger.functions.times import (
    MICROS_PER_HOUR,
    hours_between,
    is_whole_hour,
    month_start,
    add_hours,
)
from airledger.operators.merging import merge_renamed_rows
from airledger.operators.ordered import add_window_aggregates

# A day or an eight-hour mean is complete if at least 75% of its hours have valid values.
COMPLETE_DAY_HOURS = 18
COMPLETE_OZONE_HOURS = 6

# The daily limit for PM10, in micrograms per cubic metre.
PM10_LIMIT = 50


def measurement_gaps(measurements: DataFrame) -> DataFrame:
    """Find the gaps between valid rows, counting their hours and how many are stored as sentinels."""
    df = _with_previous_usable(measurements.filter(is_whole_hour("ts")))
    # A gap's sentinel rows and the row that closes it all share the same previous valid row.
    return (
        df.filter("value < 0 or step > 1")
        .groupBy(*SERIES_KEY, add_hours("previous.ts", 1).alias("gap_start"))
        .agg(
            F.expr("max(if(value >= 0, step - 1, null)) as n_hours"),
            F.expr("count_if(value < 0) as n_marked"),
        )
        .filter("n_hours is not null")
        .withColumn("gap_end", add_hours("gap_start", F.expr("n_hours - 1")))
        .select(*SERIES_KEY, "gap_start", "gap_end", "n_hours", "n_marked")
    )


def fill_short_gaps(measurements: DataFrame, max_hours: int = 3) -> DataFrame:
    """Return the valid rows, with gaps of up to `max_hours` filled by linear interpolation."""
    n_missing = f"if(step <= {max_hours + 1}, step - 1, 0)"
    return (
        _with_previous_usable(measurements.filter(is_valid_measurement()))
        .selectExpr("*", f"explode(sequence(0, {n_missing})) as back")
        .select(
            *SERIES_KEY,
            add_hours("ts", F.negative("back")).alias("ts"),
            F.expr(
                "if(back = 0, value, value + (previous.value - value) / step * back) as value"
            ),
            F.expr("back > 0 as is_filled"),
        )
    )


def latest_measurements(
    measurements: DataFrame,
    stations: DataFrame,
    last_day: date,
    days: int = 7,
    count: int = 10,
) -> DataFrame:
    """Return the latest `count` rows per series of the given stations, within `last_day` and the `days` before it.

    Spark also applies the rank limit before the shuffle, so only the top rows of each series are shuffled.
    """
    recency_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("ts"))
    return (
        measurements.filter(
            f"ts >= date'{last_day}' - {days} and ts < date'{last_day}' + 1"
        )
        .withColumn("recency", F.row_number().over(recency_window))
        .filter(f"recency <= {count}")
        .join(stations, "station", "left_semi")
        .selectExpr(
            *MEASUREMENT_KEY, f"nullif(value, {MISSING_VALUE}) as value", "recency"
        )
    )


def daily_pollutant_stats(measurements: DataFrame) -> DataFrame:
    """Compute daily statistics of valid values and data capture per series, naming pollutants by chemical formula."""
    # Rank a day's rows by value, then by earliest time. Unlike a struct, a numeric key avoids a sort aggregate.
    peak_sort_key = (
        f"cast(usable as decimal(19, 0)) * {24 * MICROS_PER_HOUR} - unix_micros(ts)"
    )
    return (
        merge_renamed_rows(measurements)
        .withColumn("usable", F.when(is_valid_measurement(), F.col("value")))
        .groupBy(*SERIES_KEY, measure_date().alias("measure_date"))
        .agg(
            F.expr("count(usable) as n_hours"),
            F.expr("count_if(usable is null) as n_unusable"),
            F.expr("avg(usable) as mean_value"),
            F.expr("min(usable) as min_value"),
            F.expr("max(usable) as max_value"),
            F.expr(f"max_by(ts, {peak_sort_key}) as peak_ts"),
            F.expr(f"count(usable) >= {COMPLETE_DAY_HOURS} as is_complete"),
        )
    )


def pm10_exceedance_days(
    measurements: DataFrame, limit: float = PM10_LIMIT
) -> DataFrame:
    """Count the complete days with mean PM10 above `limit`, and their longest run, per station and year."""
    complete_days = (
        measurements.filter("pollutant = 'PM10'")
        .filter(is_valid_measurement())
        .groupBy("station", measure_date().alias("day"))
        .agg(F.expr("count(*) as n_hours"), F.expr("avg(value) as mean"))
        .filter(f"n_hours >= {COMPLETE_DAY_HOURS}")
        .selectExpr("*", "year(day) as measure_year", f"mean > {limit} as exceeds")
    )
    group_keys = ["station", "measure_year"]
    # Gaps and islands: the date minus the running count is constant across consecutive exceedance days.
    n_exceeded = F.count_if("exceeds").over(
        Window.partitionBy(*group_keys).orderBy("day")
    )
    return (
        complete_days.withColumn(
            "run", F.when(F.col("exceeds"), F.unix_date("day") - n_exceeded)
        )
        .groupBy(*group_keys, "run")
        .agg(
            F.expr("count(*) as n"),
            F.expr("count(run) as n_over"),
            F.expr("max(mean) as mean"),
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(n) as n_complete_days"),
            F.expr("sum(n_over) as n_exceeding_days"),
            F.expr("max(mean) as max_daily_mean"),
            F.expr("max(n_over) as longest_run"),
        )
    )


def ozone_8h_daily_max(measurements: DataFrame) -> DataFrame:
    """Compute each station's daily maximum of the rolling eight-hour ozone mean."""
    ozone = merge_renamed_rows(
        measurements.filter("pollutant in ('O3', 'Ozono')").filter(
            is_valid_measurement()
        )
    )
    return (
        ozone.groupBy("station", F.window("ts", "8 hours", "1 hour"))
        .agg(F.expr("count(*) as n_values"), F.expr("avg(value) as mean"))
        .filter(f"n_values >= {COMPLETE_OZONE_HOURS}")
        .withColumn("end_ts", add_hours("window.end", -1))
        .groupBy("station", measure_date("end_ts").alias("measure_date"))
        .agg(
            F.expr("count(*) as n_means"),
            F.expr("max(mean) as max_mean"),
            F.expr("min(struct(-mean, end_ts)).end_ts as max_end_ts"),
        )
    )


def approx_pollutant_percentiles(
    measurements: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute network-wide monthly percentiles of each pollutant, within a rank error of 1 / `accuracy`."""
    percentiles = F.percentile_approx("value", [0.5, 0.9, 0.98], accuracy).alias("at")
    return (
        measurements.filter("value >= 0")
        .groupBy("pollutant", month_start("ts").alias("month_start"))
        .agg(F.count("*").alias("n_values"), percentiles)
        .selectExpr("* except (at)", "at[0] as p50", "at[1] as p90", "at[2] as p98")
    )


def _with_previous_usable(measurements: DataFrame) -> DataFrame:
    """Add `previous`, the preceding valid row in the series, and `step`, the hours elapsed since it."""
    sliced = measurements.select(
        *MEASUREMENT_KEY, "value", month_start("ts").alias("slice")
    )
    valid_measurement = F.expr("if(value >= 0, struct(ts, value), null)")
    df = add_window_aggregates(
        sliced, SERIES_KEY, ["ts"], max_before={"previous": valid_measurement}
    )
    return df.withColumn("step", hours_between("previous.ts", "ts").cast("bigint"))

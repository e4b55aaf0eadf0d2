"""Detect sensors that are outliers among their peers and rank them for replacement."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.elements import extract_material
from airledger.functions.numbers import is_finite
from airledger.functions.times import hour_start
from airledger.models.regression import fit_least_squares
from airledger.operators.clocks import MAX_CLOCK_ERROR
from airledger.operators.ordered import add_row_numbers
from airledger.operators.reports import with_ambient
from airledger.scratch import checkpoint, checkpoint_lookup_table


class Symptom(NamedTuple):
    """A SQL metric that increases with fault severity, and its minimum spread among healthy sensors."""

    measure: str
    least_spread: float


SYMPTOMS = {
    "noisy": Symptom("ln(noise + 1e-4)", 0.3),
    "drifting": Symptom("abs(drift_per_day)", 0.03),
    "unresponsive": Symptom("-ln(response + 1e-4)", 0.3),
    "stuck": Symptom("stuck_share", 0.02),
    "silent": Symptom("silent_share", 0.03),
}

# The conventional outlier threshold for a robust z-score, and the IQR of a standard normal distribution.
FAULT_SCORE_THRESHOLD = 3.5
NORMAL_IQR = 1.349

# Minimum hours per sensor to estimate drift or response, and minimum sensors per material to form
# a peer group. Materials with fewer sensors are compared with the whole fleet.
MIN_TREND_HOURS = 24
MIN_PEERS = 20

# Minimum readings to flag an hour as flat; fewer could be identical by chance.
MIN_FLAT_READINGS = 10

# Node-reported ambient conditions that affect sensor resistance.
AMBIENT_FEATURES = {"air": "ln(iaq)", "t": "t", "rh": "rh"}


def detect_faulty_sensors(
    readings: DataFrame, packets: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Rank active sensors by descending fault score. Sensors on nodes with no packets rank last.

    Most sensors are healthy, so the median and quartiles of each symptom per material serve as the
    baseline. `score` is a sensor's highest robust z-score across symptoms, and `fault` names that
    symptom if the score exceeds `FAULT_SCORE_THRESHOLD`.
    """
    sensor_hours = _aggregate_sensor_hours(readings, packets)
    active_sensors = sensors.filter("active").select(
        "sensor_id", "node_id", "name", "description"
    )
    sensor_metrics = checkpoint(
        active_sensors.join(_compute_sensor_metrics(sensor_hours), "sensor_id", "left")
        .join(
            _compute_silent_shares(active_sensors, sensor_hours, packets),
            "sensor_id",
            "left",
        )
        .fillna({"n_readings": 0})
        .withColumn("material", extract_material())
    )
    quartiles = F.struct(
        *(
            F.expr(
                f"percentile_approx({symptom.measure}, array(0.25, 0.5, 0.75), 1000) as {fault}"
            )
            for fault, symptom in SYMPTOMS.items()
        )
    )
    peer_stats = sensor_metrics.groupBy("material").agg(
        F.count("*").alias("n_peers"), quartiles.alias("norm")
    )
    z_score_exprs = (f"""struct(
            ({metric} - norm.{fault}[1])
            / greatest((norm.{fault}[2] - norm.{fault}[0]) / {NORMAL_IQR}, {min_spread}) as score,
            '{fault}' as fault)""" for fault, (metric, min_spread) in SYMPTOMS.items())
    scored = (
        sensor_metrics.join(
            checkpoint_lookup_table(peer_stats.filter(f"n_peers >= {MIN_PEERS}")),
            "material",
            "left",
        )
        .withColumn("norm", F.coalesce("norm", sensor_metrics.agg(quartiles).scalar()))
        .withColumn("worst", F.greatest(*map(F.expr, z_score_exprs)))
        .selectExpr(
            "* except (material, n_peers, norm, worst)",
            "worst.score",
            f"if(worst.score > {FAULT_SCORE_THRESHOLD}, worst.fault, null) as fault",
        )
    )
    ranked = add_row_numbers(scored, [F.desc("score"), "sensor_id"], "rank")
    return ranked.select("rank", *scored.columns).orderBy("rank")


def _packet_hour() -> Column:
    """Return a packet's hour as `ts`, using arrival time if its clock error exceeds `MAX_CLOCK_ERROR`."""
    has_valid_clock = f"abs(datediff(sensor_ts, insert_ts)) <= {MAX_CLOCK_ERROR.days}"
    return hour_start(F.expr(f"if({has_valid_clock}, sensor_ts, insert_ts)")).alias(
        "ts"
    )


def _compute_silent_shares(
    sensors: DataFrame, sensor_hours: DataFrame, packets: DataFrame
) -> DataFrame:
    """Compute `silent_share`, the fraction of a node's packets sent after each sensor's last reported hour.

    The fraction is 1 for a sensor that has never reported.
    """
    last_seen = sensor_hours.groupBy("sensor_id").agg(F.max("ts").alias("last_ts"))
    packet_counts = checkpoint_lookup_table(
        packets.groupBy("node_id", _packet_hour()).count()
    )
    return (
        sensors.join(last_seen, "sensor_id", "left")
        .join(packet_counts, "node_id")
        .groupBy("sensor_id")
        .agg(F.expr("sum(if(ts <= last_ts, 0, count)) / sum(count) as silent_share"))
    )


def _aggregate_sensor_hours(readings: DataFrame, packets: DataFrame) -> DataFrame:
    """Compute median resistance, log-resistance standard deviation and ambient means per sensor and hour."""
    packet_features = with_ambient(packets, "iaq", "t", "rh").select(
        "packet_id",
        _packet_hour(),
        *(F.expr(f"{sql} as {name}") for name, sql in AMBIENT_FEATURES.items()),
    )
    return checkpoint(
        readings.join(packet_features, "packet_id")
        .groupBy("sensor_id", "ts")
        .agg(
            F.expr("count(*) as n"),
            F.expr("count_if(r2 <= 0) as n_zero"),
            F.expr(f"count(*) >= {MIN_FLAT_READINGS} and min(r2) = max(r2) as is_flat"),
            F.expr("percentile_approx(if(r2 > 0, r2, null), 0.5, 100) as median_r2"),
            F.expr("stddev_samp(ln(r2)) as scatter"),
            *(F.avg(name).alias(name) for name in AMBIENT_FEATURES),
        )
    )


def _compute_sensor_metrics(sensor_hours: DataFrame) -> DataFrame:
    """Compute fault metrics per sensor, with resistance on a log scale.

    - `stuck_share`: fraction of readings that are zero, or fall in an hour that is flat or saturated
      at the sensor's maximum. Those hours are excluded from the other metrics.
    - `noise`: median within-hour standard deviation.
    - `response`: standard deviation of the hourly medians, which track ambient conditions.
    - `drift_per_day`: slope of the hourly medians, controlling for ambient features where available.
    """
    saturation_stats = (
        sensor_hours.groupBy("sensor_id", "median_r2")
        .count()
        .groupBy("sensor_id")
        .agg(
            F.expr("max(median_r2) as top"),
            F.expr("max_by(count, median_r2) > 2 as is_pinned"),
        )
    )
    sensor_hours = sensor_hours.join(saturation_stats, "sensor_id").selectExpr(
        "*",
        "unix_seconds(ts) / 86400 as day",
        "if(is_flat or (is_pinned and median_r2 = top), n, n_zero) as n_stuck",
        "if(is_flat or median_r2 = top, null, ln(median_r2)) as level",
    )
    all_finite = is_finite(F.expr(" + ".join(["level", *AMBIENT_FEATURES])))
    terms = {"own_drift": "day"} | {f"by_{name}": name for name in AMBIENT_FEATURES}
    fits = fit_least_squares(
        sensor_hours.filter(all_finite), ["sensor_id"], terms, "level", MIN_TREND_HOURS
    )
    has_enough_hours = f"count(level) >= {MIN_TREND_HOURS}"
    return (
        sensor_hours.groupBy("sensor_id")
        .agg(
            F.expr("sum(n) as n_readings"),
            F.expr("sum(n_stuck) / sum(n) as stuck_share"),
            F.expr(
                "percentile_approx(if(level is null, null, scatter), 0.5, 100) as noise"
            ),
            F.expr(f"if({has_enough_hours}, stddev_samp(level), null) as response"),
            F.expr(f"if({has_enough_hours}, regr_slope(level, day), null) as trend"),
        )
        .join(fits.select("sensor_id", "own_drift"), "sensor_id", "left")
        .selectExpr(
            "* except (trend, own_drift)", "coalesce(own_drift, trend) as drift_per_day"
        )
    )

"""Linear calibration models that predict NO2 from resistance, temperature and humidity."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions import geo
from airledger.functions.numbers import is_finite
from airledger.models.regression import fit_least_squares
from airledger.operators.colocation import (
    NODE_SENSOR_KEY,
    MIN_HOURS,
    join_colocated_hours,
    get_official_hours,
    aggregate_sensor_hours,
)
from airledger.operators.neighbours import NEIGHBOUR_M
from airledger.operators.reports import with_ambient
from airledger.operators.spatial import (
    POSITION_COLUMNS,
    find_colocated_stations,
    join_within_distance,
)
from airledger.scratch import (
    AppendOnlyTable,
    checkpoint,
    checkpoint_lookup_table,
    materialize_with_metrics,
    materialize,
)

# Maps each coefficient to the SQL expression for the hourly feature it multiplies.
TERMS = {"coef_log_r2": "ln(mean_r2)", "coef_t": "t", "coef_rh": "rh"}
PREDICTION = " + ".join(
    ["intercept", *(f"{name} * {term}" for name, term in TERMS.items())]
)

# Official values are integers, so their rounding error is a lower bound on calibration uncertainty.
MIN_UNCERTAINTY = 0.5

# Grid cell size as a fraction of the neighbour radius. Nodes in one cell form a *spot*, which is aggregated
# for all neighbours that have it fully in range. This bounds a spot's neighbour count even at dense sites.
SPOT_SHARE = 0.2

# Hourly rows are sorted by the hash of their grid cell of this size, so each hop can skip unrelated regions.
REGION_M = 10_000.0
N_REGIONS = 1_024


def fit_sensor_calibration(
    readings: DataFrame,
    packets: DataFrame,
    nodes: DataFrame,
    stations: DataFrame,
    measurements: DataFrame,
) -> DataFrame:
    """Fit a least-squares calibration for each sensor colocated with a station, and report its `rmse`."""
    hours = join_colocated_hours(
        readings, packets, nodes, stations, measurements.filter("pollutant = 'NO2'")
    )
    return _calibrate(checkpoint(_filter_valid_weather(hours)))


def transfer_calibrations(
    readings: DataFrame,
    packets: DataFrame,
    sensors: DataFrame,
    nodes: DataFrame,
    stations: DataFrame,
    measurements: DataFrame,
    max_distance_m: float = NEIGHBOUR_M,
) -> tuple[DataFrame, DataFrame]:
    """Calibrate sensors at stations, then propagate to neighbours until a hop calibrates no new sensors.

    A sensor with no colocated station is fitted to the inverse-variance weighted hourly estimates of
    calibrated sensors within `max_distance_m`. Its `uncertainty` combines its own error with theirs. Each
    hop processes only the spots near newly calibrated sensors, and appends only its own fits and estimates.

    Returns the calibrations (null for unreachable sensors) and the hourly concentrations. Hours far outside
    a sensor's operating range, for example during saturation, are excluded from fitting and have null `no2`.
    """
    spots = _assign_spots(nodes, SPOT_SHARE * max_distance_m)
    links = materialize(_find_neighbour_links(spots, max_distance_m))
    all_hours = _with_range_check(
        _filter_valid_weather(
            aggregate_sensor_hours(readings, with_ambient(packets, "t", "rh"))
        )
        .join(sensors, "sensor_id", "left_semi")
        .join(spots, "node_id")
    )
    all_hours = materialize(all_hours.orderBy("region", *NODE_SENSOR_KEY, "ts"))
    hours = all_hours.filter("is_in_range")
    official = get_official_hours(measurements.filter("pollutant = 'NO2'"))
    training_hours = (
        hours.join(find_colocated_stations(nodes, stations), "node_id")
        .join(official, ["station", "ts"])
        .withColumn("inherited", F.lit(MIN_UNCERTAINTY))
    )
    fits = AppendOnlyTable(nodes.sparkSession)
    weighted_sums = AppendOnlyTable(nodes.sparkSession)
    for hops in count():
        fitted = _calibrate(
            checkpoint(training_hours), F.avg("inherited").alias("inherited")
        ).selectExpr(
            "* except (inherited)",
            "hypot(rmse, inherited) as uncertainty",
            f"{hops} as hops",
        )
        new_fits, n_new_fits = fits.add(fitted)
        if not n_new_fits:
            break
        sources = spots.join(new_fits, "node_id", "left_semi").selectExpr(
            "spot as source"
        )
        frontier = links.join(sources, "source", "left_semi").select("spot")
        frontier_links, metrics = materialize_with_metrics(
            links.join(frontier, "spot", "left_semi"),
            regions=F.collect_set("source_region"),
        )
        region_filter = F.col("region").isin(list(metrics["regions"]))
        predictions = _predict_concentrations(
            hours.filter(region_filter), new_fits
        ).withColumn("giver", _explode_discs())
        weighted_sums.add(_inverse_variance_sums(predictions, "giver", "region", "ts"))
        uncalibrated = hours.filter(region_filter).join(
            fits.read(), NODE_SENSOR_KEY, "left_anti"
        )
        estimates = _neighbour_estimates(
            uncalibrated, frontier_links, weighted_sums.read().filter(region_filter)
        )
        training_hours = uncalibrated.join(estimates, ["position", "ts"])

    reporting_sensors = all_hours.select(*NODE_SENSOR_KEY).distinct()
    calibrations = fits.read()
    concentrations = _predict_concentrations(all_hours, calibrations).drop(
        "position", "spot", "region"
    )
    return reporting_sensors.join(calibrations, NODE_SENSOR_KEY, "left"), concentrations


def node_concentrations(concentrations: DataFrame) -> DataFrame:
    """Average the calibrated sensors' `no2` and `uncertainty` per node and hour, weighted by inverse variance."""
    return _pool_estimates(
        _inverse_variance_sums(concentrations, "node_id", "ts"), "node_id", "ts"
    )


def _assign_spots(nodes: DataFrame, cell_size_m: float) -> DataFrame:
    """Return each `node_id` with its `position`, its `spot` and that spot's `region`.

    `position` and `spot` are *discs*: structs of `lat`, `lon` and `radius_m`. A spot's disc covers all of
    its nodes, and a position's has zero radius.
    """
    node_cells = nodes.select("node_id", geo.make_point().alias("at")).withColumn(
        "cube", geo.grid_cell("at", cell_size_m)
    )
    centres = checkpoint_lookup_table(
        node_cells.groupBy("cube").agg(F.min("at").alias("centre"))
    )
    radius = F.max(geo.distance_m("at", "centre")).alias("radius_m")
    spots = checkpoint_lookup_table(
        node_cells.join(centres, "cube").groupBy("cube", "centre").agg(radius)
    )
    return materialize(
        node_cells.join(spots, "cube").select(
            "node_id",
            F.expr("struct(at.lat, at.lon, 0d as radius_m) as position"),
            F.expr("struct(centre.lat, centre.lon, radius_m) as spot"),
            F.pmod(F.hash(geo.grid_cell("centre", REGION_M)), N_REGIONS).alias(
                "region"
            ),
        )
    )


def _find_neighbour_links(spots: DataFrame, max_distance_m: float) -> DataFrame:
    """Find disc pairs (`taker` in `spot`, `giver` in `source`) entirely within `max_distance_m` of each other.

    Every pair of positions in range is covered by exactly one link. Spots that are only partly in range
    are expanded into their positions: first the `taker` side, then the `giver` side if still necessary.
    """
    members = spots.select("spot", "position").distinct()
    centres = spots.select("spot.lat", "spot.lon", "spot", "region").distinct()
    sources = centres.toDF(*POSITION_COLUMNS, "source", "source_region")
    # A spot's radius is at most the grid cell's diagonal, which is less than twice the cell size.
    pairs = join_within_distance(
        centres, sources, (1 + 4 * SPOT_SHARE) * max_distance_m
    )
    pairs = materialize(
        pairs.selectExpr(
            "spot", "source", "source_region", "spot as taker", "source as giver"
        )
    )
    # Pad the radii slightly so that rounding error never includes or excludes an entire spot.
    distance = geo.distance_m("taker", "giver")
    margin = 1.001 * F.expr("taker.radius_m + giver.radius_m")
    is_within = distance + margin <= max_distance_m
    links = []
    for spot_col, disc_col in (("spot", "taker"), ("source", "giver")):
        links.append(pairs.filter(is_within))
        boundary_pairs = pairs.filter(
            ~is_within & (distance - margin <= max_distance_m)
        )
        pairs = boundary_pairs.drop(disc_col).join(
            members.toDF(spot_col, disc_col), spot_col
        )
    return reduce(DataFrame.unionByName, links, pairs.filter(is_within))


def _explode_discs() -> Column:
    """Explode a node's `position` and `spot` into separate rows, or a single row if they are equal."""
    return F.explode(F.array_distinct(F.array("position", "spot")))


def _filter_valid_weather(hours: DataFrame) -> DataFrame:
    return hours.filter(is_finite("t") & is_finite("rh"))


def _with_range_check(hours: DataFrame) -> DataFrame:
    """Add `is_in_range`: whether the log resistance is within the sensor's outer Tukey fences."""
    hours = checkpoint(hours)
    quartiles = hours.groupBy(*NODE_SENSOR_KEY).agg(
        F.expr("percentile_approx(ln(mean_r2), array(0.25, 0.75), 1000) as q")
    )
    is_in_range = (
        "ln(mean_r2) between q[0] - 3 * (q[1] - q[0]) and q[1] + 3 * (q[1] - q[0])"
    )
    with_quartiles = hours.join(checkpoint_lookup_table(quartiles), NODE_SENSOR_KEY)
    return with_quartiles.selectExpr("* except (q)", f"{is_in_range} as is_in_range")


def _predict_concentrations(hours: DataFrame, calibrations: DataFrame) -> DataFrame:
    no2 = f"if(is_in_range, greatest({PREDICTION}, 0), null) as no2"
    calibrated = hours.join(calibrations, NODE_SENSOR_KEY)
    return calibrated.selectExpr(
        *NODE_SENSOR_KEY, "position", "spot", "region", "ts", no2, "uncertainty", "hops"
    )


def _calibrate(hours: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Regress `value` on each sensor's hourly features and compute the in-sample RMSE."""
    fits = fit_least_squares(hours, NODE_SENSOR_KEY, TERMS, "value", MIN_HOURS)
    return (
        hours.join(fits, NODE_SENSOR_KEY)
        .groupBy(*NODE_SENSOR_KEY)
        .agg(
            F.expr("count(*) as n_hours"),
            *(F.first(name).alias(name) for name in ["intercept", *TERMS]),
            F.expr(f"sqrt(avg(pow({PREDICTION} - value, 2))) as rmse"),
            *extra_aggs,
        )
    )


def _neighbour_estimates(
    waiting: DataFrame, links: DataFrame, offers: DataFrame
) -> DataFrame:
    """Pool neighbours' weighted sums into `value` and `inherited` uncertainty per uncalibrated position and hour."""
    targets = (
        waiting.select("position", "spot")
        .distinct()
        .select("position", _explode_discs().alias("taker"))
    )
    neighbour_sums = links.join(targets, "taker", "left_semi").join(offers, "giver")
    sums = (
        F.sum(name).alias(name)
        for name in ("n", "weight", "weighted_no2", "weighted_uncertainty")
    )
    pooled = _pool_estimates(
        targets.join(neighbour_sums.groupBy("taker", "ts").agg(*sums), "taker"),
        "position",
        "ts",
    )
    return pooled.selectExpr(
        "position", "ts", "no2 as value", "uncertainty as inherited"
    )


def _inverse_variance_sums(concentrations: DataFrame, *keys: str) -> DataFrame:
    """Sum estimates with inverse-variance weights to downweight noisy or faulty sensors."""
    estimates = concentrations.filter("no2 is not null")
    return estimates.groupBy(*keys).agg(
        F.expr("count(*) as n"),
        F.expr("sum(1 / pow(uncertainty, 2)) as weight"),
        F.expr("sum(no2 / pow(uncertainty, 2)) as weighted_no2"),
        F.expr("sum(1 / uncertainty) as weighted_uncertainty"),
    )


def _pool_estimates(weighted_sums: DataFrame, *keys: str) -> DataFrame:
    return weighted_sums.groupBy(*keys).agg(
        F.expr("sum(n) as n_sensors"),
        F.expr("sum(weighted_no2) / sum(weight) as no2"),
        F.expr("sum(weighted_uncertainty) / sum(weight) as uncertainty"),
    )

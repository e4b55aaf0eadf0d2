"""Spatial joins between nodes and stations, all implemented as equi-joins on grid cells.

Coordinates have four decimal places, a resolution of about eleven metres. After deduplicating by
position, the number of points in an area is therefore bounded, regardless of its row count.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.concurrency import repartition_by_row_count, repartition_across_cores
from airledger.functions import geo
from airledger.scratch import checkpoint, checkpoint_lookup_table

POSITION_COLUMNS = ["lat", "lon"]
SITE_COLUMNS = ["site_lat", "site_lon"]

# A node within this distance of a station is considered colocated and assumed to sample the same air.
COLOCATION_M = 100.0

# Edge lengths of the cubic grid cells, coarse to fine: from an octant of the Earth to a few dozen possible positions.
GRID_CELL_SIZES_M = [8**power for power in range(8, 1, -1)]


def join_within_distance(df: DataFrame, sites: DataFrame, reach_m: float) -> DataFrame:
    """Join each row to the sites at most `reach_m` away, adding `distance_m`.

    Both inputs have `lat` and `lon`; the site's are returned as `site_lat` and `site_lon`. Sites should
    have distinct positions.
    """
    site_cells = (
        sites.withColumn("site", geo.make_point())
        .drop(*POSITION_COLUMNS)
        .withColumn("_cell", F.explode(geo.neighbour_cells("site", reach_m)))
    )
    return (
        df.withColumn("_here", geo.make_point())
        .withColumn("_cell", geo.grid_cell("_here", 2 * reach_m))
        .join(site_cells, "_cell")
        .withColumn("distance_m", geo.distance_m("_here", "site"))
        .filter(f"distance_m <= {reach_m}")
        .selectExpr(
            "* except (_here, _cell, site)",
            "site.lat as site_lat",
            "site.lon as site_lon",
        )
    )


def get_station_sites(stations: DataFrame) -> DataFrame:
    """Deduplicate stations with known coordinates by position, keeping the lowest id."""
    return (
        stations.dropna(subset=POSITION_COLUMNS)
        .groupBy(*POSITION_COLUMNS)
        .agg(
            F.expr("min(station_id) as station_id"),
            F.expr("min_by(station, station_id) as station"),
        )
    )


def find_colocated_stations(nodes: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the `node_id` and nearest station name for each node within `COLOCATION_M` of a station."""
    pairs = join_within_distance(
        nodes.select("node_id", *POSITION_COLUMNS),
        get_station_sites(stations),
        COLOCATION_M,
    )
    return (
        pairs.groupBy("node_id")
        .agg(_nearest_station_agg())
        .select("node_id", "nearest.station")
    )


def nearest_station(nodes: DataFrame, stations: DataFrame) -> DataFrame:
    """Match every node to its nearest station, with no distance limit; ties go to the lowest id.

    Runs a branch-and-bound search over a hierarchical grid for each position. Each level prunes the cells
    whose bounding box is farther away than the nearest sampled station, leaving only a few candidates.
    """
    sites = (
        get_station_sites(stations)
        .withColumn("site", geo.make_point())
        .drop(*POSITION_COLUMNS)
    )
    station_grid = checkpoint_lookup_table(_build_station_grid(sites))
    octants = (
        "transform(sequence(0, 7), i -> array(-(i div 4), -(i div 2 % 2), -(i % 2)))"
    )
    candidates = (
        repartition_across_cores(
            nodes.select(*POSITION_COLUMNS).distinct(), *POSITION_COLUMNS
        )
        .select(
            "*", geo.make_point().alias("here"), F.expr(f"explode({octants}) as parent")
        )
        .withColumn("level", F.lit(0))
    )
    box_distance_sq = " + ".join(
        f"pow(greatest(low.{axis} - here.{axis}, here.{axis} - high.{axis}, 0), 2)"
        for axis in geo.AXES
    )
    sample_distance_sq = " + ".join(
        f"pow(sample.{axis} - here.{axis}, 2)" for axis in geo.AXES
    )
    upper_bound = F.min(F.expr(f"sqrt({sample_distance_sq})")).over(
        Window.partitionBy(*POSITION_COLUMNS)
    )
    for _ in GRID_CELL_SIZES_M[1:]:
        candidates = (
            candidates.join(station_grid, ["level", "parent"])
            .withColumn("seen_m", upper_bound)
            .filter(f"sqrt({box_distance_sq}) <= seen_m + 0.001")
            .selectExpr(
                *POSITION_COLUMNS, "here", "level + 1 as level", "cube as parent"
            )
        )
    nearest = (
        candidates.join(
            sites.withColumn("parent", geo.grid_cell("site", GRID_CELL_SIZES_M[-1])),
            "parent",
        )
        .withColumn("distance_m", geo.distance_m("here", "site"))
        .groupBy(*POSITION_COLUMNS)
        .agg(_nearest_station_agg())
    )
    return nodes.join(
        checkpoint_lookup_table(nearest), POSITION_COLUMNS, "left"
    ).select(
        "node_id",
        "node_name",
        "nearest.station_id",
        "nearest.station",
        "nearest.distance_m",
    )


def interpolate_at_nodes(
    nodes: DataFrame,
    stations: DataFrame,
    measurements: DataFrame,
    pollutant: str = "NO2",
    reach_m: float = 20_000.0,
) -> DataFrame:
    """Compute each node's hourly `estimate` of a pollutant, weighting stations by inverse squared distance.

    Nodes and stations are grouped by position to avoid repeated work. Each site's values are joined to
    node positions as daily arrays, and the partition count scales with the number of values to weight.
    """
    station_positions = (
        stations.dropna(subset=POSITION_COLUMNS)
        .groupBy("station", *POSITION_COLUMNS)
        .count()
    )
    site_totals = (
        measurements.filter((F.col("pollutant") == pollutant) & F.expr("value >= 0"))
        .join(station_positions, "station")
        .groupBy(F.expr("lat as site_lat"), F.expr("lon as site_lon"), "ts")
        .agg(F.expr("sum(count) as n"), F.expr("sum(count * double(value)) as total"))
    )
    node_positions = nodes.select(*POSITION_COLUMNS).distinct()
    sites = station_positions.select(*POSITION_COLUMNS).distinct()
    weights = join_within_distance(node_positions, sites, reach_m).selectExpr(
        *POSITION_COLUMNS, *SITE_COLUMNS, "pow(greatest(distance_m, 1), -2) as weight"
    )
    hours_agg = F.expr("collect_list(struct(ts, n, total)) as hours")
    site_days = checkpoint(
        site_totals.groupBy(*SITE_COLUMNS, F.to_date("ts").alias("day")).agg(hours_agg)
    )
    weights = checkpoint(weights)
    hour_counts = site_days.groupBy(*SITE_COLUMNS).agg(
        F.expr("sum(size(hours)) as size")
    )
    [n_terms] = weights.join(hour_counts, SITE_COLUMNS).agg(F.sum("size")).first()
    estimates = (
        repartition_by_row_count(
            weights.join(site_days.hint("merge"), SITE_COLUMNS),
            n_terms or 0,
            *POSITION_COLUMNS,
            "day",
        )
        .selectExpr(*POSITION_COLUMNS, "day", "weight", "inline(hours)")
        .groupBy(*POSITION_COLUMNS, "day", "ts")
        .agg(
            F.expr("sum(n) as n_stations"),
            F.expr("sum(weight * total) / sum(weight * n) as estimate"),
        )
    )
    node_estimates = repartition_across_cores(nodes, "node_id").join(
        checkpoint_lookup_table(estimates), POSITION_COLUMNS
    )
    return node_estimates.select("node_id", "ts", "n_stations", "estimate")


def _nearest_station_agg() -> Column:
    """Build the aggregate that selects the `nearest` station. Distances differing only by rounding error are ties."""
    return F.expr(
        "min(struct(round(distance_m, 7), station_id, station, distance_m)) as nearest"
    )


def _build_station_grid(sites: DataFrame) -> DataFrame:
    """Return each non-empty grid cell (`cube`) with its `parent`, its stations' bounding box and one `sample` site."""
    cells = [geo.grid_cell("site", cell_size) for cell_size in GRID_CELL_SIZES_M]
    levels = (
        F.struct(
            F.lit(level).alias("level"), parent.alias("parent"), child.alias("cube")
        )
        for level, (parent, child) in enumerate(pairwise(cells))
    )

    def build_box_corner(agg_name: str) -> Column:
        return F.struct(
            *(F.expr(f"{agg_name}(site.{axis}) as {axis}") for axis in geo.AXES)
        )

    return (
        sites.select("site", F.inline(F.array(*levels)))
        .groupBy("level", "parent", "cube")
        .agg(
            build_box_corner("min").alias("low"),
            build_box_corner("max").alias("high"),
            F.min("site").alias("sample"),
        )
    )

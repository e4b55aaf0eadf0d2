"""Cluster neighbouring nodes into sites and compute their hop counts to a station.

Neighbour pairs are never materialized, as their number is quadratic in a dense site. Instead, space is
partitioned into overlapping tiles, and label propagation runs to convergence within each tile.

Site clustering contracts each tile once, then merges the results with connected components in a few
iterations regardless of site diameter. Hop counts propagate between tiles through shared points; each
iteration processes only the tiles with updated points, and writes only the points that improve.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.concurrency import repartition_across_cores
from airledger.functions import geo
from airledger.operators.graphs import connected_components
from airledger.operators.spatial import (
    COLOCATION_M,
    POSITION_COLUMNS,
    join_within_distance,
    get_station_sites,
)
from airledger.scratch import (
    AppendOnlyTable,
    checkpoint,
    checkpoint_lookup_table,
    materialize,
)

NEIGHBOUR_M = 500.0

# A tile is a cube of up to 2 ** TILE_LEVELS cells per side, subdivided until it holds at most roughly
# MAX_TILE_POSITIONS positions. A single cell is twice the neighbour distance wide, and four-decimal
# coordinate precision bounds the number of positions in it.
TILE_LEVELS = 5
MAX_TILE_POSITIONS = 2000

# Sentinel `hops` value for a position that no label has reached.
UNREACHED = 2**31 - 1

# Number of frontier points per batch of distance comparisons.
BLOCK_SIZE = 32


def node_site_clusters(nodes: DataFrame, reach_m: float = NEIGHBOUR_M) -> DataFrame:
    """Cluster nodes into sites connected by hops of at most `reach_m`, keyed by their lowest node id."""
    points = checkpoint(
        nodes.groupBy(*POSITION_COLUMNS).agg(F.min("node_id").alias("id"))
    )
    seeded = _assign_tiles(points, reach_m).selectExpr(
        "*", "0 as hops", "id as label", "true as is_news"
    )
    sites = connected_components(
        _spread(seeded, reach_m, step=0).select("id", "label")
    ).toDF("id", "site")
    point_sites = checkpoint_lookup_table(points.join(sites, "id", "left"))
    members = nodes.join(point_sites, POSITION_COLUMNS).selectExpr(
        "node_id", "coalesce(site, id) as site_id"
    )
    sizes = members.groupBy("site_id").agg(F.count("*").alias("site_size"))
    return members.join(checkpoint_lookup_table(sizes), "site_id").select(
        "node_id", "site_id", "site_size"
    )


def calibration_hops(
    nodes: DataFrame, stations: DataFrame, reach_m: float = NEIGHBOUR_M
) -> DataFrame:
    """Return each active node's minimum hops to a station via active nodes; ties use the lowest station id."""
    active = nodes.filter("active")
    positions = active.select(*POSITION_COLUMNS).distinct()
    seeds = (
        join_within_distance(positions, get_station_sites(stations), COLOCATION_M)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.lit(0).alias("hops"), F.min("station_id").alias("label"))
    )
    reached = _propagate_labels(
        positions.join(seeds, POSITION_COLUMNS, "left"), reach_m
    )
    return active.join(reached, POSITION_COLUMNS, "left").selectExpr(
        "node_id", "hops", "label as station_id"
    )


def _propagate_labels(positions: DataFrame, reach_m: float) -> DataFrame:
    """Assign each position the minimum (`hops`, `label`) over all paths from a seed.

    `positions` must be distinct, with both columns null except at the seeds. Returns only the
    reachable positions.
    """
    points = checkpoint(positions.withColumn("id", F.monotonically_increasing_id()))
    tiles = materialize(_assign_tiles(points, reach_m))
    label_log = AppendOnlyTable(points.sparkSession)

    def get_best_labels(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("id")
            .agg(F.expr("min(struct(hops, label)) as best"))
            .select("id", "best.*")
        )

    updates, n_updates = label_log.add(points.select("id", "hops", "label").dropna())
    while n_updates:
        active_tiles = tiles.join(updates, "id", "left_semi").select("tile")
        members = checkpoint(tiles.join(active_tiles, "tile", "left_semi"))
        members = (
            members.join(
                get_best_labels(label_log.read().join(members, "id", "left_semi")),
                "id",
                "left",
            )
            .join(updates.selectExpr("id", "true as is_news"), "id", "left")
            .fillna({"hops": UNREACHED, "label": 0, "is_news": False})
        )
        updates, n_updates = label_log.add(
            get_best_labels(_spread(members, reach_m, step=1))
        )
    return (
        points.select("id", *POSITION_COLUMNS)
        .join(get_best_labels(label_log.read()), "id")
        .drop("id")
    )


def _assign_tiles(points: DataFrame, reach_m: float) -> DataFrame:
    """Assign each point to every tile within `reach_m`, so that any two neighbours share a tile."""
    cells = points.select("id", geo.make_point().alias("at")).withColumn(
        "cell", F.explode(geo.neighbour_cells("at", reach_m))
    )
    cubes = {
        f"cube_{level}": F.expr(
            f"array_append(transform(cell, at -> shiftright(at, {level})), {level}L)"
        )
        for level in range(TILE_LEVELS, -1, -1)
    }
    counts = cells.groupBy("cell").count().withColumns(cubes)
    cube_columns = list(cubes)
    # Each point is counted in eight cells.
    cubes_within_limit = (
        F.when(
            F.sum("count").over(Window.partitionBy(cube_columns[0], name))
            <= 8 * MAX_TILE_POSITIONS,
            F.col(name),
        )
        for name in cube_columns[:-1]
    )
    cell_tiles = checkpoint_lookup_table(
        counts.select(
            "cell", F.coalesce(*cubes_within_limit, cube_columns[-1]).alias("tile")
        )
    )
    members = cells.join(cell_tiles, "cell")
    return members.selectExpr(
        "id", *(f"at.{axis}" for axis in geo.AXES), "string(tile) as tile"
    ).distinct()


def _spread(members: DataFrame, reach_m: float, step: int) -> DataFrame:
    """Propagate labels within each tile, adding `step` to the hop count for each edge."""
    chord_m = geo.chord_length_m(reach_m)

    def propagate(tile: pa.Table) -> pa.Table:
        return _propagate_in_tile(tile, chord_m, step)

    by_tile = repartition_across_cores(members, "tile").groupBy("tile")
    return by_tile.applyInArrow(propagate, "id bigint, hops int, label bigint")


def _propagate_in_tile(tile: pa.Table, chord_m: float, step: int) -> pa.Table:
    """Propagate a tile's updated labels in (`hops`, `label`) order and return the improved points."""
    points = np.column_stack([tile[axis].to_numpy() for axis in geo.AXES])
    hops, labels, pending = (
        tile[name].to_numpy().copy() for name in ("hops", "label", "is_news")
    )
    improved = np.zeros(len(tile), dtype=bool)
    while pending.any():
        nearest = pending & (hops == hops[pending].min())
        label = labels[nearest].min()
        frontier = np.flatnonzero(nearest & (labels == label))
        pending[frontier] = False
        new_hops = hops[frontier[0]] + step
        candidates = np.flatnonzero(
            (hops > new_hops) | ((hops == new_hops) & (labels > label))
        )
        reached = _find_within_distance(points, candidates, frontier, chord_m)
        hops[reached], labels[reached] = new_hops, label
        pending[reached] = improved[reached] = True
    return pa.table({"id": tile["id"], "hops": hops, "label": labels}).filter(improved)


def _find_within_distance(
    points: np.ndarray, candidates: np.ndarray, frontier: np.ndarray, chord_m: float
) -> np.ndarray:
    """Return the candidates within `chord_m` of any frontier point. Matches are not checked again."""
    reached = np.zeros(len(candidates), dtype=bool)
    for start in range(0, len(frontier), BLOCK_SIZE):
        offsets = (
            points[candidates[~reached], None]
            - points[frontier[start : start + BLOCK_SIZE]]
        )
        reached[~reached] = (
            np.einsum("ijk,ijk->ij", offsets, offsets) <= chord_m**2
        ).any(axis=1)
    return candidates[reached]

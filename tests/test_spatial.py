"""Test spatial joins and neighbour graph traversal against a brute-force distance matrix."""

import random

import numpy as np
import pytest

from airledger.operators import neighbours, spatial
from tests.builders import (
    timestamp_at,
    make_node,
    make_station,
    table,
    tables,
    collect_tuples,
)


def haversine_distances(left_rows, right_rows):
    (lat, lon), (other_lat, other_lon) = (
        np.radians([[float(row[axis]) for row in rows] for axis in ("lat", "lon")])
        for rows in (left_rows, right_rows)
    )
    lon_term = (
        np.cos(lat)[:, None]
        * np.cos(other_lat)
        * np.sin((lon[:, None] - other_lon) / 2) ** 2
    )
    lat_term = np.sin((lat[:, None] - other_lat) / 2) ** 2
    return 2 * 6_371_000 * np.arcsin(np.sqrt((lat_term + lon_term).clip(0, 1)))


def generate_random_positions(rng, count):
    """Generate positions worldwide, with dense clusters in a town, at (0, 0), on the antimeridian and at a pole."""
    uniform = rng.uniform
    samplers = [
        lambda: (uniform(-90, 90), uniform(-180, 180)),
        lambda: (uniform(46, 46.06), uniform(11, 11.08)),
        lambda: (uniform(-0.001, 0.001), uniform(-0.001, 0.001)),
        lambda: (uniform(-17, -16.98), rng.choice([-1, 1]) * uniform(179.99, 180)),
        lambda: (uniform(89.98, 90), uniform(-180, 180)),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


@pytest.fixture(scope="module")
def nodes():
    rng = random.Random(4)
    chain_positions = [(10 + 0.004 * step, 20) for step in range(200)]
    positions = generate_random_positions(rng, 600) + [(0, 0)] * 50 + chain_positions
    node_ids = rng.sample(range(-1000, 1000), len(positions))
    return [
        make_node(n, *position, active=position in chain_positions or n % 5 > 0)
        for n, position in zip(node_ids, positions)
    ]


@pytest.fixture(scope="module")
def stations():
    positions = generate_random_positions(random.Random(5), 150) + [
        (10, 20),
        (10, 20),
        (-90, 0),
    ]
    return [make_station(500 - n, *position) for n, position in enumerate(positions)]


@pytest.fixture(
    params=[neighbours.MAX_TILE_POSITIONS, 100], ids=["whole tiles", "split tiles"]
)
def tile_limit(request, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_TILE_POSITIONS", request.param)


def test_nearest_station_matches_brute_force_worldwide(nodes, stations):
    station_without_lon = make_station(0) | {"lon": None}
    actual = spatial.nearest_station(
        **tables(nodes=nodes, stations=[*stations, station_without_lon])
    )
    station_ids = [row["station_id"] for row in stations]
    distance_matrix = haversine_distances(nodes, stations).round(6)
    expected = {
        row["node_id"]: min(zip(distances, station_ids))
        for row, distances in zip(nodes, distance_matrix)
    }
    actual = collect_tuples(actual, "node_id", "distance_m", "station_id")
    assert len(actual) == len(nodes)
    for node_id, *nearest in actual:
        assert nearest == pytest.approx(expected[node_id], abs=1e-5)


def test_nearest_station_breaks_ties_by_id_and_returns_nulls_without_stations():
    nodes = table("nodes", [make_node(1, 46, 11.1)])
    stations = table("stations", [make_station(2, 46, 11.0), make_station(1, 46, 11.2)])
    assert collect_tuples(spatial.nearest_station(nodes, stations), "station_id") == [
        (1,)
    ]
    assert collect_tuples(spatial.nearest_station(nodes, stations.limit(0))) == [
        (1, "node-1", None, None, None)
    ]


def test_site_clusters_match_connected_components(nodes, tile_limit):
    adjacency = haversine_distances(nodes, nodes) <= 500
    node_ids = site_ids = np.array([row["node_id"] for row in nodes])
    while not np.array_equal(
        site_ids,
        propagated_ids := np.where(adjacency, site_ids, site_ids.max()).min(axis=1),
    ):
        site_ids = propagated_ids
    expected = sorted(
        zip(node_ids, site_ids, (site_ids[:, None] == site_ids).sum(axis=1))
    )
    assert (
        collect_tuples(neighbours.node_site_clusters(table("nodes", nodes))) == expected
    )


def test_hop_counts_match_breadth_first_search(nodes, stations, tile_limit):
    active_nodes = [row for row in nodes if row["active"]]
    adjacency = haversine_distances(active_nodes, active_nodes) <= 500
    station_ids = np.array([row["station_id"] for row in stations])
    candidate_ids = np.where(
        haversine_distances(active_nodes, stations) <= 100, station_ids, np.inf
    ).min(axis=1)
    expected, hops = {}, 0
    while frontier := [
        index
        for index in np.flatnonzero(candidate_ids < np.inf)
        if index not in expected
    ]:
        expected |= {index: (hops, candidate_ids[index]) for index in frontier}
        candidate_ids, hops = (
            np.where(adjacency[:, frontier], candidate_ids[frontier], np.inf).min(
                axis=1
            ),
            hops + 1,
        )
    assert hops == 200
    assert collect_tuples(
        neighbours.calibration_hops(**tables(nodes=nodes, stations=stations))
    ) == sorted(
        (row["node_id"], *expected.get(index, (None, None)))
        for index, row in enumerate(active_nodes)
    )


def test_hops_propagate_across_many_tiles():
    chain_nodes = [make_node(step, lat=0.004 * step, lon=0) for step in range(2400)]
    result_df = neighbours.calibration_hops(
        **tables(nodes=chain_nodes, stations=[make_station(1, 0, 0)])
    )
    assert collect_tuples(result_df) == [(step, step, 1) for step in range(2400)]


def test_chain_propagation_passes_stay_bounded_near_dense_cluster(monkeypatch):
    chain_nodes = [
        make_node(step, lat=0.01 + 0.004 * step, lon=0.01) for step in range(60)
    ]
    dense_nodes = [
        make_node(1000 + n, lat=0.01 + 0.0001 * (n // 50), lon=0.02 + 0.0001 * (n % 50))
        for n in range(2500)
    ]
    passes, original_spread = [], neighbours._spread
    monkeypatch.setattr(
        neighbours,
        "_spread",
        lambda *args, step: passes.append(1) or original_spread(*args, step),
    )
    result_df = neighbours.calibration_hops(
        **tables(
            nodes=chain_nodes + dense_nodes, stations=[make_station(1, 0.01, 0.01)]
        )
    )
    assert collect_tuples(result_df.dropna()) == [(step, step, 1) for step in range(60)]
    assert len(passes) <= neighbours.TILE_LEVELS + 2
    passes.clear()
    sites_df = neighbours.node_site_clusters(table("nodes", chain_nodes + dense_nodes))
    assert (collect_tuples(sites_df.drop("node_id").distinct()), len(passes)) == (
        [(0, 60), (1000, 2500)],
        1,
    )


def test_interpolation_counts_every_station_row_and_clamps_to_minimum_distance():
    stations = [
        make_station(1),
        make_station(2, station="station-1"),
        make_station(3, 46.0001),
        make_station(4, 47),
    ]
    values = [("station-1", 10), ("station-3", 40), ("station-4", 1000)]
    measurements = [(name, "NO2", timestamp_at(), value) for name, value in values] + [
        ("station-1", "NO2", timestamp_at(1), -1)
    ]
    weight = haversine_distances([make_node(1)], [stations[2]])[0, 0] ** -2
    inputs = tables(nodes=[make_node(1)], stations=stations, measurements=measurements)
    result_df = spatial.interpolate_at_nodes(**inputs)
    assert collect_tuples(result_df) == [
        (1, timestamp_at(), 3, pytest.approx((20 + 40 * weight) / (2 + weight)))
    ]

"""Test models against NumPy reference results, known ground truth and held-out data."""

import json
from datetime import UTC, datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger import Store
from airledger.models import (
    baselines,
    calibration,
    components,
    faults,
    profiles,
    response,
)
from airledger.models.no2 import build_no2_labels
from airledger.operators.neighbours import NEIGHBOUR_M, calibration_hops
from airledger.operators.spatial import join_within_distance
from airledger.plans import modelling
from tests.builders import (
    timestamp_at,
    make_df,
    make_node,
    make_packet,
    make_reading,
    collect_dicts,
    make_sensor,
    make_station,
    table,
    tables,
    collect_tuples,
)

CUTOFF = datetime(2024, 3, 28, tzinfo=UTC)
NO2_INPUT = ("packets", "readings", "sensors", "nodes", "stations", "measurements")


def reference_sigma_clip(values):
    retained, n_rounds = values, 0
    while True:
        mean = Fraction(sum(retained), len(retained))
        variance = sum((value - mean) ** 2 for value in retained) / max(
            len(retained) - 1, 1
        )
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if inliers == retained:
            return (
                len(values),
                len(retained),
                n_rounds,
                pytest.approx(float(mean)),
                min(retained),
                max(retained),
            )
        retained, n_rounds = inliers, n_rounds + 1


@pytest.mark.parametrize("limit", [1000, 1], ids=["in tasks", "across the cluster"])
def test_sigma_clipping_matches_exact_arithmetic(limit):
    exactly_three_sigma = [10**9 - 1, *[10**9] * 17, 10**9 + 1]
    one_outlier_per_round = [*range(100, 140), 10**3, 10**5, 10**7, 10**9]
    groups = [[7], [10**17 + 1] * 30, [0] * 10 + [5], [0] * 9 + [5]]
    groups += [exactly_three_sigma, one_outlier_per_round]
    readings = [
        make_reading(n, sensor_id, r2)
        for sensor_id, group in enumerate(groups)
        for n, r2 in enumerate(group)
    ]
    result_df = baselines.clipped_sensor_baseline(
        table("readings", readings), max_local_values=limit
    )
    assert collect_tuples(result_df) == [
        (sensor_id, *reference_sigma_clip(group))
        for sensor_id, group in enumerate(groups)
    ]


def test_calibration_matches_least_squares_including_degenerate_inputs():
    rng = np.random.default_rng(9)
    no2 = rng.integers(5, 80, 30)
    t = rng.uniform(0, 25, 30)
    resistance = (1e6 * no2**0.5 * rng.uniform(0.9, 1.1, 30)).astype(int)
    cases = {
        1: (resistance, t, rng.uniform(30, 90, 30)),
        2: (np.full(30, 640_000_000), t, 90 - 2 * t),
        3: (np.full(30, 1), np.full(30, 0.1), np.zeros(30)),
        4: (resistance, np.where(np.arange(30) < 11, t, np.nan), t),
    }
    rows = [
        (n * 100 + hour, n, hour, *values)
        for n in cases
        for hour, values in enumerate(zip(*cases[n]))
    ]
    inputs = tables(
        readings=[
            make_reading(packet_id, n, int(r2)) for packet_id, n, _, r2, _, _ in rows
        ],
        packets=[
            make_packet(packet_id, n, timestamp_at(hour), t=t, rh=rh)
            for packet_id, n, hour, _, t, rh in rows
        ],
        nodes=[make_node(n) for n in cases],
        stations=[make_station(1)],
        measurements=[
            ("station-1", "NO2", timestamp_at(hour + 1), int(value))
            for hour, value in enumerate(no2)
        ],
    )
    fits = collect_tuples(calibration.fit_sensor_calibration(**inputs))
    assert [fit[:3] for fit in fits] == [(1, 1, 30), (2, 2, 30), (3, 3, 30)]
    for node_id, _, _, *coefficients, rmse in fits:
        design = np.column_stack(
            [np.ones(30), np.log(cases[node_id][0]), *cases[node_id][1:]]
        )
        expected_coefficients = np.linalg.lstsq(design, no2)[0]
        assert design @ coefficients == pytest.approx(design @ expected_coefficients)
        assert rmse == pytest.approx(
            np.sqrt(np.mean((design @ expected_coefficients - no2) ** 2))
        )


def huber_loss(x, y, intercept, exponent):
    abs_residuals = np.abs(y - intercept - exponent * x)
    return np.where(
        abs_residuals <= 0.1, abs_residuals**2 / 2, 0.1 * (abs_residuals - 0.05)
    ).mean()


def minimize_convex(objective):
    """Return the minimum value of a convex function on [-100, 100] using ternary search."""
    low, high = -100.0, 100.0
    for _ in range(70):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (low, right) if objective(left) < objective(right) else (left, high)
    return objective(low)


@pytest.mark.parametrize("limit", [1000, 25], ids=["in tasks", "across the cluster"])
def test_huber_fit_minimizes_loss(limit):
    rng = np.random.default_rng(10)
    x = rng.uniform(1, 5, 40)
    y_with_outliers = (
        15 - 0.5 * x + rng.normal(0, 0.02, 40) + 5 * (np.arange(40) % 8 == 0)
    )
    cases = {
        1: (x, y_with_outliers),
        2: (x, np.full(40, 20.0)),
        3: (np.full(40, 3.3), y_with_outliers + 0.5 * x),
        4: (x[:20], rng.normal(15, 3, 20)),
        5: (x[:11], y_with_outliers[:11]),
    }
    points = [(1, n, *point) for n, case in cases.items() for point in zip(*case)]
    points = make_df("node_id int, sensor_id int, x double, y double", points)
    fits = collect_tuples(response.fit_huber_lines(points, limit))
    assert [fit[1:3] for fit in fits] == [(1, 40), (2, 40), (3, 40), (4, 20)]
    assert fits[0][4] == pytest.approx(-0.5, abs=0.02)
    for _, n, _, intercept, exponent, loss in fits:
        assert loss == pytest.approx(huber_loss(*cases[n], intercept, exponent))
        min_loss = minimize_convex(
            lambda slope: minimize_convex(
                lambda offset: huber_loss(*cases[n], offset, slope)
            )
        )
        assert loss <= 1.0001 * min_loss + 1e-9


def test_local_and_distributed_fits_agree_on_non_unique_optimum():
    y_values_by_x = {1.0: [0, 0, 0, 4, 4, 4], 2.0: [1, 1, 1, 1, 12, 12, 12, 30]}
    points = [(1, 1, x, float(y)) for x, ys in y_values_by_x.items() for y in ys]
    points = make_df("node_id int, sensor_id int, x double, y double", points)
    [local_fit], [distributed_fit] = (
        collect_tuples(response.fit_huber_lines(points, limit)) for limit in (100, 0)
    )
    assert distributed_fit == pytest.approx(local_fit)


def test_principal_components_match_numpy_on_complete_samples():
    rng = np.random.default_rng(11)
    samples = np.exp(
        rng.normal(0, 0.2, (25, 3)) @ rng.normal(0, 1, (3, 3)) + 14
    ).astype(int)
    samples[0, 1] = 0
    arrays = {
        1: samples,
        2: np.full((25, 3), 640_000_000),
        3: samples[:, :2],
        4: samples[:20],
    }
    inputs = tables(
        readings=[
            make_reading(100 * n + row, 10 * n + slot, int(r2))
            for n, array in arrays.items()
            for (row, slot), r2 in np.ndenumerate(array)
        ]
        + [make_reading(101, 19), make_reading(101, 20)],
        packets=[make_packet(100 * n + row, n) for n in arrays for row in range(25)],
        sensors=[make_sensor(10 * n + slot, n) for n in arrays for slot in range(4)]
        + [make_sensor(19, active=None)],
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(np.log(samples[1:]).T))
    actual = collect_tuples(components.sensor_array_components(**inputs))
    assert [row[:4] for row in actual] == [(1, 1, 3, 24), (1, 2, 3, 24)]
    for _, rank, _, _, explained_variance_ratio, loadings in actual:
        assert explained_variance_ratio == pytest.approx(
            eigenvalues[-rank] / eigenvalues.sum()
        )
        assert abs(eigenvectors[:, -rank] @ loadings) == pytest.approx(1)


def make_colocated_node_tables(nodes, no2):
    """Build tables where one sensor per node tracks 24 hours of NO2 and a station measures the first 16."""
    node_hours = [
        (100 * row["node_id"] + hour, row["node_id"], hour)
        for row in nodes
        for hour in range(24)
    ]
    resistance = {
        packet_id: int(np.exp(12 + n % 21 / 4 + (-1) ** n * no2[hour] / 50))
        for packet_id, n, hour in node_hours
    }
    return tables(
        readings=[
            make_reading(packet_id, n, resistance[packet_id])
            for packet_id, n, _ in node_hours
        ],
        packets=[
            make_packet(
                packet_id, n, timestamp_at(hour), t=packet_id % 7, attrs='{"RH": 50}'
            )
            for packet_id, n, hour in node_hours
        ],
        sensors=[make_sensor(row["node_id"], row["node_id"]) for row in nodes],
        nodes=nodes,
        stations=[make_station(1)],
        measurements=[
            ("station-1", "NO2", timestamp_at(hour + 1), int(no2[hour]))
            for hour in range(16)
        ],
    )


def test_calibration_propagates_only_to_connected_nodes():
    no2 = np.random.default_rng(12).integers(10, 80, 24)
    nodes = [make_node(n, lat=46 + 0.004 * n) for n in (*range(15), 20)]
    calibrations_df, concentrations_df = calibration.transfer_calibrations(
        **make_colocated_node_tables(nodes, no2)
    )
    assert collect_tuples(calibrations_df, "node_id", "hops") == [
        *((n, n) for n in range(15)),
        (20, None),
    ]
    chain_end_df = calibration.node_concentrations(concentrations_df).where(
        "node_id = 14"
    )
    assert [
        value for _, value in collect_tuples(chain_end_df, "ts", "no2")
    ] == pytest.approx(no2, abs=0.01)


def test_calibration_hop_joins_location_groups_and_prunes_distant_nodes(monkeypatch):
    dense_nodes = [
        make_node(n, 46 + 0.0001 * (n // 20), 11 + 0.0001 * (n % 20))
        for n in range(400)
    ]
    row_counts = []
    original_estimates = calibration._neighbour_estimates

    def spy_neighbour_estimates(pending_df, links_df, estimates_df):
        row_counts.append((links_df.count(), pending_df.where("node_id = 999").count()))
        return original_estimates(pending_df, links_df, estimates_df)

    monkeypatch.setattr(calibration, "_neighbour_estimates", spy_neighbour_estimates)
    inputs = make_colocated_node_tables(
        [*dense_nodes, make_node(999, 40, 5)],
        np.random.default_rng(12).integers(10, 80, 24),
    )
    calibrations_df, _ = calibration.transfer_calibrations(**inputs)
    assert collect_tuples(calibrations_df, "count(hops)", "max(hops)") == [(400, 1)]
    assert all(
        n_links < len(dense_nodes) and n_distant == 0
        for n_links, n_distant in row_counts
    )


def test_hop_counts_from_dense_site_are_exact_near_distance_threshold():
    dense_nodes = [
        make_node(n, 46 + 0.0001 * (n // 3), 11 + 0.0001 * (n % 3)) for n in range(21)
    ]
    chain_nodes = [
        make_node(30 + n, lat, 11)
        for n, lat in enumerate([46.0047, 46.0088, 46.0093, 46.0139])
    ]
    inputs = make_colocated_node_tables(
        [*dense_nodes, *chain_nodes], np.random.default_rng(12).integers(10, 80, 24)
    )
    calibrations_df, _ = calibration.transfer_calibrations(**inputs)
    expected = collect_tuples(
        calibration_hops(inputs["nodes"], inputs["stations"]), "node_id", "hops"
    )
    assert expected[-4:] == [(30, 1), (31, 2), (32, 3), (33, None)]
    assert collect_tuples(calibrations_df, "node_id", "hops") == expected


def test_neighbour_links_cover_only_in_range_pairs_exactly_once():
    offsets = np.random.default_rng(14).integers(0, 80, (300, 2)).tolist()
    node_rows = [
        make_node(n, 46 + north / 10_000, 11 + east / 10_000)
        for n, (north, east) in enumerate(offsets)
    ]
    nodes = tables(nodes=node_rows)["nodes"].select("node_id", "lat", "lon")
    location_groups_df = calibration._assign_spots(
        nodes, calibration.SPOT_SHARE * NEIGHBOUR_M
    )
    links_df = calibration._find_neighbour_links(location_groups_df, NEIGHBOUR_M)
    discs_df = location_groups_df.select("node_id", calibration._explode_discs())
    covered_pairs_df = links_df.join(discs_df.toDF("node_id", "taker"), "taker").join(
        discs_df.toDF("other", "giver"), "giver"
    )
    expected_df = join_within_distance(
        nodes, nodes.withColumnRenamed("node_id", "other"), NEIGHBOUR_M
    )
    assert collect_tuples(covered_pairs_df, "node_id", "other") == collect_tuples(
        expected_df, "node_id", "other"
    )
    assert links_df.count() < expected_df.count() / 2


def test_calibrated_nodes_beat_mean_baseline_on_held_out_hours(export):
    inputs = export.tables(*NO2_INPUT)
    train_df = inputs["measurements"].where(F.col("ts") <= CUTOFF)
    _, concentrations_df = calibration.transfer_calibrations(
        **inputs | {"measurements": train_df}
    )
    estimates_df = calibration.node_concentrations(concentrations_df)
    labels_df = build_no2_labels(
        estimates_df, **export.tables(*NO2_INPUT[3:]), test_from=CUTOFF
    ).where("split = 'test'")
    [(rmse, baseline_rmse)] = collect_tuples(
        estimates_df.join(labels_df, ["node_id", "ts"]),
        "sqrt(avg(pow(no2 - actual, 2)))",
        "stddev(actual)",
    )
    assert rmse <= 0.5 * baseline_rmse


def test_injected_faults_rank_first_and_ambient_trend_is_not_flagged_as_drift():
    rng = np.random.default_rng(13)
    hours = np.arange(0, 48, 1 / 6)
    ambient = 0.2 * np.cos(hours * np.pi / 6)
    injected_faults = {
        "noisy": ambient + rng.normal(0, 0.3, len(hours)),
        "drifting": ambient + hours / 24,
        "unresponsive": 0 * ambient,
        "stuck": np.where(hours < 40, ambient, 99),
    }
    rising_ambient = ambient + hours / 24
    signals = [
        *injected_faults.values(),
        rising_ambient,
        *(ambient * rng.uniform(0.8, 1.2) for _ in range(29)),
    ]
    readings, packets = [], []
    for sensor_id, signal in enumerate(signals):
        resistance = np.exp(
            12 + sensor_id / 9 + signal + rng.normal(0, 0.01, len(hours))
        ).clip(max=6.4e8)
        iaq = 50 * np.exp(rising_ambient if signal is rising_ambient else ambient)
        for n, hour in enumerate(hours):
            sensor_ts = timestamp_at(hour if n else -470_000)
            attrs = json.dumps({"IAQ": iaq[n], "T": 20, "RH": 50})
            readings.append(make_reading(len(packets), sensor_id, int(resistance[n])))
            packets.append(
                make_packet(
                    len(packets),
                    sensor_id,
                    sensor_ts,
                    insert_ts=timestamp_at(hour),
                    attrs=attrs,
                )
            )
    sensors = [
        make_sensor(n, n, description="rare" if n == 1 else "ZnO_lot01")
        for n in range(len(signals))
    ]
    result_df = faults.detect_faulty_sensors(
        **tables(readings=readings, packets=packets, sensors=sensors)
    )
    ranking = [
        (row["rank"], row["sensor_id"], row["fault"])
        for row in collect_dicts(result_df)
    ]
    assert sorted(row[1:] for row in ranking[:4]) == list(enumerate(injected_faults))
    assert [(rank, fault) for rank, _, fault in ranking[4:]] == [
        (rank, None) for rank in range(5, 35)
    ]


def test_sensor_missing_readings_on_reporting_node_is_flagged_silent():
    inputs = tables(
        sensors=[make_sensor(n) for n in range(12)] + [make_sensor(99, node_id=2)],
        packets=[make_packet(hour, ts=timestamp_at(hour)) for hour in range(10)],
        readings=[
            make_reading(hour, n, 100 + hour)
            for n in range(1, 12)
            for hour in range(5 if n == 1 else 10)
        ],
    )
    ranking = collect_tuples(
        faults.detect_faulty_sensors(**inputs),
        "rank",
        "sensor_id",
        "n_readings",
        "fault",
    )
    assert ranking[:3] == [(1, 0, 0, "silent"), (2, 1, 5, "silent"), (3, 2, 10, None)]
    assert ranking[-1] == (13, 99, 0, None)


def test_daily_profiles_form_compact_clusters(export):
    rows = collect_dicts(profiles.cluster_daily_profiles(export["measurements"]))
    profile_vectors, clusters = (
        np.array([row[name] for row in rows]) for name in ("profile", "cluster")
    )
    centroids = np.array(
        [profile_vectors[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profile_vectors[:, None] - centroids, axis=2)
    assert profile_vectors.mean(axis=1) == pytest.approx(1)
    assert [row["distance"] for row in rows] == pytest.approx(distances.min(axis=1))
    assert (distances.min(axis=1) ** 2).sum() <= 0.3 * (
        (profile_vectors - profile_vectors.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("peaks", [[], [1], [1, 1], [1, 2, 3, 3], [1] * 50 + [2, 3, 4]])
def test_clustering_is_exact_with_at_most_k_distinct_profiles(peaks):
    rows = [
        (str(n), "O3", timestamp_at(hour), 5 + (hour == peak_hour))
        for n, peak_hour in enumerate(peaks)
        for hour in range(72)
    ]
    rows += [("all zero", "O3", timestamp_at(hour), 0) for hour in range(72)]
    rows += [("an hour short", "O3", timestamp_at(hour), 5) for hour in range(71)]
    result_df = profiles.cluster_daily_profiles(table("measurements", rows))
    assert collect_tuples(result_df, "round(distance, 9)") == [(0,)] * len(peaks)


def test_forecast_beats_mean_baseline_without_data_leakage(store, export):
    measurements = export["measurements"]
    is_future = F.col("ts") > CUTOFF
    modelling.forecast_pollutants(store, measurements, CUTOFF)
    forecasts_df = store.read(modelling.FORECASTS)
    means_df = (
        measurements.where(~is_future)
        .where("value >= 0")
        .groupBy("station", "pollutant")
        .avg("value")
    )
    [(baseline_mae,)] = collect_tuples(
        forecasts_df.join(means_df, ["station", "pollutant"]),
        "avg(abs(actual - `avg(value)`))",
    )
    assert store.note(modelling.FORECAST_ERROR)["mae"] <= 0.7 * baseline_mae

    history_only_forecasts_df = profiles.forecast_pollutants(
        measurements.where(~is_future), CUTOFF
    )
    assert [
        row[-1] for row in collect_tuples(history_only_forecasts_df)
    ] == pytest.approx([row[-1] for row in collect_tuples(forecasts_df)])


def test_forecast_handles_stale_sparse_and_all_zero_history():
    rows = [
        ("ancient noons", "O3", timestamp_at(-400_000 - 24 * day), 8)
        for day in range(72)
    ]
    rows += [("zero", "O3", timestamp_at(-hour), 0) for hour in range(72)]
    rows += [("too short", "O3", timestamp_at(-hour), 5) for hour in range(71)]
    result_df = profiles.forecast_pollutants(
        table("measurements", rows), timestamp_at()
    )
    assert collect_tuples(result_df, "round(predicted, 6)") == [(0,)] * 24 + [(8,)] * 24


def test_no2_model_is_saved_and_beats_mean_baseline_without_data_leakage(store, export):
    inputs = export.tables(*NO2_INPUT)
    modelling.train_no2_model(store, **inputs, test_from=CUTOFF)
    estimates_pdf = (
        store.read(modelling.NO2_ESTIMATES).orderBy("node_id", "ts").toPandas()
    )
    train_pdf, test_pdf = (
        estimates_pdf[estimates_pdf.split == split] for split in ("train", "test")
    )
    baseline_rmse = np.sqrt(((test_pdf.actual - train_pdf.actual.mean()) ** 2).mean())
    assert store.note(modelling.NO2_TEST_ERROR)["n_rows"] == len(test_pdf) >= 100
    assert store.note(modelling.NO2_TEST_ERROR)["rmse"] <= 0.5 * baseline_rmse

    rescored_df = modelling.estimate_no2(
        Store(store.spark, store.root), **export.tables(*NO2_INPUT[:3])
    )
    assert [row[-1] for row in collect_tuples(rescored_df)] == pytest.approx(
        list(estimates_pdf.predicted)
    )

    is_training_label = (F.col("ts") <= CUTOFF) & (F.col("pollutant") == "NO2")
    perturbed_df = inputs["measurements"].withColumn(
        "value", F.when(is_training_label, F.col("value")).otherwise(999)
    )
    modelling.train_no2_model(
        store, **inputs | {"measurements": perturbed_df}, test_from=CUTOFF
    )
    retrained_estimates = collect_tuples(store.read(modelling.NO2_ESTIMATES))
    assert [row[-1] for row in retrained_estimates] == pytest.approx(
        list(estimates_pdf.predicted)
    )


@pytest.mark.parametrize("n_labels", [0, 1])
def test_no2_predictions_are_finite_with_invalid_features_and_few_labels(
    store, n_labels
):
    inputs = tables(
        packets=[
            make_packet(1, t=float("nan"), attrs='{"IAQ": 1e14}'),
            make_packet(2, 9, rh=float("inf"), attrs="["),
        ],
        readings=[make_reading(1, r2=0), make_reading(2, 7)],
        sensors=[make_sensor(1)],
        nodes=[make_node(1)],
        stations=[make_station(1)],
        measurements=[("station-1", "NO2", timestamp_at(1), 20)] * n_labels,
    )
    modelling.train_no2_model(store, **inputs, test_from=CUTOFF)
    assert (
        collect_tuples(store.read(modelling.NO2_ESTIMATES), "predicted")
        == [(20.0 * n_labels,)] * 2
    )

"""Principal component analysis (PCA) to measure the independent signal in each node's sensor array."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.reports import join_packet_times
from airledger.scratch import checkpoint_lookup_table

MIN_SENSORS = 3
MIN_SAMPLES = 20
N_COMPONENTS = 2

COMPONENT_SCHEMA = (
    "node_id bigint, component int, n_sensors bigint, n_samples bigint, variance_share double,"
    " loadings array<double>"
)


def sensor_array_components(
    readings: DataFrame, packets: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Compute the top two principal components of the log resistances of each node's active sensors.

    A sample is a packet with a positive reading from every sensor, ignoring sensors that never report one.
    Spark aggregates the lower triangle of each node's covariance matrix, and only that is passed to NumPy.
    """
    valid_readings = join_packet_times(readings.where("r2 > 0"), packets).join(
        sensors.where("active"), ["sensor_id", "node_id"], "left_semi"
    )
    eligible_nodes = (
        valid_readings.groupBy("node_id", "sensor_id")
        .count()
        .groupBy("node_id")
        .agg(F.expr("count(*) as n_sensors"), F.expr("min(count) as most_samples"))
        .where(f"n_sensors >= {MIN_SENSORS} and most_samples >= {MIN_SAMPLES}")
    )
    samples = (
        valid_readings.join(checkpoint_lookup_table(eligible_nodes), "node_id")
        .groupBy("packet_id", "node_id", "n_sensors")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(sensor_id, ln(r2) as log_r2))).log_r2 as sample"
            )
        )
        .where("size(sample) = n_sensors")
    )
    covariances = (
        samples.selectExpr("*", "posexplode(sample) as (row, a)")
        .selectExpr("*", "posexplode(slice(sample, 1, row + 1)) as (column, b)")
        .groupBy("node_id", "n_sensors", "row", "column")
        .agg(F.expr("count(*) as n_samples"), F.expr("covar_pop(a, b) as entry"))
        .where(f"n_samples >= {MIN_SAMPLES}")
        .groupBy("node_id", "n_sensors", "n_samples")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(row, column, entry))).entry as entries"
            )
        )
    )
    return covariances.mapInPandas(_compute_principal_components, COMPONENT_SCHEMA)


def _compute_principal_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for node_id, n_sensors, n_samples, entries in batch.itertuples(index=False):
            covariance = np.zeros((n_sensors, n_sensors))
            covariance[np.tril_indices(n_sensors)] = entries
            if (total_variance := covariance.trace()) > 0:
                eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="L")
                variance_ratios = np.clip(eigenvalues / total_variance, 0, 1)
                rows += [
                    (
                        node_id,
                        rank,
                        n_sensors,
                        n_samples,
                        variance_ratios[-rank],
                        eigenvectors[:, -rank],
                    )
                    for rank in range(1, N_COMPONENTS + 1)
                ]
        if rows:
            yield pd.DataFrame(rows)

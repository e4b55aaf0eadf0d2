"""Jobs that train models and persist them to a store with their predictions and error metrics."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.models import calibration, profiles
from airledger.models.no2 import (
    NODE_HOUR_KEY,
    HourlyTelemetry,
    No2Model,
    build_no2_labels,
)
from airledger.scratch import checkpoint, checkpoint_with_metrics
from airledger.store import MetadataEntry, Store, replace
from airledger.tables import Table

logger = logging.getLogger(__name__)

NO2_ESTIMATES = Table(
    "no2_estimates",
    {
        "node_id": "bigint",
        "ts": "timestamp",
        "split": "string",
        "actual": "bigint",
        "predicted": "double",
    },
)

FORECASTS = Table(
    "forecasts",
    {
        "station": "string",
        "pollutant": "string",
        "ts": "timestamp",
        "actual": "bigint",
        "predicted": "double",
    },
)

CALIBRATIONS = Table(
    "calibrations",
    {
        "node_id": "bigint",
        "sensor_id": "bigint",
        "hops": "int",
        "n_hours": "bigint",
        **dict.fromkeys(
            ["intercept", *calibration.TERMS, "rmse", "uncertainty"], "double"
        ),
    },
)

CONCENTRATIONS = Table(
    "concentrations",
    {
        "node_id": "bigint",
        "sensor_id": "bigint",
        "ts": "timestamp",
        "no2": "double",
        "uncertainty": "double",
        "hops": "int",
    },
)

# Metadata keys for each model's error metrics on held-out data.
NO2_TEST_ERROR = "no2_test_error"
FORECAST_ERROR = "forecast_error"


def train_no2_model(
    store: Store,
    packets: DataFrame,
    readings: DataFrame,
    sensors: DataFrame,
    nodes: DataFrame,
    stations: DataFrame,
    measurements: DataFrame,
    test_from: datetime,
) -> None:
    """Train the NO2 model on the hours before `test_from`; save the model, predictions and test metrics."""
    telemetry = HourlyTelemetry.of(packets, readings, sensors)
    labels = checkpoint(
        build_no2_labels(telemetry.ambient, nodes, stations, measurements, test_from)
    )
    model = No2Model.train(telemetry, labels.filter("split = 'train'"))
    predictions = (
        model.predict(telemetry)
        .join(labels, NODE_HOUR_KEY, "left")
        .fillna({"split": "unlabelled"})
    )
    predictions, metrics_entry = _evaluate_predictions(
        predictions, "split = 'test'", NO2_TEST_ERROR
    )
    store.commit(*model.saving(), replace(NO2_ESTIMATES, predictions), metrics_entry)


def estimate_no2(
    store: Store, packets: DataFrame, readings: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Score telemetry with the model saved in a store, without retraining."""
    return No2Model.load(store).predict(HourlyTelemetry.of(packets, readings, sensors))


def forecast_pollutants(
    store: Store, measurements: DataFrame, cutoff: datetime
) -> None:
    """Save the forecast for the day after `cutoff`, with error metrics where actuals are available."""
    forecasts = profiles.forecast_pollutants(measurements, cutoff)
    forecasts, metrics_entry = _evaluate_predictions(
        forecasts, "actual is not null", FORECAST_ERROR
    )
    store.commit(replace(FORECASTS, forecasts), metrics_entry)


def transfer_calibrations(
    store: Store,
    readings: DataFrame,
    packets: DataFrame,
    sensors: DataFrame,
    nodes: DataFrame,
    stations: DataFrame,
    measurements: DataFrame,
) -> None:
    """Save the `calibrations` propagated from the stations and the resulting `concentrations`."""
    calibrations, concentrations = calibration.transfer_calibrations(
        readings, packets, sensors, nodes, stations, measurements
    )
    store.commit(
        replace(CALIBRATIONS, calibrations), replace(CONCENTRATIONS, concentrations)
    )


def _evaluate_predictions(
    predictions: DataFrame, holdout_condition: str, metadata_key: str
) -> tuple[DataFrame, MetadataEntry]:
    """Log holdout error metrics; return the checkpointed predictions and the metrics as a metadata entry."""
    error_expr = f"if({holdout_condition}, predicted - actual, null)"
    predictions, metrics = checkpoint_with_metrics(
        predictions,
        n_rows=F.expr(f"count({error_expr})"),
        mae=F.expr(f"avg(abs({error_expr}))"),
        rmse=F.expr(f"sqrt(avg(pow({error_expr}, 2)))"),
    )
    logger.info("%s: %s", metadata_key, metrics)
    return predictions, MetadataEntry(metadata_key, metrics)

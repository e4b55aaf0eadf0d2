"""Fleet-wide hourly NO2 model, trained on nodes colocated with stations and applied to every node.

The model is a ridge regression on a node's ambient values, the time of day and its sensor array.
Elements differ in baseline resistance and in the sign of their response, so the array is reduced to
one signal: the mean of each sensor's deviation from its baseline times its material's response.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.elements import extract_material
from airledger.functions.times import hour_start
from airledger.operators.colocation import MIN_HOURS, get_official_hours
from airledger.operators.reports import join_packet_times, with_ambient
from airledger.operators.spatial import find_colocated_stations
from airledger.scratch import checkpoint, checkpoint_with_metrics
from airledger.store import Change, MetadataEntry, Store, replace
from airledger.tables import Table

NODE_HOUR_KEY = ["node_id", "ts"]

# Ambient values outside these ranges indicate device faults and are treated as missing.
PLAUSIBLE_RANGES = {
    "iaq": (0, 1000),
    "voc": (0, 100),
    "co2": (0, 10_000),
    "g": (1, 1_000_000),
    "t": (-60, 70),
    "rh": (0, 100),
}

# SQL expression for each node-hour feature. The sensor array matters more when IAQ is missing.
FEATURES = {
    "iaq": "iaq",
    "voc": "voc",
    "co2": "co2",
    "log_g": "ln(g)",
    "t": "t",
    "rh": "rh",
    "array": "signal",
    "array_without_iaq": "if(iaq is null, signal, 0)",
    "hour_sin": "sin(hour(ts) * pi() / 12)",
    "hour_cos": "cos(hour(ts) * pi() / 12)",
    "rush_sin": "sin(hour(ts) * pi() / 6)",
    "rush_cos": "cos(hour(ts) * pi() / 6)",
}

# Larger deviations from a sensor's baseline log resistance indicate saturation, not a gas response.
MAX_DEVIATION = 1.0

RIDGE_PENALTY = 0.1

SENSOR_BASELINES = Table(
    "no2_sensor_baselines", {"sensor_id": "bigint", "baseline": "double"}
)
MATERIAL_RESPONSES = Table(
    "no2_material_responses", {"material": "string", "response": "double"}
)
REGRESSION_METADATA_KEY = "no2_regression"


@dataclass(frozen=True)
class HourlyTelemetry:
    """Hourly telemetry aggregates: `ambient` means per node and `log_r2` per sensor."""

    ambient: DataFrame
    resistances: DataFrame

    @classmethod
    def of(
        cls, packets: DataFrame, readings: DataFrame, sensors: DataFrame
    ) -> "HourlyTelemetry":
        """Aggregate stored telemetry by hour, checkpointing it so that reuse does not rescan the source."""
        hour = hour_start("sensor_ts").alias("ts")
        means = [
            F.expr(
                f"avg({name}) filter (where {name} between {low} and {high}) as {name}"
            )
            for name, (low, high) in PLAUSIBLE_RANGES.items()
        ]
        ambient = (
            with_ambient(packets, *PLAUSIBLE_RANGES)
            .groupBy("node_id", hour)
            .agg(*means)
        )
        resistances = (
            join_packet_times(readings.filter("r2 > 0"), packets)
            .groupBy("node_id", hour, "sensor_id")
            .agg(F.expr("avg(ln(r2)) as log_r2"))
            .join(
                sensors.select("sensor_id", extract_material().alias("material")),
                "sensor_id",
            )
        )
        return cls(checkpoint(ambient), checkpoint(resistances))

    def departures(self, baselines: DataFrame) -> DataFrame:
        """Return sensor hours with `departure`, the clipped deviation from the sensor's baseline."""
        deviation_sql = (
            f"least(greatest(log_r2 - baseline, -{MAX_DEVIATION}), {MAX_DEVIATION})"
        )
        return self.resistances.join(baselines, "sensor_id").withColumn(
            "departure", F.expr(deviation_sql)
        )

    def node_hours(self, baselines: DataFrame, responses: DataFrame) -> DataFrame:
        """Return the ambient means and sensor array `signal` per node and hour."""
        signals = (
            self.departures(baselines)
            .join(responses, "material")
            .groupBy(*NODE_HOUR_KEY)
            .agg(F.expr("avg(departure * response) as signal"))
        )
        return self.ambient.join(signals, NODE_HOUR_KEY, "left")


@dataclass(frozen=True)
class No2Model:
    """A trained NO2 model. `terms` holds each feature's weight and its training mean and range."""

    baselines: DataFrame
    responses: DataFrame
    intercept: float
    terms: dict[str, dict[str, float]]

    @classmethod
    def train(cls, telemetry: HourlyTelemetry, labels: DataFrame) -> "No2Model":
        """Train on node hours labelled with `actual` NO2. With no labels, the model predicts zero."""
        baselines = checkpoint(
            telemetry.resistances.groupBy("sensor_id").agg(
                F.avg("log_r2").alias("baseline")
            )
        )
        responses = checkpoint(
            telemetry.departures(baselines)
            .join(labels, NODE_HOUR_KEY)
            .groupBy("material")
            .agg(
                F.expr("count(*) as n"),
                F.expr(
                    "covar_pop(actual, departure) / (var_pop(departure) + 1e-4) as response"
                ),
            )
            .filter(f"n >= {MIN_HOURS}")
            .drop("n")
        )
        stat_exprs = {
            name: F.expr(f"array(avg({sql}), min({sql}), max({sql}))")
            for name, sql in FEATURES.items()
        }
        training_data, feature_stats = checkpoint_with_metrics(
            telemetry.node_hours(baselines, responses).join(labels, NODE_HOUR_KEY),
            **stat_exprs,
        )
        terms = {
            name: {"mean": mean, "low": low, "high": high}
            for name, (mean, low, high) in feature_stats.items()
            if mean is not None
        }
        if not terms:
            return cls(baselines, responses, 0.0, terms)
        features = array_to_vector(
            F.array(*(F.expr(_impute_and_clip_sql(*term)) for term in terms.items()))
        )
        regression = LinearRegression(
            labelCol="actual", regParam=RIDGE_PENALTY, solver="normal"
        )
        model = regression.fit(training_data.withColumn("features", features))
        for term, weight in zip(terms.values(), model.coefficients):
            term["weight"] = float(weight)
        return cls(baselines, responses, model.intercept, terms)

    @classmethod
    def load(cls, store: Store) -> "No2Model":
        """Load the most recently saved model from the store."""
        if (regression_params := store.note(REGRESSION_METADATA_KEY)) is None:
            raise LookupError(f"{store.root} holds no NO2 model")
        return cls(
            store.read(SENSOR_BASELINES),
            store.read(MATERIAL_RESPONSES),
            **regression_params,
        )

    def saving(self) -> list[Change | MetadataEntry]:
        """Return the changes to commit to a store to persist this model for `load`."""
        return [
            replace(SENSOR_BASELINES, self.baselines),
            replace(MATERIAL_RESPONSES, self.responses),
            MetadataEntry(
                REGRESSION_METADATA_KEY,
                {"intercept": self.intercept, "terms": self.terms},
            ),
        ]

    def predict(self, telemetry: HourlyTelemetry) -> DataFrame:
        """Return `predicted` NO2 per node and hour, ignoring sensors installed after training."""
        addends = [
            f"{term['weight']}d * {_impute_and_clip_sql(name, term)}"
            for name, term in self.terms.items()
        ]
        prediction_sql = (
            f"greatest({' + '.join([f'{self.intercept}d', *addends])}, 0) as predicted"
        )
        return telemetry.node_hours(self.baselines, self.responses).selectExpr(
            *NODE_HOUR_KEY, prediction_sql
        )


def build_no2_labels(
    node_hours: DataFrame,
    nodes: DataFrame,
    stations: DataFrame,
    measurements: DataFrame,
    test_from: datetime,
) -> DataFrame:
    """Label colocated node hours with `actual` NO2 and a time-based 'train'/'test' `split`."""
    official_no2 = get_official_hours(measurements.filter("pollutant = 'NO2'"))
    split = F.when(F.col("ts") < test_from, "train").otherwise("test")
    return (
        node_hours.join(find_colocated_stations(nodes, stations), "node_id")
        .join(official_no2, ["station", "ts"])
        .select(*NODE_HOUR_KEY, split.alias("split"), F.col("value").alias("actual"))
    )


def _impute_and_clip_sql(name: str, term: dict[str, float]) -> str:
    """Build SQL that fills a feature's nulls with its training mean and clips it to its training range."""
    imputed_sql = f"coalesce({FEATURES[name]}, {term['mean']}d)"
    return f"least(greatest({imputed_sql}, {term['low']}d), {term['high']}d)"

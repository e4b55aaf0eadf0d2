"""Statistics on the official measurements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import series
from airledger.sources.export import Export


def measurement_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ranges of consecutive missing hours in each series."""
    return series.measurement_gaps(Export(spark, sf_dir)["measurements"])


def fill_short_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly series with gaps of up to three hours interpolated."""
    return series.fill_short_gaps(Export(spark, sf_dir)["measurements"])


def latest_measurements(
    spark: SparkSession, sf_dir: str, last_day: date = date(2024, 4, 3)
) -> DataFrame:
    """Return the ten latest values from the past week for each series at the listed stations."""
    export = Export(spark, sf_dir)
    return series.latest_measurements(
        export["measurements"], export["stations"], last_day
    )


def daily_pollutant_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily statistics and the data capture rate for every series."""
    return series.daily_pollutant_stats(Export(spark, sf_dir)["measurements"])


def pm10_exceedance_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count days with mean PM10 above 50 per station and year, and find the longest consecutive run."""
    return series.pm10_exceedance_days(Export(spark, sf_dir)["measurements"])


def ozone_8h_daily_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each station's daily maximum of the eight-hour rolling mean of ozone."""
    return series.ozone_8h_daily_max(Export(spark, sf_dir)["measurements"])


def approx_pollutant_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate network-wide monthly percentiles of each pollutant."""
    return series.approx_pollutant_percentiles(Export(spark, sf_dir)["measurements"])

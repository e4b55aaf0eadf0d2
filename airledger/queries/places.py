"""Spatial and co-location queries on nodes and official stations."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import colocation, neighbours, spatial
from airledger.sources.export import Export

COLOCATION_TABLES = ("readings", "packets", "nodes", "stations", "measurements")


def nearest_station(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match every node to its nearest official station."""
    return spatial.nearest_station(**Export(spark, sf_dir).tables("nodes", "stations"))


def interpolate_no2_at_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interpolate hourly NO2 at every node from nearby stations."""
    tables = Export(spark, sf_dir).tables("nodes", "stations", "measurements")
    return spatial.interpolate_at_nodes(**tables).withColumnRenamed("estimate", "no2")


def node_site_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster nodes into sites: connected components of neighbours at most 500 metres apart."""
    return neighbours.node_site_clusters(Export(spark, sf_dir)["nodes"])


def calibration_hops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the hops from each active node to a station in the neighbour graph."""
    return neighbours.calibration_hops(
        **Export(spark, sf_dir).tables("nodes", "stations")
    )


def sensor_station_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join hourly sensor means to the measurements of the co-located station."""
    return colocation.sensor_station_hourly(
        **Export(spark, sf_dir).tables(*COLOCATION_TABLES)
    )


def element_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the sensitivity of each sensing element type to each pollutant."""
    tables = Export(spark, sf_dir).tables(*COLOCATION_TABLES, "sensors")
    return colocation.element_sensitivity(**tables)

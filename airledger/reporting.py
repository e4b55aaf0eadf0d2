"""Registry of the reports that can run against a store and landed input, keyed by name."""

import inspect
from typing import Any

from pyspark.sql import DataFrame

from airledger.models import (
    baselines,
    calibration,
    components,
    faults,
    profiles,
    response,
)
from airledger.operators import (
    bulletins,
    colocation,
    integrity,
    merging,
    neighbours,
    node_health,
    observations,
    reports,
    series,
    signals,
    spatial,
    traffic,
)
from airledger.store import Store
from airledger.tables import CORE_TABLES

REPORTS = {
    report.__name__: report
    for report in (
        reports.readings_detail,
        reports.readings_hourly,
        reports.readings_rollup,
        reports.node_hourly_wide,
        reports.active_sensor_status,
        integrity.find_orphans,
        node_health.node_outages,
        node_health.node_daily_coverage,
        node_health.packet_lateness,
        signals.stuck_sensor_runs,
        signals.reading_spikes,
        signals.smooth_sensor_signal,
        signals.sensor_baseline_drift,
        signals.twin_sensor_agreement,
        series.measurement_gaps,
        series.fill_short_gaps,
        series.latest_measurements,
        series.daily_pollutant_stats,
        series.pm10_exceedance_days,
        series.ozone_8h_daily_max,
        series.approx_pollutant_percentiles,
        spatial.nearest_station,
        spatial.interpolate_at_nodes,
        neighbours.node_site_clusters,
        neighbours.calibration_hops,
        colocation.sensor_station_hourly,
        colocation.element_sensitivity,
        baselines.approx_resistance_quantiles,
        baselines.clipped_sensor_baseline,
        calibration.fit_sensor_calibration,
        response.fit_robust_response_curve,
        components.sensor_array_components,
        faults.detect_faulty_sensors,
        profiles.cluster_daily_profiles,
        traffic.message_key_profile,
        traffic.approx_reporting_nodes,
        traffic.approx_heavy_senders,
        bulletins.clean_local_time,
        observations.observations_in_range,
        observations.observation_revisions,
        merging.feed_disagreements,
    )
}


def run_report(store: Store, name: str, **kwargs: Any) -> DataFrame:
    """Run the named report, passing it the store tables and `kwargs` that its signature accepts."""
    available = {key: value for key, value in kwargs.items() if value is not None}
    parameters = inspect.signature(REPORTS[name]).parameters
    for table in CORE_TABLES:
        if table.name in parameters and table.name in store.tables:
            available[table.name] = store.read(table)
    required = [
        key
        for key, parameter in parameters.items()
        if parameter.default is parameter.empty
    ]
    if missing := [key for key in required if key not in available]:
        raise ValueError(f"{name} needs {', '.join(missing)}")
    return REPORTS[name](
        **{key: available[key] for key in parameters if key in available}
    )

-- uses: sensor_station_hourly
select description, pollutant, count(*) as n_sensors, sum(n)::bigint as n_hours,
    avg(r) as mean_correlation, min(r) as min_correlation, max(r) as max_correlation
from (
    select node_id, sensor_id, pollutant, count(*) as n, corr(ln(mean_r2), value) as r
    from sensor_station_hourly
    group by all
    having n >= 12 and count(distinct mean_r2) > 1 and count(distinct value) > 1
) join sensors using (sensor_id)
group by all

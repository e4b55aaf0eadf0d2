-- uses: timed_readings
select
    case when sensor_id is not null then 'sensor_day' when node_id is not null then 'node_day'
        when event_date is not null then 'day' else 'all' end as grain,
    event_date, node_id, sensor_id, count(*) as n_readings, count(distinct packet_id) as n_packets,
    avg(r1) as mean_r1, avg(r2) as mean_r2, avg(volt) as mean_volt, min(r2) as min_r2, max(r2) as max_r2
from (select *, sensor_ts::date as event_date from timed_readings)
group by rollup (event_date, node_id, sensor_id)
having n_readings > 0

-- uses: ingest_readings, json_objects
select opened_seq, sensor_name, node_name, received_at as swapped_at, count(*) as n_readings,
    count(*) filter (sensor_ts < received_at) as n_early,
    min(sensor_ts) filter (sensor_ts < received_at) as first_early_ts,
    max(sensor_ts) filter (sensor_ts < received_at) as last_early_ts
from ingest_readings join json_objects as swap on swap.seq = opened_seq and kind = 'replace'
group by all
having n_early > 0

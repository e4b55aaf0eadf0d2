-- uses: sensor_history, ingest_readings
select s.stored_sensor_id, s.opened_seq, s.node_name, name, description, active,
    count(seq) as n_readings, min(seq) as first_seq, max(seq) as last_seq,
    max(sensor_ts) as last_sensor_ts, avg(r2) as mean_r2
from sensor_history as s left join ingest_readings as r
    on r.stored_sensor_id is not distinct from s.stored_sensor_id
    and r.opened_seq is not distinct from s.opened_seq and sensor_name = name
group by all

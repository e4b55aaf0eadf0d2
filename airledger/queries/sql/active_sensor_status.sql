-- uses: timed_readings
select sensor_id, node_name, name, s.description,
    count(packet_id) over (partition by sensor_id) as n_readings, sensor_ts, r1, r2, volt
from sensors as s left join nodes using (node_id) left join timed_readings using (sensor_id)
where s.active
qualify row_number() over (partition by sensor_id order by sensor_ts desc, packet_id desc) = 1

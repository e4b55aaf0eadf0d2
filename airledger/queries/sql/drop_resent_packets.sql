select kept as packet_id, node_id, sensor_ts, count(distinct p.packet_id) as n_copies,
    count(sensor_id) filter (p.packet_id = kept) as n_readings,
    count(sensor_id) filter (p.packet_id != kept) as n_readings_dropped
from (
    select *, min(packet_id) over (partition by node_id, sensor_ts, p, t, rh, attrs) as kept
    from packets
) as p left join readings using (packet_id)
group by kept, node_id, sensor_ts

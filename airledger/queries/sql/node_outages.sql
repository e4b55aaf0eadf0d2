select *, (epoch_us(next_ts) - epoch_us(last_ts)) // 1000000 as gap_seconds,
    gap_seconds // 10 - 1 as missed_packets
from (
    select node_id, sensor_ts as last_ts,
        lead(sensor_ts) over (partition by node_id order by sensor_ts) as next_ts
    from packets
)
where next_ts > last_ts + interval 1 hour

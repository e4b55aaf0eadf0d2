-- uses: timed_readings
select sensor_id, first(packet_id order by sensor_ts, packet_id) as first_packet_id,
    min(sensor_ts) as start_ts, max(sensor_ts) as end_ts, r2, count(*) as n_readings
from (
    select *, row_number() over (partition by sensor_id order by sensor_ts, packet_id)
        - row_number() over (partition by sensor_id, r2 order by sensor_ts, packet_id) as run
    from timed_readings
)
group by sensor_id, r2, run
having n_readings >= 10

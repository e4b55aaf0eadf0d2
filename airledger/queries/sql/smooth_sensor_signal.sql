-- uses: timed_readings
with recursive numbered as (
    select packet_id, sensor_id, sensor_ts, r2, row_number() over in_time as n,
        pow(0.5, (epoch_us(sensor_ts) - lag(epoch_us(sensor_ts)) over in_time) / 3.6e9) as w
    from timed_readings
    where r2 > 0
    window in_time as (partition by sensor_id order by sensor_ts, packet_id)
), steps as (
    select sensor_id, n, r2::double as smoothed from numbered where n = 1
    union all
    select r.sensor_id, r.n, w * smoothed + (1 - w) * r2
    from steps as s join numbered as r on r.sensor_id = s.sensor_id and r.n = s.n + 1
)
select packet_id, sensor_id, sensor_ts, r2, smoothed from numbered join steps using (sensor_id, n)

-- uses: timed_readings
select packet_id, sensor_id, sensor_ts, r2, list_sort(around)[4] as median_r2,
    case when r2 > 3::hugeint * median_r2 then 'up' when median_r2 > 3::hugeint * r2 then 'down' end
        as direction
from (
    select *, list(r2) over (
        partition by sensor_id order by sensor_ts, packet_id rows between 3 preceding and 3 following
    ) as around
    from timed_readings
)
where len(around) = 7 and median_r2 > 0 and direction is not null

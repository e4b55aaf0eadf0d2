-- uses: timed_readings
select *, (event_date - min(event_date) over sensor)::int as days_since_first,
    median_r2 / arg_min(median_r2, event_date) over sensor as ratio_to_first
from (
    select sensor_id, sensor_ts::date as event_date, description, count(*) as n_readings,
        median(r2) as median_r2
    from timed_readings join sensors using (sensor_id)
    where r2 > 0
    group by all
    having n_readings >= 10
)
window sensor as (partition by sensor_id)

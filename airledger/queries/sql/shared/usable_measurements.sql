select *, lead(ts) over series as next_ts, lead(value) over series as next_value,
    date_diff('hour', ts, lead(ts) over series) as step
from measurements
where value >= 0 and ts = date_trunc('hour', ts)
window series as (partition by station, pollutant order by ts)

-- uses: normalize_pollutants
select station, pollutant, (ts - interval 1 hour)::date as measure_date,
    count(usable) as n_hours, count(*) - count(usable) as n_unusable,
    avg(usable) as mean_value, min(usable) as min_value, max(usable) as max_value,
    first(ts order by usable desc, ts) filter (usable is not null) as peak_ts,
    count(usable) >= 18 as is_complete
from (
    select *, if(value >= 0 and ts = date_trunc('hour', ts), value, null) as usable
    from normalize_pollutants
)
group by all

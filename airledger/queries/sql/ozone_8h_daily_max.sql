-- uses: usable_measurements
with ozone as (
    select station, ts, first(value order by pollutant = 'Ozono') as value
    from usable_measurements
    where pollutant in ('O3', 'Ozono')
    group by all
), means as (
    select station, ts + to_hours(ahead) as end_ts, avg(value) as mean
    from (select *, unnest(range(8)) as ahead from ozone)
    group by all
    having count(*) >= 6
)
select station, (end_ts - interval 1 hour)::date as measure_date, count(*) as n_means,
    max(mean) as max_mean, first(end_ts order by mean desc, end_ts) as max_end_ts
from means
group by all

-- uses: usable_measurements
with days as (
    select station, (ts - interval 1 hour)::date as day, avg(value) as mean
    from usable_measurements
    where pollutant = 'PM10'
    group by all
    having count(*) >= 18
), runs as (
    select station, day, count(*) over (partition by station, year(day), run) as length
    from (
        select *, day - (row_number() over (partition by station order by day))::int as run
        from days
        where mean > 50
    )
)
select station, year(day)::int as measure_year, count(*) as n_complete_days,
    count(length) as n_exceeding_days, max(mean) as max_daily_mean,
    coalesce(max(length), 0) as longest_run
from days left join runs using (station, day)
group by all

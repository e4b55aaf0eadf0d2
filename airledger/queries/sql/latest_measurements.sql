select station, pollutant, ts, nullif(value, -1) as value,
    (row_number() over (partition by station, pollutant order by ts desc))::int as recency
from measurements semi join stations using (station)
where ts::date between '2024-03-27' and '2024-04-03'
qualify recency <= 10

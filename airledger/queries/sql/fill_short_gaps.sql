-- uses: usable_measurements
select station, pollutant, ts, value::double as value, false as is_filled from usable_measurements
union all
select station, pollutant, ts + to_hours(ahead), value + (next_value - value) * ahead / step, true
from (select *, unnest(range(1, step)) as ahead from usable_measurements where step <= 4)

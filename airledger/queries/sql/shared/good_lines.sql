-- uses: data_lines, formulas
select seq, fetched_at, run_id, job, line_no, station, pollutant, unit,
    coalesce(formulas.formula, pollutant) as formula,
    try_cast(day_text as date) as day,
    day::timestamptz + to_hours(try_cast(hour_text as int) % 24) as stored_ts,
    day::timestamptz + to_hours(try_cast(hour_text as int)) as written_ts,
    try_cast(value_text as double) as number,
    coalesce(round(try_cast(value_text as decimal(38, 22))), -1)::bigint as value
from data_lines left join formulas using (pollutant)
where reason is null

-- uses: good_lines
-- Rome is one or two hours ahead of UTC; the earlier instant counts if it shows the written time.
select station, pollutant, ts, number as value, nullif(unit, '') as unit, seq
from (
    select *, written_ts - to_hours(if(
        timezone('Europe/Rome', written_ts - interval 2 hours) = written_ts::timestamp, 2, 1)) as ts
    from good_lines
    where number is not null
)
qualify row_number() over (partition by station, pollutant, ts order by seq, line_no) = 1

-- uses: good_lines
select station, pollutant, stored_ts as ts, value, seq
from good_lines semi join stations using (station)
where job = 'refresh' and day between fetched_at::date - 7 and fetched_at::date
qualify row_number() over (partition by station, pollutant, stored_ts order by seq, line_no) = 1

-- uses: refresh_lines
select *, null::bigint as seq from measurements
union all
from refresh_lines anti join measurements using (station, pollutant, ts)

-- uses: polled_pairs
select *, null::bigint as seq from measurements
union all
from polled_pairs anti join measurements using (station, pollutant, ts)

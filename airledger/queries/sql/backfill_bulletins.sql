-- uses: backfill_lines
select *, null::bigint as seq from measurements
union all
from backfill_lines anti join measurements using (station, pollutant, ts)

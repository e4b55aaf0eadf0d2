-- uses: backfill_pairs
select station, pollutant, ts, coalesce(b.value, m.value) as value, seq, m.value as old_value
from measurements as m full join backfill_pairs as b using (station, pollutant, ts)

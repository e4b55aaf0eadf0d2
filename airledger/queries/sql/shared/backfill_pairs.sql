-- uses: catalogued_pairs
select station, pollutant, ts, value, seq
from catalogued_pairs
where job = 'backfill'
qualify row_number() over (partition by station, pollutant, ts order by seq desc, pair_no desc) = 1

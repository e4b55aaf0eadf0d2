-- uses: catalogued_pairs
select station, pollutant, ts, value, seq
from (
    from catalogued_pairs
    where job = 'poll'
    qualify row_number() over (partition by seq order by ts desc, pair_no) <= 10
)
qualify row_number() over (partition by station, pollutant, ts order by seq, pair_no) = 1

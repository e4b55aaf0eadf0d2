-- uses: good_lines, catalogued_pairs
with candidates as (
    select station, formula as pollutant, written_ts as ts, value, 'bulletin' as source,
        fetched_at, seq, line_no as place
    from good_lines
    union all
    select station, pollutant, ts, value, job, fetched_at, seq, pair_no
    from catalogued_pairs
    where job in ('backfill', 'poll')
)
select station, pollutant, ts, value, source,
    count(*) over (partition by station, pollutant, ts) as n_candidates
from candidates
qualify 1 = row_number() over (
    partition by station, pollutant, ts
    order by if(source = 'backfill', [seq, place], null) desc nulls last,
        fetched_at, source = 'poll', seq, place)

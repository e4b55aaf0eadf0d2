-- uses: backfill_lines, refresh_lines, backfill_pairs, polled_pairs, formulas
with offers as (
    select 1 as precedence, 'backfill_observations' as source, * exclude (seq) from backfill_pairs
    union all select 2, 'stored', * from measurements
    union all select 3, 'backfill_bulletins', * exclude (seq) from backfill_lines
    union all select 4, 'refresh_bulletins', * exclude (seq) from refresh_lines
    union all select 5, 'poll_observations', * exclude (seq) from polled_pairs
)
select station, coalesce(formula, o.pollutant) as pollutant, ts, value, source
from offers as o left join formulas using (pollutant)
qualify 1 = row_number() over (
    partition by station, coalesce(formula, o.pollutant), ts order by formula nulls first, precedence)

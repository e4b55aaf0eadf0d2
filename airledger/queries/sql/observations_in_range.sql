-- uses: pairs
select *, case when time_rank is null then 'outside' when time_rank > 10000 then 'over_limit'
    else 'kept' end as outcome
from (
    select seq, pair_no, datastream_id, start_ts, ts as end_ts, result,
        if(inside, row_number() over (partition by seq, inside order by ts, pair_no), null) as time_rank
    from (select *, start_ts > range_start and ts < range_end as inside from pairs)
    where job = 'backfill' and range_start is not null and range_end is not null and reason is null
)

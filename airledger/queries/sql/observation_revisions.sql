-- uses: pairs
select datastream_id, ts,
    row_number() over (partition by datastream_id, ts order by seq, pair_no) as revision_no,
    seq, fetched_at, pair_no, old_result, result as new_result
from (
    select *, lag(result) over (partition by datastream_id, ts order by seq, pair_no) as old_result
    from pairs
    where reason is null
)
where result != old_result

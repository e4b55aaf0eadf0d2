-- uses: data_lines
with runs as (
    select run_id, min(fetched_at)::date as day from bulletin_pages where job = 'backfill' group by all
), windows as (
    select run_id, window_no, day - 90 * (window_no + 1) as date_from, day - 90 * window_no as date_to
    from (select *, unnest(range((day - date '2018-01-01') // 90 + 1))::int as window_no from runs)
    where date_to >= date '2018-01-01'
), landed as (
    select run_id, window_no, date_from, date_to, max(seq) as seq
    from windows left join (from bulletin_pages where job = 'backfill') using (run_id, date_from, date_to)
    group by all
), counted as (
    select *, if(seq is null, null, (select count(*) from data_lines as d where d.seq = l.seq)) as n_lines
    from landed as l
)
select *, seq is null and not exists (
    from counted as o where o.run_id = c.run_id and o.window_no < c.window_no and o.n_lines = 0
) as to_fetch
from counted as c

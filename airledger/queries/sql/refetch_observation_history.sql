-- uses: pairs
with requests as (
    select run_date, d.datastream_id, range_year, station, pollutant, max(seq) as seq
    from (select *, unnest(range(2018, 2025))::int as range_year from datastreams) as d
    cross join (values (date '2024-04-01'), (date '2024-04-03')) as runs(run_date)
    left join observation_pages as p
        on p.datastream_id = d.datastream_id and job = 'backfill' and year(range_start) = range_year
        and fetched_at < run_date
    group by all
), winners as (
    select run_date, seq, station, pollutant, ts, value
    from requests join pairs using (seq)
    where reason is null
    qualify row_number() over (partition by run_date, station, pollutant, ts order by seq desc, pair_no desc) = 1
), compared as (
    select run_date, seq, w.value,
        coalesce(lag(w.value) over (partition by station, pollutant, ts order by run_date), m.value) as old
    from winners as w left join measurements as m using (station, pollutant, ts)
), effects as (
    select run_date, seq, count(*) - count(old) as n_added,
        count(*) filter (value != old) as n_changed, count(*) filter (value = old) as n_unchanged
    from compared group by all
), sizes as (
    select seq, count(*) - count(reason) as n_pairs from pairs group by all
)
select run_date, r.datastream_id, range_year, seq,
    case when json_valid(body) is not true then 'failed' when n_pairs is null then 'no_data' else 'has_data' end
        as status,
    coalesce(n_pairs, 0) as n_pairs, coalesce(n_added, 0) as n_added,
    coalesce(n_changed, 0) as n_changed, coalesce(n_unchanged, 0) as n_unchanged
from requests as r
left join observation_pages using (seq)
left join sizes using (seq)
left join effects using (run_date, seq)

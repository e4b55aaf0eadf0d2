-- uses: pairs
with years as (
    select d.datastream_id, range_year, station, pollutant, count(seq) as n_pages, max(seq) as seq
    from (select *, unnest(range(2018, 2025))::int as range_year from datastreams) as d
    left join observation_pages as p
        on p.datastream_id = d.datastream_id and job = 'backfill' and year(range_start) = range_year
    group by all
)
select *, case when n_pages = 0 then 'not_fetched' when n_pairs = 0 then 'no_data' else 'has_data' end
    as status
from (
    select * exclude (seq), (select count(*) from pairs where pairs.seq = years.seq) as n_pairs
    from years
)

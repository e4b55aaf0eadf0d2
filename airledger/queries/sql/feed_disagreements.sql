-- uses: good_lines, catalogued_pairs
with from_csv as (
    select station, formula as pollutant, written_ts as ts, last(value order by seq, line_no) as a
    from good_lines
    where number is not null
    group by all
), from_json as (
    select station, pollutant, ts, last(value order by seq, pair_no) as b
    from catalogued_pairs
    group by all
)
select station, pollutant,
    count(*) - count(b) as n_csv_only, count(*) - count(a) as n_json_only, count(a + b) as n_both,
    count(*) filter (a != b) as n_different, max(abs(a - b)) as max_difference
from from_csv full join from_json using (station, pollutant, ts)
group by all

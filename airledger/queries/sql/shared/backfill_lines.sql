-- uses: good_lines, data_lines
select station, pollutant, stored_ts as ts, value, seq
from good_lines as l
where job = 'backfill' and not exists (
    from bulletin_pages as p anti join data_lines using (seq)
    where p.job = 'backfill' and p.run_id = l.run_id and p.seq < l.seq)
qualify row_number() over (partition by station, pollutant, stored_ts order by seq, line_no) = 1

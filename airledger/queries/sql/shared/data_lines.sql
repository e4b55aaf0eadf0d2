-- uses: csv_lines, csv_headers
select seq, fetched_at, run_id, job, line_no, line,
    cells[list_position(header, 'Stazione')] as station,
    cells[list_position(header, 'Inquinante')] as pollutant,
    cells[list_position(header, 'Data')] as day_text,
    cells[list_position(header, 'Ora')] as hour_text,
    cells[list_position(header, 'Valore')] as value_text,
    cells[list_position(header, 'Unità di misura')] as unit,
    case
        when len(cells) != len(header) then 'cell_count'
        when station = '' or pollutant = '' then 'empty_name'
        when not regexp_full_match(day_text, '\d{4}-\d\d-\d\d') or day_text like '0000%'
            or try_cast(day_text as date) is null then 'bad_date'
        when not regexp_full_match(hour_text, '\d\d?') or try_cast(hour_text as int) > 24
            then 'bad_hour'
        when not regexp_full_match(value_text, 'n\.d\.|-?\d{1,15}(\.\d+)?') then 'bad_value'
    end as reason
from csv_lines join csv_headers using (seq)
where line_no > 0

-- uses: data_lines, csv_headers
select seq, line_no, reason, line from data_lines where reason is not null
union all
select seq, 0, 'unreadable_page', null from bulletin_pages anti join csv_headers using (seq)

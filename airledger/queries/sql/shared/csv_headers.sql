-- uses: csv_lines
select seq, cells as header
from csv_lines
where line_no = 0 and ['Data', 'Inquinante', 'Ora', 'Stazione', 'Unità di misura', 'Valore'] = list_sort([
    cell for cell in cells
    if cell in ('Stazione', 'Inquinante', 'Data', 'Ora', 'Valore', 'Unità di misura')])

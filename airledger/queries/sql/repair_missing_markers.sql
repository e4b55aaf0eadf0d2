-- uses: good_lines, formulas
select m.station, m.pollutant, m.ts, coalesce(l.value, -1) as value, seq
from (from measurements left join formulas using (pollutant) where value = -1) as m
left join good_lines as l
    on l.station = m.station and l.formula = coalesce(m.formula, m.pollutant)
    and stored_ts = m.ts and number >= 0
qualify 1 = row_number() over (
    partition by m.station, m.pollutant, m.ts order by seq desc, line_no desc)

-- uses: formulas
select station, coalesce(formula, m.pollutant) as pollutant, ts, value,
    if(formula is null, null, m.pollutant) as renamed_from,
    lead(value) over rivals as dropped_value
from measurements as m left join formulas using (pollutant)
window rivals as (partition by station, coalesce(formula, m.pollutant), ts order by formula nulls first)
qualify row_number() over rivals = 1

-- uses: formulas
select *, count(*) as n_rows
from (
    select 'sensors' as table_name, node_id, name from sensors
    union all by name
    select 'readings' as table_name, packet_id, sensor_id from readings
    union all by name
    select 'readings' as table_name, packet_id, sensor_id
    from (select distinct * from staged_readings where packet_id is not null and sensor_id is not null)
    union all by name
    select 'measurements' as table_name, station, coalesce(formula, pollutant) as pollutant, ts
    from measurements left join formulas using (pollutant)
)
group by all
having n_rows > 1

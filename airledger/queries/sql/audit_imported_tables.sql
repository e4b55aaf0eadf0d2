with wide as (
    select 'nodes' as table_name, 'not_null' as rule, count(*) as n_rows,
        count(*) - count(columns(* exclude (node_name, description))) from nodes
    union all by name select 'sensors' as table_name, 'not_null' as rule, count(*) as n_rows,
        count(*) - count(columns(*)) from sensors
    union all by name select 'packets' as table_name, 'not_null' as rule, count(*) as n_rows,
        count(*) - count(columns(* exclude (p, t, rh))) from packets
    union all by name select 'readings' as table_name, 'not_null' as rule, count(*) as n_rows,
        count(*) - count(columns(*)) from readings
    union all by name select 'measurements' as table_name, 'not_null' as rule, count(*) as n_rows,
        count(*) - count(columns(*)) from measurements
    union all by name select 'nodes' as table_name, 'range' as rule, count(*) as n_rows,
        count(*) filter (abs(lat) > 90) as lat, count(*) filter (abs(lon) > 180) as lon from nodes
), keys as (
    select 'nodes' as table_name, 'node_id' as column_name, node_id::varchar as key from nodes
    union all select 'nodes', 'node_name', node_name from nodes
    union all select 'sensors', 'sensor_id', sensor_id::varchar from sensors
    union all select 'packets', 'packet_id', packet_id::varchar from packets
), shared as (
    from keys qualify count(key) over (partition by table_name, column_name, key) > 1
), texts as (
    select 'nodes' as table_name, attrs from nodes
    union all select 'sensors', attrs from sensors
    union all select 'packets', attrs from packets
), sizes as (
    select distinct table_name, n_rows from wide
)
select table_name, column_name, rule, n_rows, n_broken
from (unpivot wide on columns(* exclude (table_name, rule, n_rows)) into name column_name value n_broken)
union all
select table_name, column_name, 'unique', n_rows, count(key)
from (values ('nodes', 'node_id'), ('nodes', 'node_name'), ('sensors', 'sensor_id'), ('packets', 'packet_id'))
    as covered(table_name, column_name)
join sizes using (table_name) left join shared using (table_name, column_name)
group by all
union all
select table_name, 'attrs', 'json', n_rows, count(*) filter (not json_valid(attrs))
from sizes left join texts using (table_name)
where table_name in ('nodes', 'sensors', 'packets')
group by all

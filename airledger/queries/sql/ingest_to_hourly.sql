-- uses: ingested_detail
select node_name, node_description, sensor_name, sensor_description, date_trunc('hour', ts) as ts,
    avg(columns(* exclude (node_name, node_description, sensor_name, sensor_description, ts)))
from ingested_detail
group by all

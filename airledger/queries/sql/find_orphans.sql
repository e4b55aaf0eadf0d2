-- uses: row_ids
select table_name || '.node_id' as foreign_key, * exclude (table_name)
from row_ids anti join nodes using (node_id) where node_id is not null
union all
select table_name || '.sensor_id', * exclude (table_name)
from row_ids anti join sensors using (sensor_id) where sensor_id is not null
union all
select table_name || '.packet_id', * exclude (table_name)
from row_ids anti join packets using (packet_id) where packet_id is not null

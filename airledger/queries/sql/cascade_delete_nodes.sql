-- uses: row_ids
with deleted as (from row_ids where node_id in (select node_id from nodes where not active))
from row_ids
anti join deleted as n using (node_id)
anti join deleted as s using (sensor_id)
anti join deleted as p using (packet_id)

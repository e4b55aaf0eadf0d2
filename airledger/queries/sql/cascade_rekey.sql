-- uses: row_ids
from row_ids
left join (select node_id, rank() over (order by node_id) as new_node_id from nodes) using (node_id)
left join (select sensor_id, rank() over (order by sensor_id) as new_sensor_id from sensors)
    using (sensor_id)
left join (select packet_id, rank() over (order by packet_id) as new_packet_id from packets)
    using (packet_id)

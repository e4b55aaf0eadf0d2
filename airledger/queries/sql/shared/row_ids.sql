select 'nodes' as table_name, node_id, null::bigint as sensor_id, null::bigint as packet_id from nodes
union all select 'sensors', node_id, sensor_id, null from sensors
union all select 'packets', node_id, null, packet_id from packets
union all select 'readings', null, sensor_id, packet_id from readings

-- uses: row_ids
select table_name, sensor_id, packet_id
from row_ids
anti join (from sensors where active is not true) as s using (sensor_id)
anti join (from packets where sensor_ts < timestamptz '2024-03-27 00:00:00+00') as p using (packet_id)
where table_name != 'nodes'

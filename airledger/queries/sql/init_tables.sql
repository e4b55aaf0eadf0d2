with good_sensors as (from sensors semi join nodes using (node_id)),
good_packets as (from packets semi join nodes using (node_id)),
good_readings as (
    from readings semi join good_packets using (packet_id) semi join good_sensors using (sensor_id)
)
select table_name, n_read, n_read - n_stored as n_refused, n_stored
from (values
    ('nodes', (select count(*) from nodes), (select count(*) from nodes)),
    ('sensors', (select count(*) from sensors), (select count(*) from good_sensors)),
    ('packets', (select count(*) from packets), (select count(*) from good_packets)),
    ('readings', (select count(*) from readings), (select count(*) from good_readings)),
    ('measurements', (select count(*) from measurements), (select count(*) from measurements))
) as counts(table_name, n_read, n_stored)

select seq, packet_id, sensor_id, faults = '' as is_valid, faults
from (
    select distinct *, concat_ws(',',
        if(packet_id is null, 'null_packet_id', null),
        if(sensor_id is null, 'null_sensor_id', null),
        if(r1 is null, 'null_r1', null),
        if(r2 is null, 'null_r2', null),
        if(volt is null, 'null_volt', null),
        if(packet_id is not null and packet_id not in (select packet_id from packets),
            'unknown_packet', null),
        if(sensor_id is not null and sensor_id not in (select sensor_id from sensors),
            'unknown_sensor', null)) as faults
    from staged_readings
)

-- uses: channel_values, accepted_packets, register_nodes, message_fields
select node_name, n.description as node_description, sensor_name, sensor_description,
    sensor_ts as ts, r1 as signal_res, r2 as heater_res, volt, ambient.* exclude (seq)
from channel_values
semi join accepted_packets using (seq)
join register_nodes as n using (node_name)
join (
    select seq,
        max(number) filter (key = 'G') as g,
        max(number) filter (key = 'H') as h,
        max(number) filter (key = 'P') as p,
        max(number) filter (key = 'T') as t,
        max(number) filter (key = 'RH') as rh,
        max(number) filter (key = 'TH') as th,
        max(number) filter (key = 'CFG') as cfg,
        max(number) filter (key = 'CO2') as co2,
        max(number) filter (key = 'IAQ') as iaq,
        max(number) filter (key = 'VOC') as voc,
        max(number) filter (key = 'IAC_comp') as iac_comp
    from message_fields
    group by seq
) as ambient using (seq)

-- uses: stored_ambient
select node_name, n.description as node_description,
    s.name as sensor_name, s.description as sensor_description,
    sensor_ts as ts, r1 as signal_res, r2 as heater_res, volt,
    g, h, p, t, rh, th, cfg, co2, iaq, voc, iac_comp
from readings
left join stored_ambient as a using (packet_id)
left join sensors as s using (sensor_id)
left join nodes as n on n.node_id = a.node_id

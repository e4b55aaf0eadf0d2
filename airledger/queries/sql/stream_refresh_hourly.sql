-- uses: ingested_detail, stored_ambient, register_nodes, sensor_history
with detail as (
    from ingested_detail
    union all
    select n.node_name, n.description, s.name, s.description, sensor_ts, r1, r2, volt,
        g, h, p, t, rh, th, cfg, co2, iaq, voc, iac_comp
    from readings
    left join stored_ambient using (packet_id)
    left join sensor_history as s on stored_sensor_id = sensor_id
    left join register_nodes as n on stored_node_id = node_id
)
select node_name, node_description, sensor_name, sensor_description, date_trunc('hour', ts) as ts,
    avg(columns(* exclude (node_name, node_description, sensor_name, sensor_description, ts)))
from detail
group by all

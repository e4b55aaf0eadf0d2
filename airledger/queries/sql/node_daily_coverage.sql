select n.node_id, event_date, node_name, count(packet_id) as n_packets,
    count(distinct epoch_us(sensor_ts) // 10000000) as n_ticks,
    count(distinct hour(sensor_ts)) as n_hours, n_ticks / 8640 as coverage
from (select *, date '2024-03-26' + unnest([0, 1, 2]) as event_date from nodes) as n
left join packets as p on p.node_id = n.node_id and sensor_ts::date = event_date
group by n.node_id, event_date, node_name

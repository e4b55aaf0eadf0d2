with labelled as (from readings join sensors using (sensor_id) where r2 > 0 and description != '')
select a.sensor_id as sensor_a, b.sensor_id as sensor_b, node_id, description, count(*) as n_packets,
    geomean(a.r2 / b.r2) as mean_ratio,
    if(count(distinct a.r2) > 1 and count(distinct b.r2) > 1, corr(ln(a.r2), ln(b.r2)), null)
        as correlation
from labelled as a join labelled as b using (packet_id, node_id, description)
where a.sensor_id < b.sensor_id and a.name != b.name
group by all
having n_packets >= 10

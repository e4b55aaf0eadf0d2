-- uses: stored_ambient, timed_readings
from (
    select node_id, date_trunc('hour', sensor_ts) as ts, count(*) as n_packets,
        avg(p) as p, avg(t) as t, avg(rh) as rh
    from stored_ambient
    group by all
) left join (
    select r.node_id, date_trunc('hour', sensor_ts) as ts,
        avg(r2) filter (name = 'S1_ID') as s1_r2,
        avg(r2) filter (name = 'S2_ID') as s2_r2,
        avg(r2) filter (name = 'S3_ID') as s3_r2,
        avg(r2) filter (name = 'S4_ID') as s4_r2,
        avg(r2) filter (name = 'S5_ID') as s5_r2,
        avg(r2) filter (name = 'S6_ID') as s6_r2,
        avg(r2) filter (name = 'S7_ID') as s7_r2,
        avg(r2) filter (name = 'S8_ID') as s8_r2
    from timed_readings as r join sensors using (sensor_id)
    group by all
) using (node_id, ts)

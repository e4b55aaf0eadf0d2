-- uses: accepted_packets, ingest_readings
-- The result of `ingest_packets` without `attrs`, whose spelling is open.
select seq, node_name,
    date_trunc('second', received_at + interval 500 milliseconds) as insert_ts,
    sensor_ts, p, t, rh,
    coalesce((
        select string_agg(key, ',' order by key) from message_fields as f
        where f.seq = a.seq and not regexp_matches(key, '^S|_(R1|R2|Voltage)$')
            and key not in ('timestamp', 'node_id', 'P', 'T', 'RH')
    ), '') as attr_keys,
    (select count(*) from ingest_readings as r where r.seq = a.seq) as n_readings
from accepted_packets as a

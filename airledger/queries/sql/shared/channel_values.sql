-- uses: known_messages, sensor_history, message_fields
-- One row per packet of a known node and sensor that is active at its seq.
select m.seq, m.node_name, s.name as sensor_name, stored_sensor_id, opened_seq, sensor_ts,
    r1.number as r1, round(r2.number)::bigint as r2, volt.number as volt,
    s.description as sensor_description
from known_messages as m
join (select *, nullif(regexp_extract(name, '(?s)^(S.*)_ID$', 1), '') as stem from sensor_history) as s
    on s.node_name = m.node_name and (m.seq < opened_seq or m.seq > retired_seq) is not true
left join message_fields as r1 on r1.seq = m.seq and r1.key = stem || '_R1'
left join message_fields as r2 on r2.seq = m.seq and r2.key = stem || '_R2'
left join message_fields as volt on volt.seq = m.seq and volt.key = stem || '_Voltage'
where kind = 'packet' and served

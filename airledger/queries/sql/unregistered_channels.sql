-- uses: accepted_packets, message_fields, ingest_readings
select node_name, sensor_name, count(*) as n_packets, min(seq) as first_seq, max(seq) as last_seq
from (
    select distinct seq, node_name, split_part(key, '_', 1) || '_ID' as sensor_name
    from accepted_packets join message_fields using (seq)
    where regexp_full_match(key, 'S[0-9]+_(R1|R2|Voltage)')
) anti join ingest_readings using (seq, sensor_name)
group by all

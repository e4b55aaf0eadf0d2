-- uses: good_packets, registrations, slot_events, message_fields
with created as (
    select node_name, min(seq) as created_seq
    from registrations anti join nodes using (node_name)
    group by all
), needed as (
    select seq as created_seq, name, name[:-4] || unnest(['_R1', '_R2', '_Voltage']) as key
    from slot_events
)
select seq, node_name, created_seq, sensor_ts, count(distinct name) as n_readings
from good_packets
join created using (node_name)
left join needed using (created_seq)
left join message_fields using (seq, key)
where seq < created_seq
group by all
having count(name) = count(number)

-- uses: parsed_messages, known_messages, accepted_packets
select seq, received_at, sender, kind,
    case
        when fault is not null then fault
        when seq not in (select seq from known_messages) then 'unknown_node'
        when kind = 'packet' and seq not in (select seq from accepted_packets) then 'bad_channel'
    end as reason,
    body
from parsed_messages
where reason is not null

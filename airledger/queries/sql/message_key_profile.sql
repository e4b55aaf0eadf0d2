-- uses: json_objects, message_fields
select kind, key as json_key,
    case text[1]
        when '"' then 'string' when '{' then 'object' when '[' then 'array' when 'n' then 'null'
        when 't' then 'boolean' when 'f' then 'boolean' else 'number'
    end as json_type,
    count(*) as n_messages, count(distinct sender) as n_senders,
    min(received_at) as first_seen, max(received_at) as last_seen
from json_objects join message_fields using (seq)
group by all

-- uses: known_messages, message_fields
select seq, kind, received_at, node_name, key as name, string as description, sensor_attrs
from known_messages join message_fields using (seq)
where kind != 'packet' and key glob 'S*_ID'

-- uses: known_messages, channel_values
select * from known_messages
where kind = 'packet' and seq not in (select seq from channel_values where r1 + r2 + volt is null)

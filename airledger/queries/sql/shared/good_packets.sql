-- uses: parsed_messages
select * from parsed_messages where kind = 'packet' and fault is null

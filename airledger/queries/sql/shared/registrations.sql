-- uses: parsed_messages
select * from parsed_messages where kind = 'register' and fault is null

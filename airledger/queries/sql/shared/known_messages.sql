-- uses: parsed_messages, registrations
select * from parsed_messages as m
where fault is null and (
    exists (from nodes where nodes.node_name = m.node_name)
    or exists (from registrations as r where r.node_name = m.node_name and r.seq <= m.seq))

-- uses: registrations, slot_events
with latest as (
    select node_name, description, lat, lon, seq as last_seq,
        min(seq) over (partition by node_name) as first_seq
    from registrations
    qualify seq = max(seq) over (partition by node_name)
), merged as (
    select node_id as stored_node_id, node_name,
        if(last_seq is null, n.description, r.description) as description,
        coalesce(active, true) as active,
        coalesce(r.lat, n.lat)::decimal(6, 4) as lat,
        coalesce(r.lon, n.lon)::decimal(7, 4) as lon,
        coalesce(attrs, '{}') as attrs, first_seq, last_seq
    from nodes as n full join latest as r using (node_name)
)
select stored_node_id, node_name, description, active, lat, lon,
    'SRID=4326;POINT(' || lon || ' ' || lat || ')' as geog, attrs, first_seq, last_seq,
    (select count(*) from (
        select name from sensors as s where s.active and s.node_id = m.stored_node_id
        union
        select name from slot_events as e where kind = 'register' and e.node_name = m.node_name
    )) as n_slots
from merged as m

-- uses: slot_events
with stored as (
    select sensors.*, node_name from sensors left join nodes using (node_id)
), born as (
    select sensor_id as stored_sensor_id, null::bigint as opened_seq, node_name, name, description,
        attrs, active is true as served
    from stored
    union all
    select null, seq, node_name, name, null, null, true
    from slot_events as e
    where kind = 'replace' or not (
        exists (from stored as s where s.active and (s.node_name = e.node_name and s.name = e.name))
        or exists (from slot_events as o
            where o.node_name = e.node_name and o.name = e.name and o.seq < e.seq))
), lives as (
    select *, (
        select min(seq) from slot_events as e
        where b.served and e.node_name = b.node_name and e.name = b.name and kind = 'replace'
            and (e.seq <= b.opened_seq) is not true
    ) as retired_seq
    from born as b
)
select stored_sensor_id, opened_seq, l.node_name, l.name,
    coalesce(e.description, l.description) as description,
    served and retired_seq is null as active,
    retired_seq,
    served,
    coalesce(sensor_attrs, attrs) as given_attrs,
    case
        when kind = 'replace' then strftime(received_at, '%Y-%m-%d %H:%M:%S')
        when json_valid(given_attrs) then case
            when json_type(given_attrs, '$."active since"') = 'VARCHAR'
            then given_attrs ->> '$."active since"' end
    end as active_since
from lives as l left join slot_events as e
    on e.node_name = l.node_name and e.name = l.name and served
    and (e.seq < opened_seq or e.seq >= retired_seq) is not true
qualify row_number() over (partition by stored_sensor_id, opened_seq, l.name order by seq desc) = 1

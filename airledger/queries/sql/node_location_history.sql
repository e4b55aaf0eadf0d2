-- uses: registrations, good_packets
with moves as (
    from (
        select node_name, lat, lon, null::bigint as seq from nodes where node_name is not null
        union all
        select node_name, lat, lon, seq from registrations
    )
    qualify [lat, lon] is distinct from
        lag([lat, lon]) over (partition by node_name order by seq nulls first)
), stays as (
    select node_name, row_number() over arrival as stay_no, lat, lon,
        seq as from_seq, lead(seq) over arrival as to_seq
    from moves
    window arrival as (partition by node_name order by seq nulls first)
)
select *, (
    select count(*) from good_packets as p
    where p.node_name = s.node_name and (p.seq < from_seq or p.seq > to_seq) is not true
) as n_packets
from stays as s

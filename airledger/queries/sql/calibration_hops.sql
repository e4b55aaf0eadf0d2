-- uses: neighbours, station_distances
with recursive reached as (
    select node_id, 0 as hops, station_id
    from station_distances join nodes using (node_id)
    where active and distance_m <= 100
    union
    select neighbour_id, hops + 1, station_id
    from reached join neighbours using (node_id)
    where neighbour_is_active and hops < (select count(*) from nodes)
)
select node_id, hops, station_id
from nodes left join reached using (node_id)
where active
qualify row_number() over (partition by node_id order by hops, station_id) = 1

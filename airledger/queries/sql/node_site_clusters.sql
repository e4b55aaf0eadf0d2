-- uses: neighbours
with recursive reached as (
    select node_id, node_id as origin from nodes
    union
    select neighbour_id, origin from reached join neighbours using (node_id)
)
select node_id, min(origin) as site_id, count(*) as site_size from reached group by node_id

-- uses: station_distances
select node_id, node_name, station_id, station, distance_m
from nodes left join station_distances using (node_id)
qualify row_number() over (partition by node_id order by round(distance_m, 7), station_id) = 1

select a.node_id, b.node_id as neighbour_id, b.active as neighbour_is_active
from nodes as a join nodes as b on 500 >=
    2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(a.lat - b.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))))

select node_id, station_id, station,
    2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(n.lat - s.lat) / 2), 2)
        + cos(radians(n.lat)) * cos(radians(s.lat)) * pow(sin(radians(n.lon - s.lon) / 2), 2))))
        as distance_m
from nodes as n join stations as s on s.lat is not null and s.lon is not null

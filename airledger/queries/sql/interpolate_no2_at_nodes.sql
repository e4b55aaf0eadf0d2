-- uses: station_distances
select node_id, ts, count(*) as n_stations,
    weighted_avg(value, 1 / pow(greatest(distance_m, 1), 2)) as no2
from station_distances join measurements using (station)
where distance_m <= 20000 and pollutant = 'NO2' and value >= 0
group by all

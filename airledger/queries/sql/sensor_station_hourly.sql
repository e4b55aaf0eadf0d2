-- uses: nearest_station, stored_ambient
select node_id, sensor_id, date_trunc('hour', sensor_ts) as ts, pollutant, m.station, value,
    count(*) as n_readings, avg(r2) as mean_r2, avg(t) as t, avg(rh) as rh
from readings
join stored_ambient using (packet_id)
join nearest_station as n using (node_id)
join measurements as m
    on m.station = n.station and m.ts = date_trunc('hour', sensor_ts) + interval 1 hour
where r2 > 0 and distance_m <= 100 and value >= 0
group by all

-- uses: good_packets, nearest_station, catalogued_pairs
select p.seq, node_name, n.station, sensor_ts, iaq, voc, result as no2
from good_packets as p
join nearest_station as n using (node_name)
join catalogued_pairs as c
    on c.station = n.station and c.ts = date_trunc('hour', sensor_ts) + interval 1 hour
where distance_m <= 100 and job = 'poll' and pollutant = 'NO2'
qualify row_number() over (partition by p.seq order by c.seq, pair_no) = 1

select node_id, count(*) as n_packets,
    list(delay order by delay)[ceil(count(*) / 2)::bigint] as median_delay,
    list(delay order by delay)[ceil(95 * count(*) / 100)::bigint] as p95_delay,
    max(delay) as max_delay, count(*) filter (delay < 0) as n_ahead,
    count(*) filter (sensor_ts < newest) as n_out_of_order
from (
    select *, floor((epoch_us(insert_ts) - epoch_us(sensor_ts)) / 1e6)::bigint as delay,
        max(sensor_ts) over (partition by node_id order by packet_id) as newest
    from packets
)
group by node_id

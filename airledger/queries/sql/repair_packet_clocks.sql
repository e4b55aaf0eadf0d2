with delays as (
    select *, floor((epoch_us(insert_ts) - epoch_us(sensor_ts)) / 1e6)::bigint as delay,
        abs(delay) > 30 * 86400 as is_lost
    from packets
), shifts as (
    select node_id, least(list_sort(list(delay))[(count(*) + 1) // 2], 0) as shift
    from delays where not is_lost group by all
)
select packet_id, node_id, d.sensor_ts as original_ts,
    if(is_lost, insert_ts, d.sensor_ts + to_seconds(shift)) as sensor_ts,
    case when is_lost then 'arrival' when shift < 0 then 'shifted' else 'none' end as repair
from delays as d left join shifts using (node_id)

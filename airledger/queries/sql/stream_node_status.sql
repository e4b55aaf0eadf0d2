-- uses: good_packets
select node_name, count(*) over node as n_packets, max(received_at) over node as last_received_at,
    sensor_ts, t, rh, iaq
from good_packets
window node as (partition by node_name)
qualify row_number() over (partition by node_name order by sensor_ts desc, seq desc) = 1

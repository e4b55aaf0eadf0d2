-- uses: good_packets
select seq, node_name, sensor_ts, received_at, body
from good_packets
qualify seq = min(seq) over (partition by node_name, millis)

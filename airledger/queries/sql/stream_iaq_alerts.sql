-- uses: good_packets
select node_name, to_timestamp((floor(epoch(sensor_ts) / 300) - back) * 300) as window_start,
    count(*) as n_packets, avg(iaq) as mean_iaq, max(iaq) as max_iaq
from (select *, unnest([0, 1, 2]) as back from good_packets where iaq is not null)
group by all
having n_packets >= 3 and round(mean_iaq, 6) > 150

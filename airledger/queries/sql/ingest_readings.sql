-- uses: accepted_packets, channel_values
select * exclude (sensor_description) from channel_values semi join accepted_packets using (seq)

select readings.*, node_id, sensor_ts from readings join packets using (packet_id)

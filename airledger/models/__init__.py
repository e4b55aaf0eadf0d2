"""Statistical models for sensor data and official measurement series."""

-- uses: sensor_history
-- The result of `replace_sensors` without `attrs`, whose spelling is open.
select * exclude (served, given_attrs) from sensor_history

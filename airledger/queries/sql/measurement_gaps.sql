-- uses: usable_measurements
select station, pollutant, ts + interval 1 hour as gap_start, next_ts - interval 1 hour as gap_end,
    step - 1 as n_hours, (
        select count(*) from measurements as m
        where m.station = u.station and m.pollutant = u.pollutant and m.value < 0
            and m.ts between u.ts and u.next_ts and m.ts = date_trunc('hour', m.ts)
    ) as n_marked
from usable_measurements as u
where step > 1

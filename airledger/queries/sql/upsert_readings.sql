-- uses: validate_staged_readings
with winners as (
    from staged_readings
    where seq in (select seq from validate_staged_readings where is_valid)
    qualify row_number() over (partition by packet_id, sensor_id order by seq desc) = 1
)
select packet_id, sensor_id,
    coalesce(w.r1, r.r1) as r1, coalesce(w.r2, r.r2) as r2, coalesce(w.volt, r.volt) as volt, seq,
    case when seq is null then 'kept' when r.r2 is null then 'inserted' else 'updated' end as outcome
from readings as r full join winners as w using (packet_id, sensor_id)

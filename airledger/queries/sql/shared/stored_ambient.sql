with fields as (
    select packet_id, entry.key, arg_max(entry.value::varchar, entry.id) as text
    from packets, json_each(case when json_valid(attrs) then attrs end) as entry
    group by all
), numbers as (
    select *,
    case when regexp_full_match(text, '"?(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)"?')
        and abs(try_cast(trim(text, '"') as double)) < 1e15
        then try_cast(trim(text, '"') as double) end as number
    from fields
), wide as (
    select packet_id,
        max(number) filter (key = 'G') as g,
        max(number) filter (key = 'H') as h,
        max(number) filter (key = 'P') as p,
        max(number) filter (key = 'T') as t,
        max(number) filter (key = 'RH') as rh,
        max(number) filter (key = 'TH') as th,
        max(number) filter (key = 'CFG') as cfg,
        max(number) filter (key = 'CO2') as co2,
        max(number) filter (key = 'IAQ') as iaq,
        max(number) filter (key = 'VOC') as voc,
        max(number) filter (key = 'IAC_comp') as iac_comp
    from numbers
    group by packet_id
)
select packet_id, node_id, sensor_ts, g, h,
    coalesce(packets.p, wide.p) as p,
    coalesce(packets.t, wide.t) as t,
    coalesce(packets.rh, wide.rh) as rh,
    th, cfg, co2, iaq, voc, iac_comp
from packets left join wide using (packet_id)

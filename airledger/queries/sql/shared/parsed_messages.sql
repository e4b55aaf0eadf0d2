-- uses: json_objects, message_fields
select *,
    to_timestamp(floor((case when millis between 0 and 1e14 then millis end + 500) / 1000))
        as sensor_ts,
    case
        when kind is null or kind not in ('packet', 'register', 'replace') then 'unknown_kind'
        when document is null then 'bad_json'
        when (node_name is not null and case kind
            when 'packet' then millis between 0 and 1e14 and n_weather = 3
            when 'register' then n_coordinates = 2 and has_description and n_slots = n_labels
                and (n_slots = 0 or sensor_attrs is not null)
            else n_slots > 0 and n_slots = n_labels and sensor_attrs is not null
        end) is not true then 'bad_fields'
        when kind = 'register' and (abs(lat) <= 90 and abs(lon) <= 180) is not true
            then 'bad_coordinates'
    end as fault
from json_objects left join (
    select seq,
        max(string) filter (key = 'node_id') as node_name,
        max(number) filter (key = 'timestamp') as millis,
        max(number) filter (key = 'P') as p,
        max(number) filter (key = 'T') as t,
        max(number) filter (key = 'RH') as rh,
        max(number) filter (key = 'IAQ') as iaq,
        max(number) filter (key = 'VOC') as voc,
        count(*) filter (key in ('P', 'T', 'RH') and (number is not null or text = 'null'))
            as n_weather,
        count(number) filter (key in ('lat', 'lon')) as n_coordinates,
        try_cast(trim(max(text) filter (key = 'lat'), '"') as decimal(9, 4)) as lat,
        try_cast(trim(max(text) filter (key = 'lon'), '"') as decimal(9, 4)) as lon,
        max(string) filter (key = 'description') as description,
        bool_or(key = 'description' and (string is not null or text = 'null')) as has_description,
        count(*) filter (key glob 'S*_ID') as n_slots,
        count(string) filter (key glob 'S*_ID') as n_labels,
        max(text) filter (key = 'attrs' and starts_with(text, '{')) as sensor_attrs
    from message_fields
    group by seq
) using (seq)

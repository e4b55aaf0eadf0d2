-- uses: json_objects
select seq, key, text,
    case when regexp_full_match(text, '"?(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)"?')
        and abs(try_cast(trim(text, '"') as double)) < 1e15
        then try_cast(trim(text, '"') as double) end as number,
    case when starts_with(text, '"') then text::json ->> '$' end as string
from (
    select seq, entry.key, arg_max(coalesce(entry.value::varchar, 'null'), entry.id) as text
    from json_objects, json_each(document) as entry
    group by all
)

with listed as (
    select * exclude (body),
        case when json_valid(body) then json_extract(body, '$.value[0].dataArray[*]') end as entries
    from observation_pages
), split as (
    select * exclude (pair), string_split(pair ->> '$[0]', '/') as ends, (pair -> '$[1]')::varchar as text
    from (
        select * exclude (entries), unnest(entries) as pair, generate_subscripts(entries, 1) as pair_no
        from listed
    )
), timed as (
    select *, [
        case when regexp_full_match(
            one, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.000)?(Z|[-+](0\d|1[0-7]):[0-5]\d)')
        then try_cast(one as timestamptz) end
        for one in ends
    ] as instants
    from split
)
select * exclude (ends, text, instants), instants[1] as start_ts, instants[2] as ts,
    case when regexp_full_match(text, '"?(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)"?')
        and abs(try_cast(trim(text, '"') as double)) < 1e15
        then try_cast(trim(text, '"') as double) end as result,
    round(result)::bigint as value,
    case
        when len(ends) != 2 or start_ts is null or ts is null then 'bad_interval'
        when result is null then 'bad_result'
    end as reason
from timed

-- Each message once, with `document` set if its body is a strict JSON object. DuckDB itself would
-- also accept NaN, infinities and trailing commas.
select *,
    case when json_valid(body) and regexp_matches(body, '^\s*\{')
        and not regexp_matches(
            regexp_replace(body, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
        then body end as document
from (select distinct * from node_messages)

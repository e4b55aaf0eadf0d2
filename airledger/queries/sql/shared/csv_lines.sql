-- Every non-empty line of every page with its cells; the header is line 0. Windows-1252 differs from
-- Latin-1 only in the 32 bytes from 0x80.
with texts as (
    select * exclude (body), array_to_string([
        if(code between 128 and 159, '€�‚ƒ„…†‡ˆ‰Š‹Œ�Ž��‘’“”•–—˜™š›œ�žŸ'[code - 127], chr(code))
        for code in [('0x' || digits)::int for digits in regexp_extract_all(hex(body), '..')]
    ], '') as text
    from bulletin_pages
), lines as (
    select * exclude (text, kept), unnest(kept) as line, generate_subscripts(kept, 1) - 1 as line_no
    from (select *, [one for one in regexp_split_to_array(text, '\r?\n') if one != ''] as kept from texts)
)
select *, [
    if(regexp_full_match(cell, '"([^"]|"")*"'), replace(cell[2:-2], '""', '"'), cell)
    for cell in regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
] as cells
from lines

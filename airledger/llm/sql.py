"""Reference implementations of selected queries in DuckDB SQL, over `documents` and `pages`.

These statements are not designed to scale. The tests compare their results with the Spark output.
"""

EXACT_DUPLICATE_GROUPS = """
select doc_id,
       max(doc_id) over copies as keep_id,
       count(*) over copies as group_size,
       doc_id = max(doc_id) over copies as kept,
       sha256(coalesce(text, '')) as text_sha256
from documents
window copies as (partition by coalesce(text, ''))
"""

# The columns of `rule_verdicts` that do not depend on compression.
TEXT_COUNTS = r"""
with texts as (
    select doc_id,
           coalesce(text, '') as body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') as words,
           [line for line in string_split(body, chr(10)) if regexp_matches(line, '[^\x20\x09-\x0D]')] as lines
    from documents
),
placed as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts),
triples as (
    select doc_id, place, word || ' ' || lead(word) over next || ' ' || lead(word, 2) over next as triple
    from placed
    window next as (partition by doc_id order by place)
),
repeated as (
    select doc_id, place from triples where triple is not null
    qualify count(*) over (partition by doc_id, triple) > 1
),
covered as (
    select doc_id, count(distinct place + step) as n from repeated, range(3) steps(step) group by all
)
select doc_id,
       len(words) as n_words,
       coalesce(list_sum([length(word) for word in words]), 0)::bigint as word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) as n_symbols,
       len(lines) - len(list_distinct(lines)) as n_dup_lines,
       coalesce(n, 0) as n_repeat_words,
       n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed
from texts left join covered using (doc_id)
"""

# The columns of `warc_round_trip`, with the digest in hexadecimal.
ARCHIVED_PAGES = """
select page_id,
       strlen(coalesce(html, '')) as payload_bytes,
       sha1(coalesce(html, '')) as payload_digest,
       if(page_id = max(page_id) over copies, 'response', 'revisit') as record_type,
       nullif(max(page_id) over copies, page_id) as refers_to
from pages
window copies as (partition by coalesce(html, ''))
"""

with marked as (
    select *, received_at > lag(received_at) over arrival + interval 300 seconds as starts
    from (select distinct seq, sender, kind, received_at from node_messages where sender is not null)
    window arrival as (partition by sender order by received_at)
)
select sender, min(received_at) as session_start, max(received_at) as session_end,
    count(*) as n_messages, count(*) filter (kind = 'packet') as n_packets
from (
    select *, count(*) filter (starts) over (partition by sender order by received_at) as session
    from marked
)
group by sender, session

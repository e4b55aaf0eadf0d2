-- uses: pairs
select seq, 0::bigint as pair_no, datastream_id, job,
    case
        when datastream_id not in (select datastream_id from datastreams) then 'unknown_datastream'
        when json_valid(body) is not true then 'bad_json'
        when seq not in (select seq from pairs) then 'no_data'
    end as reason
from observation_pages
where reason is not null
union all
select seq, pair_no, datastream_id, job, reason
from pairs semi join datastreams using (datastream_id)
where reason is not null

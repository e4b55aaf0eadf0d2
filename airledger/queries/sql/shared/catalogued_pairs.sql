-- uses: pairs
from pairs join datastreams using (datastream_id) where reason is null

-- uses: poll_observations
from poll_observations where seq is not null

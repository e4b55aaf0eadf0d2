"""Request types and fetchers for the two official feeds."""

import json
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from typing import Any
from urllib.parse import quote, urlencode, urlsplit
from urllib.request import urlopen

from airledger.operators.bulletins import ENCODING, HEADER_NAMES
from airledger.operators.observations import POLL_SIZE, YEAR_PAGE_SIZE


class BadResponseError(OSError):
    """Raised when a feed returns an error page or a truncated response instead of data."""


@dataclass(frozen=True)
class BulletinRequest:
    """A request for one CSV feed page, given comma-separated station IDs and an inclusive date range."""

    station_list: str
    date_from: date
    date_to: date
    archived: bytes | None = field(default=None, repr=False)

    def path(self) -> str:
        """Return the request path relative to the feed's base URL."""
        return f"{self.date_from},{self.date_to}/{self.station_list}"

    def continuation(self, body: bytes) -> None:
        """Validate the CSV header. Responses are never split, so there is no continuation request."""
        header = body.lstrip().partition(b"\n")[0].decode(ENCODING, "replace")
        if header and not all(name in header for name in HEADER_NAMES.values()):
            raise BadResponseError("the page has no CSV header")

    def is_last(self, body: bytes | None) -> bool:
        """Return whether to stop fetching older pages.

        A response with no data rows marks the end of the history. After a failed request, older pages
        must be deferred because the loader processes a run's pages in the order they landed.
        """
        return body is None or sum(1 for line in body.splitlines() if line) < 2


@dataclass(frozen=True)
class ObservationRequest:
    """A request for one JSON feed page: a datastream's observations in a time range, or its latest.

    `next_query` holds the next page's query string when the feed paginates a range.
    """

    datastream_id: int
    range_start: datetime | None = None
    range_end: datetime | None = None
    next_query: str | None = None
    archived: bytes | None = field(default=None, repr=False)

    def path(self) -> str:
        """Return the OGC SensorThings path and query relative to the feed's base URL.

        The bounds are inclusive: exclusive bounds would drop the first and last hour of every year.
        """
        params = {"$resultFormat": "dataArray", "$select": "phenomenonTime,result"}
        if self.range_start is None:
            params |= {"$orderby": "phenomenonTime desc", "$top": POLL_SIZE}
        else:
            start = self.range_start.isoformat()
            end = self.range_end.isoformat()
            time_filter = f"phenomenonTime ge {start} and phenomenonTime le {end}"
            params |= {
                "$orderby": "phenomenonTime asc",
                "$top": YEAR_PAGE_SIZE,
                "$filter": time_filter,
            }
        query_string = self.next_query or urlencode(params, safe="$,:", quote_via=quote)
        return f"Datastreams({self.datastream_id})/Observations?{query_string}"

    def continuation(self, body: bytes) -> "ObservationRequest | None":
        """Validate the response and return the request for the next page of the range, if any.

        Only the next link's query string is used, so a response cannot redirect the fetcher elsewhere.
        """
        try:
            document = json.loads(
                body.decode(), parse_int=str, parse_constant=_reject_json_constant
            )
        except (ValueError, RecursionError) as error:
            raise BadResponseError("the page is not JSON") from error
        next_link = (
            document.get("@iot.nextLink") if isinstance(document, dict) else None
        )
        if (
            self.range_start is None
            or not isinstance(next_link, str)
            or body == self.archived
        ):
            return None
        return replace(
            self,
            next_query=quote(urlsplit(next_link).query, safe="$,:=&%+"),
            archived=None,
        )

    def is_last(self, body: bytes | None) -> bool:
        """Always return False, since a failed or empty year does not affect the other years."""
        return False


Request = BulletinRequest | ObservationRequest

# Returns the response body, or raises `OSError` if it is currently unavailable. Runs on executors.
Fetcher = Callable[[Request], bytes]


@dataclass(frozen=True)
class UrlFetcher:
    """Fetches a feed's pages using paths relative to its base URL."""

    base_url: str
    timeout_seconds: float = 60.0

    def __call__(self, request: Request) -> bytes:
        url = f"{self.base_url.rstrip('/')}/{request.path()}"
        with urlopen(url, timeout=self.timeout_seconds) as response:
            return response.read()


def from_archive(request: Request) -> bytes:
    """Return the response body from the downloader's archive. Used as the offline fetcher."""
    if request.archived is None:
        raise FileNotFoundError("the archive has no such page")
    return request.archived


def _reject_json_constant(constant: str) -> Any:
    raise ValueError(f"{constant} is not JSON")

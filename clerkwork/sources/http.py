"""Fetch a DataFrame of URLs from Spark tasks, with rate limiting and retries."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clerkwork.schemas import BINARY, INT, TIMESTAMP_NTZ, build_schema


class HttpResponse(NamedTuple):
    """An HTTP response. ``retry_after`` is the delay in seconds requested by the server."""

    status: int | None
    content: bytes | None
    retry_after: float | None = None


# Takes a URL and returns an ``HttpResponse`` or a (status, content) tuple. An OSError counts as no response.
Fetch = Callable[[str], tuple]

HTTP_OK = HTTPStatus.OK.value
HTTP_RESPONSE_SCHEMA = build_schema(
    fetched_at=TIMESTAMP_NTZ, http_status=INT, content=BINARY
)

MAX_CONCURRENT_REQUESTS = 8
TIMEOUT_SECONDS = 30
RESPONSES_PER_BATCH = 256

# The delay before each retry, and the statuses that trigger one. None means no response.
RETRY_BACKOFF_SECONDS = (0.2, 0.6)
RETRYABLE_STATUSES = {None, 408, 429, 500, 502, 503, 504}

# The maximum time a task waits while the server continuously throttles it with Retry-After.
MAX_WAIT_SECONDS = 600


def http_get(address: str) -> HttpResponse:
    """Fetch an http, https or file URL."""
    try:
        with urllib.request.urlopen(address, timeout=TIMEOUT_SECONDS) as response:
            return HttpResponse(response.status or HTTP_OK, response.read())
    except urllib.error.HTTPError as error:
        return HttpResponse(
            error.code,
            error.read(),
            seconds_to_wait(error.headers.get("Retry-After", "")),
        )


def seconds_to_wait(retry_after: str) -> float | None:
    """Parse a ``Retry-After`` header (seconds or a date) into a delay in seconds, or None if it is invalid."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    try:
        retry_at = parsedate_to_datetime(retry_after)
    except ValueError:
        return None
    return max(
        0.0,
        (
            retry_at.replace(tzinfo=retry_at.tzinfo or UTC) - datetime.now(UTC)
        ).total_seconds(),
    )


class RateLimitedClient:
    """Send a task's requests sequentially, at least ``interval`` seconds apart, honouring ``Retry-After``."""

    def __init__(
        self,
        fetch: Fetch,
        interval: float = 0,
        initial_delay: float = 0,
        patience: float = MAX_WAIT_SECONDS,
    ):
        self._fetch = fetch
        self._interval = interval
        self._patience = patience
        self._next_request = time.monotonic() + initial_delay
        self._put_off_since = None
        self._put_off_with = None

    def ask_all(self, urls: list[str]) -> list[tuple]:
        """Return an ``HTTP_RESPONSE_SCHEMA`` row per URL, retrying transient failures after the first pass."""
        responses = [self._ask(url) for url in urls]
        for backoff in RETRY_BACKOFF_SECONDS:
            retry_indices = [
                index
                for index, (_, status, _) in enumerate(responses)
                if status in RETRYABLE_STATUSES
            ]
            time.sleep(backoff if retry_indices else 0)
            for index in retry_indices:
                responses[index] = self._ask(urls[index])
        return responses

    def _ask(self, address: str) -> tuple:
        """Fetch one URL. Throttled requests use no retries; past the wait limit, fail fast until Retry-After ends."""
        while not self._is_out_of_patience():
            time.sleep(max(0.0, self._next_request - time.monotonic()))
            self._next_request = time.monotonic() + self._interval
            try:
                status, content, retry_after = HttpResponse(*self._fetch(address))
            except (OSError, HTTPException):
                status, content, retry_after = HttpResponse(None, None)
            if retry_after is None or status not in RETRYABLE_STATUSES:
                self._put_off_since = None
                return _utc_now(), status, content
            if self._put_off_since is None:
                self._put_off_since, self._put_off_with = time.monotonic(), status
            self._next_request = max(
                self._next_request,
                time.monotonic() + max(retry_after, RETRY_BACKOFF_SECONDS[0]),
            )
        return _utc_now(), self._put_off_with, None

    def _is_out_of_patience(self) -> bool:
        if self._put_off_since is None:
            return False
        return self._next_request > max(
            self._put_off_since + self._patience, time.monotonic()
        )


def fetch_all(
    requests: DataFrame,
    fetch: Fetch = http_get,
    max_requests: int = MAX_CONCURRENT_REQUESTS,
    per_second: float | None = None,
) -> DataFrame:
    """Fetch every ``address`` and add the columns ``fetched_at`` (UTC), ``http_status`` and ``content``.

    Runs ``max_requests`` tasks, each sending one request at a time. The tasks split the ``per_second`` rate
    limit evenly and stagger their starts, so the limit holds without coordination. Each URL gets up to three
    attempts, and the last response is kept. Every action on the result repeats the requests, so materialize
    it before use.
    """
    if max_requests < 1 or (per_second is not None and per_second <= 0):
        raise ValueError(
            "the number of requests, at once and per second, must be positive"
        )
    response_type = pa.struct(to_arrow_schema(HTTP_RESPONSE_SCHEMA))
    output_schema = StructType([*requests.schema, *HTTP_RESPONSE_SCHEMA])
    column_names = output_schema.names
    interval = 1 / per_second if per_second else 0

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = RateLimitedClient(
            fetch,
            max_requests * interval,
            TaskContext.get().partitionId() % max_requests * interval,
        )
        for batch in batches:
            for start in range(0, batch.num_rows, RESPONSES_PER_BATCH):
                chunk = batch.slice(start, RESPONSES_PER_BATCH)
                responses = pa.array(
                    client.ask_all(chunk["address"].to_pylist()), response_type
                )
                yield pa.record_batch(
                    [*chunk.columns, *responses.flatten()], names=column_names
                )

    return requests.repartition(max_requests, "address").mapInArrow(
        fetch_partition, output_schema
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)

"""Poll the till sales API from the executors."""

import sys
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from http.client import HTTPException, IncompleteRead

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

# End-to-end request timeout, from DNS lookup to the last byte of the response.
TIMEOUT_SECONDS = 10
REQUESTS_PER_TASK = 16

# Takes a URL and a timeout and returns the status code and body. Raises if there is no response.
Fetch = Callable[[str, float], tuple[int, str | None]]

_RESPONSE_SCHEMA = pa.schema(
    [
        ("url", pa.string()),
        ("fetched_at", pa.timestamp("us", tz="UTC")),
        ("status_code", pa.int32()),
        ("body", pa.string()),
        ("error", pa.string()),
    ]
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """GET a URL. HTTP error statuses are returned, not raised. Reading the body is aborted after `timeout`."""
    deadline = time.monotonic() + timeout
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"not an HTTP URL: {url}")
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        body = bytearray()
        while chunk := response.read1(2**16):
            body += chunk
            if time.monotonic() > deadline:
                raise _timeout_error(timeout)
        if missing_bytes := getattr(response, "length", None):
            raise IncompleteRead(bytes(body), missing_bytes)
        return response.status, body.decode(
            response.headers.get_content_charset() or "utf-8", errors="replace"
        )


def _timeout_error(timeout: float) -> TimeoutError:
    return TimeoutError(f"no whole answer in {timeout} seconds")


def _fetch_with_deadline(
    url: str, fetch: Fetch, timeout: float
) -> tuple[int, str | None]:
    """Run `fetch` in a daemon thread, abandoning the thread if it exceeds `timeout`.

    A socket timeout is not enough: it resets on every byte received and does not cover DNS lookups.
    """
    future = Future()

    def send_request() -> None:
        try:
            future.set_result(fetch(url, timeout))
        except Exception as error:
            future.set_exception(error)

    threading.Thread(target=send_request, daemon=True).start()
    if wait([future], timeout).not_done:
        raise _timeout_error(timeout)
    return future.result()


def _poll_endpoint(url: str, fetch: Fetch, timeout: float) -> dict:
    response = {"url": url}
    try:
        response["status_code"], response["body"] = _fetch_with_deadline(
            url, fetch, timeout
        )
    except (OSError, HTTPException, ValueError, LookupError) as error:
        response["error"] = f"{type(error).__name__}: {error}"
    return response | {"fetched_at": time.time_ns() // 1000}


def fetch_sales(
    tills_df: DataFrame,
    fetch: Fetch = http_get,
    timeout: float = TIMEOUT_SECONDS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Request each distinct `url` once and return the `api_responses` columns plus `error`.

    `error` is set if no complete response arrived in time. Every action on the result repeats the
    requests and may return different sales, so write it to storage before using it.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            for batch in batches:
                urls = batch.column("url").to_pylist()
                responses = pool.map(
                    lambda url: _poll_endpoint(url, fetch, timeout), urls
                )
                yield pa.RecordBatch.from_pylist(list(responses), _RESPONSE_SCHEMA)

    # The work is bound by network latency, not data size, so AQE must not coalesce these small partitions.
    num_partitions = (
        num_partitions or tills_df.sparkSession.sparkContext.defaultParallelism
    )
    urls_df = (
        tills_df.select("url").dropna().distinct().repartition(num_partitions, "url")
    )
    responses_df = urls_df.mapInArrow(
        fetch_batches,
        "url string, fetched_at timestamp, status_code int, body string, error string",
    )
    return responses_df.select(xxhash64("url", "fetched_at").alias("fetch_id"), "*")

"""Test endpoint polling and response landing. All network calls are replaced with fakes."""

import email.message
import http.client
import io
import time
import urllib.error
import urllib.response
import uuid
from types import SimpleNamespace

import pytest

from tests.building import create_df, line, order, response
from tests.comparing import rows_of
from tillhouse import schemas
from tillhouse.plans.extract import poll_tills
from tillhouse.sources.endpoints import _poll_endpoint, http_get
from tillhouse.sources.tables import read_parquet_recursive


def make_fake_fetch():
    def fetch(url: str, timeout: float) -> tuple[int, str]:
        if "silent" in url:
            raise TimeoutError(f"after {timeout} seconds")
        return (503, "busy") if "busy" in url else (200, uuid.uuid4().hex)

    return fetch


def test_each_till_is_polled_once_and_errors_are_recorded(spark, tmp_path):
    tills_df = create_df(
        spark, "url string", [("fine",), ("fine",), ("busy",), ("silent",), (None,)]
    )
    responses_df = poll_tills(tills_df, str(tmp_path), "a", make_fake_fetch())
    assert rows_of(responses_df, "url", "status_code", "error") == [
        ("busy", 503, None),
        ("fine", 200, None),
        ("silent", None, "TimeoutError: after 10 seconds"),
    ]


def test_polling_is_idempotent_per_poll_id(spark, tmp_path):
    tills_df = create_df(spark, "url string", [(f"till-{n}",) for n in range(40)])
    # Simulate the uncommitted output of an interrupted poll.
    (tmp_path / "poll=a" / "attempt=1" / "_temporary").mkdir(parents=True)
    first_poll, rerun, next_poll = (
        rows_of(poll_tills(tills_df, str(tmp_path), poll_id, make_fake_fetch()))
        for poll_id in "aab"
    )
    assert first_poll == rerun != next_poll
    stored_df = read_parquet_recursive(spark, str(tmp_path), schemas.API_RESPONSES)
    assert stored_df.select("fetch_id").distinct().count() == 80


def test_http_get_handles_success_and_error_statuses(monkeypatch):
    headers = email.message.Message()
    headers["Content-Type"] = "application/json; charset=latin-1"

    def fake_urlopen(request, timeout):
        assert timeout == 10
        body = io.BytesIO("café".encode("latin-1"))
        if request.full_url.endswith("/down"):
            raise urllib.error.HTTPError(request.full_url, 500, "down", headers, body)
        return urllib.response.addinfourl(body, headers, request.full_url, 200)

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert http_get("https://till.example/sale", 10) == (200, "café")
    assert http_get("https://till.example/down", 10) == (500, "café")
    with pytest.raises(ValueError):
        http_get("file:///tmp/sale.json", 10)


class SlowConnection(io.RawIOBase):
    """Fake connection that returns its initial bytes, then one byte every few milliseconds until `ended` is set."""

    def __init__(self, initial_bytes: bytes):
        self.waiting = io.BytesIO(initial_bytes)
        self.ended = False

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        time.sleep(0.005)
        return self.waiting.readinto(buffer) or io.BytesIO(
            b"" if self.ended else b"x"
        ).readinto(buffer)


def make_fake_urlopen(connection: io.IOBase):
    def urlopen(request, timeout):
        http_response = http.client.HTTPResponse(
            SimpleNamespace(makefile=lambda mode: io.BufferedReader(connection))
        )
        http_response.begin()
        return http_response

    return urlopen


@pytest.mark.parametrize(
    "start", [b"", b"OK\r\n\r\n", b"OK\r\nContent-Length: 9999\r\n\r\n"]
)
def test_slow_response_times_out_at_deadline(monkeypatch, start):
    connection = SlowConnection(b"HTTP/1.1 200 " + start)
    monkeypatch.setattr("urllib.request.urlopen", make_fake_urlopen(connection))
    start_time = time.monotonic()
    result = _poll_endpoint("https://till.example/", http_get, 0.3)
    connection.ended = True
    assert result["error"] == "TimeoutError: no whole answer in 0.3 seconds"
    assert 0.3 <= time.monotonic() - start_time < 5


def test_truncated_response_is_recorded_as_error(monkeypatch):
    connection = io.BytesIO(b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\n{}")
    monkeypatch.setattr("urllib.request.urlopen", make_fake_urlopen(connection))
    assert _poll_endpoint("https://till.example/", http_get, 10)["error"].startswith(
        "IncompleteRead"
    )


def test_hanging_request_is_recorded_as_timeout_after_ten_seconds(spark, tmp_path):
    def fetch(url: str, timeout: float) -> tuple[int, str]:
        time.sleep(3600 if url == "slow" else 0)
        return 200, "{}"

    responses_df = poll_tills(
        create_df(spark, "url string", [("fine",), ("slow",)]),
        str(tmp_path),
        "a",
        fetch,
    )
    assert rows_of(responses_df, "url", "status_code", "error") == [
        ("fine", 200, None),
        ("slow", None, "TimeoutError: no whole answer in 10 seconds"),
    ]

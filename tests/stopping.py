"""Fault injection that fails a job after its files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from tillhouse import storage


@contextmanager
def stop_before_commit(number: int = 1) -> Iterator[None]:
    """Fail the `number`-th commit across all versioned tables and assert that the block raises."""
    original_publish, calls = storage.publish_text, []

    def publish_or_fail(*args) -> None:
        calls.append(args)
        if len(calls) == number:
            raise RuntimeError("stopped by the test")
        original_publish(*args)

    with mock.patch.object(storage, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield

"""Tests for bulk files, chunked delivery, per-item responses and retries."""

import io
import json
import math
import urllib.error

import pytest
from docviews.catalog.views import GENRES
from docviews.retry import ExponentialBackoff
from tests.support.site import stop


def test_backoff_doubles_up_to_ten_seconds_until_attempts_are_exhausted():
    delays = []

    def refuse_connection():
        raise ConnectionRefusedError

    with pytest.raises(ConnectionRefusedError):
        ExponentialBackoff(attempts=9, sleep=delays.append).run(refuse_connection)
    assert delays == [0.2, 0.4, 0.8, 1.6, 3.2, 6.4, 10, 10]

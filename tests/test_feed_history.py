"""Fetching area histories from files, with retries, and joining both sources under area ids."""

import json
import tracemalloc

import pytest

from alertcast.plans import alerts
from alertcast.sources import feed_history


def test_a_source_that_fails_twice_is_read_on_the_third_try():
    answers, waits = [OSError("down"), b"{broken", b'{"alerts": 2, "data": [{"id": 1}, 7]}'], []

    def get(address, timeout):
        answer = answers.pop(0)
        if isinstance(answer, Exception):
            raise answer
        return answer

    assert feed_history.fetch_records("a", 4, 0.5, 1, get, waits.append) == (3, None, [{"id": 1}])
    assert waits == [0.5, 1.0]
    answers[:] = [OSError("down")] * 4
    waits.clear()
    assert feed_history.fetch_records("a", 4, 0.5, 1, get, waits.append) == (4, "OSError: down", [])
    assert waits == [0.5, 1.0, 2.0]


def test_a_long_history_is_never_held_whole(tmp_path):
    """Made-up records of one area, 5 MB of text."""
    path = tmp_path / "7" / "alerts" / "month_ago.json"
    path.parent.mkdir(parents=True)
    path.write_text(json.dumps({"note": [1], "data": [{"id": k, "text": "x" * 230} for k in range(20_000)]}))
    reader = feed_history.FeedHistoryReader({"path": f"file://{tmp_path}", "areas": "7"})
    tracemalloc.start()
    rows = sum(row[:4] == (7, 1, None, k) and json.loads(row[4])["id"] == k for k, row in enumerate(reader.read(reader.partitions()[0])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 20_000
    assert peak < 2_000_000

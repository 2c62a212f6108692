"""The alert feed's per-area history as a Spark data source.

Every area has its own address, ``BASE/AREA_UID/alerts/PERIOD.json``. The areas are
dealt over partitions, so executors fetch in parallel while each keeps a pause
between its own requests. A failed fetch is tried again after a wait that doubles
each time; an area that keeps failing gives a row with the error and stops nothing.

An answer is parsed while it arrives, and its records wait in a temporary file until
its end has been read without an error, so an executor never holds a whole history.

    spark.dataSource.register(FeedHistorySource)
    spark.read.format("feed_history").option("areas", "1,2,3").load("https://feed.example/v1")
"""

from __future__ import annotations

import codecs
import io
import json
import tempfile
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any, BinaryIO

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

WRAPPERS = ("alerts", "data", "items")
PIECE_BYTES = 1 << 16
SCHEMA = "area_uid int, attempts int, error string, position int, record string"


def fetch(address: str, timeout: float) -> BinaryIO:
    return urllib.request.urlopen(address, timeout=timeout)


class JsonText:
    """The text of a JSON document, read in pieces and taken value by value."""

    def __init__(self, body: BinaryIO):
        start = body.read(PIECE_BYTES)
        self.body, self.text, self.at, self.ended = body, "", 0, False
        self.decoder = codecs.getincrementaldecoder(json.detect_encoding(start))("surrogatepass")
        self._add(start)

    def _add(self, piece: bytes) -> None:
        self.ended = not piece
        self.text, self.at = self.text[self.at :] + self.decoder.decode(piece, final=self.ended), 0

    def next_sign(self) -> str:
        """The next character that is not blank, which stays; empty at the end."""
        while True:
            while self.at < len(self.text) and self.text[self.at] in " \t\n\r":
                self.at += 1
            if self.at < len(self.text) or self.ended:
                return self.text[self.at : self.at + 1]
            self._add(self.body.read(PIECE_BYTES))

    def take(self, signs: str) -> str:
        """Pass the next character, which must be one of ``signs``."""
        sign = self.next_sign()
        if not sign or sign not in signs:
            raise json.JSONDecodeError(f"Expecting one of {signs}", self.text, self.at)
        self.at += 1
        return sign

    def value(self) -> Any:
        """Pass and return the next value; reads on while it may be cut off."""
        self.next_sign()
        while True:
            try:
                value, end = json.JSONDecoder().raw_decode(self.text, self.at)
                if end < len(self.text) or self.ended:
                    self.at = end
                    return value
            except json.JSONDecodeError:
                if self.ended:
                    raise
            # Twice as much each time, so that a long value is not parsed again for every piece.
            self._add(self.body.read(max(PIECE_BYTES, len(self.text) - self.at)))

    def items(self) -> Iterator[Any]:
        """The values of the array that comes next."""
        self.take("[")
        if self.next_sign() == "]":
            self.take("]")
            return
        while True:
            yield self.value()
            if self.take(",]") == "]":
                return


def records_of(body: bytes | BinaryIO, keep: Callable[[Iterable[dict]], Any] = list) -> Any:
    """The objects of an answer: an array, or the first array under a known key.

    ``keep`` takes them one by one, and what it returns is returned.
    """
    with io.BytesIO(body) if isinstance(body, bytes) else body as source:
        text, found = JsonText(source), {}

        def objects() -> Iterator[dict]:
            return (record for record in text.items() if isinstance(record, dict))

        if text.next_sign() == "[":
            found[WRAPPERS[0]] = keep(objects())
        elif text.next_sign() == "{":
            text.take("{")
            more = text.next_sign() != "}" or text.take("}") != "}"
            while more:
                if text.next_sign() != '"':
                    text.take('"')
                key = text.value()
                text.take(":")
                found.pop(key, None)
                if key in WRAPPERS and text.next_sign() == "[":
                    found[key] = keep(objects())
                else:
                    text.value()
                more = text.take(",}") == ","
        else:
            text.value()
        if text.next_sign():
            raise json.JSONDecodeError("Extra data", text.text, text.at)
    for key in WRAPPERS:
        if key in found:
            return found[key]
    raise ValueError("the answer holds no list of records")


class RecordFile:
    """Records in a temporary file, one a line, which is gone when it is closed."""

    def __init__(self, records: Iterable[dict]):
        self.file = tempfile.TemporaryFile("w+", encoding="utf-8", errors="surrogatepass", newline="\n")
        self.filled = False
        for record in records:
            self.file.write(json.dumps(record, ensure_ascii=False) + "\n")
            self.filled = True

    def __iter__(self) -> Iterator[str]:
        with self.file:
            self.file.seek(0)
            for line in self.file:
                yield line[:-1]


def fetch_records(
    address: str,
    tries: int,
    wait: float,
    timeout: float,
    get: Callable[[str, float], bytes | BinaryIO] = fetch,
    sleep: Callable[[float], None] = time.sleep,
    keep: Callable[[Iterable[dict]], Any] = list,
) -> tuple[int, str | None, Any]:
    """Attempts made, the last error or None, and the records as ``keep`` returns them."""
    error = None
    for attempt in range(1, tries + 1):
        try:
            return attempt, None, records_of(get(address, timeout), keep)
        except (OSError, ValueError) as problem:
            error = f"{type(problem).__name__}: {problem}"
            if attempt < tries:
                sleep(wait * 2 ** (attempt - 1))
    return tries, error, keep(())


@dataclass
class AreaGroup(InputPartition):
    areas: list[int]


class FeedHistoryReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.base = options["path"].rstrip("/")
        self.areas = [int(area) for area in options["areas"].split(",") if area]
        self.period = options.get("period", "month_ago")
        self.groups = int(options.get("groups", 8))
        self.tries = int(options.get("tries", 4))
        self.wait, self.pause, self.timeout = (float(options.get(k, v)) for k, v in (("wait", 1), ("pause", 0.1), ("timeout", 30)))

    def partitions(self) -> list[InputPartition]:
        return [AreaGroup(self.areas[k :: self.groups]) for k in range(min(self.groups, len(self.areas)))]

    def read(self, partition: AreaGroup) -> Iterator[tuple]:
        for number, area in enumerate(partition.areas):
            if number:
                time.sleep(self.pause)
            address = f"{self.base}/{area}/alerts/{self.period}.json"
            attempts, error, records = fetch_records(address, self.tries, self.wait, self.timeout, keep=RecordFile)
            if not records.filled:
                yield area, attempts, error or "no records", None, None
            for position, record in enumerate(records):
                yield area, attempts, None, position, record


class FeedHistorySource(DataSource):
    """Options: areas (comma-separated ids), period, groups, tries, wait, pause and timeout in seconds."""

    @classmethod
    def name(cls) -> str:
        return "feed_history"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedHistoryReader(dict(self.options))

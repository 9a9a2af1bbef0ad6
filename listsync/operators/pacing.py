"""Delivering no faster than the mailing-list service allows.

The allowed rate is shared out: each sender may start a fixed number of attempts in
any second, and spaces them evenly. A refused request waits, twice as long after
each refusal, in a queue by the time at which it may be tried again. A sender takes
from it what is due, and otherwise sends new requests, so a waiting one holds up no
other; the queue stays as short as the rate times the longest wait.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from listsync.operators.delivery import rounds_of, spread_over_senders

REFUSED = (429, 503)
FIRST_WAIT_MS = 1000
ATTEMPTS = ("email string, attempt int, method string, path string, http_status int, body string, "
            "sent_ms bigint")

# Ship senders and clocks to the Python workers by value, as for other deliveries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PacedTransport(Protocol):
    """Sends one request and returns ``(http_status, body)``; status 0 means no
    response."""

    def send(self, method: str, path: str, payload: str, email: str) -> tuple[int, str | None]:
        ...


class DryRun:
    """Sends nothing and accepts every request."""

    def send(self, method, path, payload, email):
        return 200, "{}"


class RealClock:
    """Milliseconds since the run began, on the wall."""

    def __init__(self, began: float):
        self.began = began

    def now(self) -> int:
        return int(1000 * (time.time() - self.began))

    def wait_until(self, ms: int) -> None:
        while (left := ms - self.now()) > 0:
            time.sleep(left / 1000)


class SimulatedClock:
    """Time that passes only by waiting: shows how long a delivery would take."""

    def __init__(self, began: float):
        self.ms = 0

    def now(self) -> int:
        return self.ms

    def wait_until(self, ms: int) -> None:
        self.ms = max(self.ms, ms)


def send_paced(requests: Iterator[tuple], transport: PacedTransport, clock, interval_ms: int, attempts: int,
               start_ms: int = 0) -> Iterator[tuple]:
    """Send requests (e-mail, method, path, payload), at most one attempt in
    ``interval_ms``, and yield one log row for each attempt."""
    waiting: list[tuple] = []  # when due, number, attempt, request
    free, number, new = start_ms, 0, next(requests, None)
    while new is not None or waiting:
        now = max(clock.now(), free)
        if waiting and (waiting[0][0] <= now or new is None):
            due, _, attempt, request = heappop(waiting)
        else:
            due, attempt, request = now, 1, new
            new = next(requests, None)
        clock.wait_until(max(now, due))
        sent = clock.now()
        free = sent + interval_ms
        email, method, path, payload = request
        try:
            status, body = transport.send(method, path, payload, email)
        except Exception as exc:
            status, body = 0, f"{type(exc).__name__}: {exc}"
        yield email, attempt, method, path, int(status), body, sent
        if status in REFUSED and attempt < attempts:
            number += 1
            heappush(waiting, (clock.now() + FIRST_WAIT_MS * 2 ** (attempt - 1), number, attempt + 1, request))


def deliver_paced(staged: DataFrame, transport_factory: Callable[[], PacedTransport], log_path: str, per_second: int = 100,
                  attempts: int = 5, senders: int = 16, clock: Callable[[float], object] = RealClock) -> DataFrame:
    """Send all requests of :func:`listsync.operators.delivery.stage_requests` and
    return the log, one row for each attempt.

    No second holds more than ``per_second`` attempts of all senders together. A
    request that the service refuses (429 or 503) is tried up to ``attempts`` times,
    at least 1, 2, 4, ... seconds after each refusal; any other answer, or none, ends
    it. Requests go out in rounds, and a round's log is kept once it ends; the next
    one starts a second after it. A sending task that Spark repeats sends its
    requests again.
    """
    spark, senders, began, start = staged.sparkSession, min(senders, per_second), time.time(), 0
    interval = -(-1000 // (per_second // senders))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        requests = (tuple(r) for b in batches for r in b[["email", "method", "path", "payload"]].itertuples(index=False))
        rows, names = [], [field.split()[0] for field in ATTEMPTS.split(", ")]
        for row in send_paced(requests, transport_factory(), clock(began), interval, attempts, start):
            rows.append(row)
            if len(rows) == 1000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)

    for number in rounds_of(staged):
        path = f"{log_path}/round={number}"
        (spread_over_senders(staged.where(F.col("round") == number), senders).mapInPandas(send, ATTEMPTS)
         .write.mode("errorifexists").parquet(path))
        last = spark.read.schema(ATTEMPTS).parquet(path).agg(F.max("sent_ms")).first()[0]
        start = start if last is None else last + 1000
    return spark.read.schema(ATTEMPTS + ", round int").parquet(log_path)

"""Starting, finishing and stopping streaming queries."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` with an ``availableNow`` trigger and wait until it has
    processed everything that was there when it started."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")
    return query


def start_all(writers: dict[str, DataStreamWriter], available_now: bool = True) -> dict[str, StreamingQuery]:
    """Start several queries together; if one fails to start, stop the ones started."""
    started: dict[str, StreamingQuery] = {}
    try:
        for name, writer in writers.items():
            if available_now:
                writer = writer.trigger(availableNow=True)
            started[name] = writer.queryName(name).start()
    except Exception:
        stop_all(started)
        raise
    return started


def await_all(queries: dict[str, StreamingQuery]) -> None:
    """Wait for every query to end; as soon as one fails, stop the rest and raise its error."""
    try:
        running = list(queries.values())
        while running:
            for q in list(running):
                if q.awaitTermination(0.2):
                    running.remove(q)
    finally:
        stop_all(queries)


def stop_all(queries: dict[str, StreamingQuery]) -> None:
    for q in queries.values():
        if q.isActive:
            q.stop()


class RowBudget:
    """Counts rows handed out by ``foreachBatch`` and signals when ``limit`` is reached."""

    def __init__(self, limit: int):
        self.limit = limit
        self.emitted = 0
        self.reached = threading.Event()

    @property
    def remaining(self) -> int:
        return max(self.limit - self.emitted, 0)

    def take(self, n: int) -> None:
        self.emitted += n
        if self.emitted >= self.limit:
            self.reached.set()


def start_preview(writer: DataStreamWriter, wait_for_data: bool = False) -> StreamingQuery:
    """Start a preview query.  By default it ends once it has caught up with the
    input (``availableNow``); with ``wait_for_data`` it keeps polling a live
    source until its row budget is spent."""
    if not wait_for_data:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until(query: StreamingQuery, budget: RowBudget, poll_seconds: float = 0.2) -> None:
    """Wait until ``budget`` is used up or the query ends, then stop the query."""
    try:
        while query.isActive and not budget.reached.is_set():
            budget.reached.wait(poll_seconds)
    finally:
        if query.isActive:
            query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def first_rows_by(batch: DataFrame, order: list[str], n: int) -> DataFrame:
    """The ``n`` first rows of a micro-batch by ``order`` (a distributed top-k)."""
    return batch.orderBy(*order).limit(n)

"""Start streaming queries and shut them down gracefully, flushing pending data."""

import threading
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Called with a micro-batch and a label that is stable across replays of that batch.
BatchHandler = Callable[[DataFrame, str], object]


class StreamRunner:
    """Runs a job's streaming queries, storing their checkpoints under ``checkpoint``.

    Without an interval, a run processes the available data and returns. With one, it triggers a
    batch every ``interval_s`` seconds until :meth:`stop` is called, then flushes remaining data.
    """

    def __init__(self, checkpoint: str, interval_s: float | None = None):
        self._checkpoint = checkpoint
        self._interval_s = interval_s
        self._stop_requested = threading.Event()
        self._in_batch = threading.Lock()
        self._takes_batches = True

    def stop(self) -> None:
        """Request a graceful shutdown. Safe to call from other threads and signal handlers."""
        self._stop_requested.set()

    def each_batch(self, stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
        """Return a ``foreachBatch`` writer that calls ``handler`` for each micro-batch."""
        sc = stream.sparkSession.sparkContext

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with self._in_batch:
                if not self._takes_batches:
                    raise InterruptedError(
                        "The stream is stopping; the batch will be replayed"
                    )
                handler(
                    batch, f"{sc.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
                )

        return stream.writeStream.foreachBatch(process_batch)

    def catch_up(self, **writers: DataStreamWriter) -> None:
        """Run the named writers with the ``availableNow`` trigger, ignoring the interval."""
        self._run(writers, threading.Event(), availableNow=True)

    def catch_ups(self, **writers: DataStreamWriter) -> Iterator[bool]:
        """Like :meth:`run`, but yield each time all available data has been processed.

        Yields True after the final pass and False otherwise.
        """
        while True:
            start_time = time.monotonic()
            is_last = self._interval_s is None or self._stop_requested.is_set()
            self._run(writers, threading.Event(), availableNow=True)
            yield is_last
            if is_last:
                return
            self._stop_requested.wait(start_time + self._interval_s - time.monotonic())

    def run(self, **writers: DataStreamWriter) -> None:
        """Run the named writers concurrently. Names must be stable across restarts."""
        if self._interval_s is not None:
            interval = f"{int(1000 * self._interval_s)} milliseconds"
            self._run(writers, self._stop_requested, processingTime=interval)
        self._run(writers, threading.Event(), availableNow=True)

    def _run(
        self,
        writers: dict[str, DataStreamWriter],
        stop_event: threading.Event,
        **trigger,
    ) -> None:
        queries: list[StreamingQuery] = []
        self._takes_batches = True
        try:
            for name, writer in writers.items():
                writer = writer.option(
                    "checkpointLocation", f"{self._checkpoint}/{name}"
                )
                queries.append(writer.trigger(**trigger).start())
            running = queries
            while running and not stop_event.is_set():
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            # Wait for the current batch: stopping a query cancels in-flight writes, which a
            # handler would mistake for a store failure.
            self._takes_batches = False
            with self._in_batch:
                active = [query for query in queries if query.isActive]
            for query in active:
                query.stop()

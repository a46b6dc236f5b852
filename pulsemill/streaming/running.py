"""Streaming query lifecycle: awaiting termination, progress logging and graceful shutdown."""

import logging
import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql.streaming import StreamingQuery

_LOG = logging.getLogger(__name__)
_POLL_SECONDS = 0.05
_CONTINUOUS_POLL_SECONDS = 0.5
# How long to wait for the in-flight batch to finish before stopping a query.
_STOP_TIMEOUT_SECONDS = 10


def await_query(query: StreamingQuery, continuous: bool = False) -> None:
    """Wait for a query to terminate and re-raise any failure. Stop the query if interrupted."""
    run_concurrently([lambda: query], continuous)


def run_concurrently(
    query_factories: Sequence[Callable[[], StreamingQuery]], continuous: bool
) -> None:
    """Run queries concurrently. If one fails or cannot start, stop them all and raise the error.

    Stopping one continuous query also stops the rest; bounded queries each run to completion.
    """
    with ExitStack() as stack:
        active_queries, last_logged_batch_ids = [], {}
        for start_query in query_factories:
            active_queries.append(start_query())
            stack.callback(_stop_between_batches, active_queries[-1])
        while active_queries:
            # Waiting here rather than in the JVM lets an interrupt surface as KeyboardInterrupt.
            time.sleep(_CONTINUOUS_POLL_SECONDS if continuous else _POLL_SECONDS)
            terminated_queries = [
                query for query in active_queries if not query.isActive
            ]
            if _LOG.isEnabledFor(logging.INFO):
                _log_progress(active_queries, last_logged_batch_ids)
            for query in terminated_queries:
                query.awaitTermination()
                active_queries.remove(query)
            if terminated_queries and continuous:
                return


def _stop_between_batches(query: StreamingQuery) -> None:
    """Stop a query between batches if possible, since an interrupted batch reruns on restart."""
    deadline = time.monotonic() + _STOP_TIMEOUT_SECONDS
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()


def _log_progress(
    queries: Sequence[StreamingQuery], last_logged_batch_ids: dict[str, int]
) -> None:
    """Log each non-empty batch once, with its observed metrics, such as reject counts."""
    for query in queries:
        last_progress = query.lastProgress
        if not last_progress or last_progress.batchId == last_logged_batch_ids.get(
            query.id
        ):
            continue
        for progress in query.recentProgress:
            if progress.numInputRows and progress.batchId > last_logged_batch_ids.get(
                query.id, -1
            ):
                last_logged_batch_ids[query.id] = progress.batchId
                # Late rows are counted after aggregation.
                _LOG.info(
                    "%s: batch %d took %d messages in %d ms and dropped %d late rows%s",
                    progress.sink.description,
                    progress.batchId,
                    progress.numInputRows,
                    progress.batchDuration,
                    sum(
                        state.numRowsDroppedByWatermark
                        for state in progress.stateOperators
                    ),
                    "".join(
                        f"; {n} {name}"
                        for name, (n,) in progress.observedMetrics.items()
                    ),
                )

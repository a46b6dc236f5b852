"""Jobs that publish or replay events to a topic."""

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulsemill.operators.events import encode_events, ensure_event_time, valid_events
from pulsemill.operators.traffic import reconcile_delivery
from pulsemill.sources.topics import Topic
from pulsemill.streaming.ingest import IngestJob
from pulsemill.streaming.sinks import Sink

_LOG = logging.getLogger(__name__)


class DeliveryError(RuntimeError):
    """Some messages were not acknowledged. A retry duplicates any that were already delivered."""


def publish_events(
    events: DataFrame, topic: Topic, retry_delays: Sequence[float] = (0.5, 2)
) -> None:
    """Publish each row as a keyless JSON message, blocking until all are sent.

    A failed send is retried in full, once after each of the ``retry_delays`` (in seconds).
    Messages delivered before the failure are then duplicated.
    """
    payloads = encode_events(events)
    for delay in (*retry_delays, None):
        try:
            topic.publish(payloads)
            return
        except Exception as error:
            if delay is None:
                raise DeliveryError(f"Not all messages reached {topic}.") from error
            _LOG.warning(
                "Sending to %s broke off, and is repeated in %g s.", topic, delay
            )
            time.sleep(delay)


def start_publishing(
    events: DataFrame, topic: Topic, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Publish an event stream with at-least-once delivery, checkpointing under ``root``."""
    sink = Sink.under(root, "publisher", trigger_interval)
    return sink.for_each_batch(events, lambda batch, _: publish_events(batch, topic))


def check_delivery(events: DataFrame, topic: Topic, root: str) -> DataFrame:
    """Publish ``events``, ingest them under ``root``, and reconcile sent and received events.

    The topic must be empty and be read from its earliest offsets. Retries may duplicate events,
    but none may be lost.
    """
    spark = events.sparkSession
    publish_events(events, topic)
    ingest = IngestJob(root)
    ingest.run(topic.stream(spark))
    sent = valid_events(ensure_event_time(events))
    return reconcile_delivery(sent, ingest.read_events(spark))

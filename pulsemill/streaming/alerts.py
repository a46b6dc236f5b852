"""Streaming anomaly detection against static baselines fitted on historical events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulsemill.models.anomalies import AnomalyScorer, DurationBaselines
from pulsemill.operators.events import clean_messages
from pulsemill.schema import POSITION_COLUMNS, SENSOR_KEYS
from pulsemill.sources.tables import read_table
from pulsemill.sources.versioned import VersionedTable
from pulsemill.streaming.sinks import Sink
from pulsemill.workspace import materialize

_TRACE_COLUMNS = (
    *POSITION_COLUMNS,
    "event_id",
    *SENSOR_KEYS,
    "event_time",
    "event_duration",
)


def start_outlier_alerts(
    messages: DataFrame, history: DataFrame, sink: Sink, sigmas: float = 3
) -> StreamingQuery:
    """Append an alert for each event whose duration is an outlier against its type's baseline."""
    events = clean_messages(messages).select(*_TRACE_COLUMNS)
    return sink.append(DurationBaselines.fit(history).outliers(events, sigmas))


def read_outlier_alerts(spark: SparkSession, sink: Sink) -> DataFrame:
    """Read the alerts written so far."""
    return read_table(spark, sink.path)


def start_anomaly_scores(
    messages: DataFrame, history: DataFrame, sink: Sink
) -> StreamingQuery:
    """Append every clean event with its anomaly score.

    The model is first filtered to the sensors in each batch, so a large model is never shuffled.
    """
    scorer = AnomalyScorer.fit(history)
    scores_table = VersionedTable(messages.sparkSession, sink.path)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        events = materialize(batch_df)
        scores_table.upsert(scorer.narrowed_to(events).score(events), version)

    return sink.update(
        scores_table,
        clean_messages(messages).select(*_TRACE_COLUMNS, "value"),
        process_batch,
    )


def read_anomaly_scores(spark: SparkSession, sink: Sink) -> DataFrame:
    """Read the events scored so far."""
    return VersionedTable(spark, sink.path).read()

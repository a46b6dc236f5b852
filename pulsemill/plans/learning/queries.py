"""Queries that train models on stored events and apply them to unseen events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pulsemill.functions.times import day_start
from pulsemill.models import clusters
from pulsemill.models.daily_cycle import forecast_day
from pulsemill.models.device_types import TypeClassifier
from pulsemill.models.norms import DurationLimits
from pulsemill.operators.events import has_time
from pulsemill.operators.report import finite_report_input
from pulsemill.plans import tables
from pulsemill.schema import SENSOR_KEYS
from pulsemill.streaming.alerts import read_anomaly_scores, start_anomaly_scores
from pulsemill.streaming.running import await_query
from pulsemill.streaming.sinks import Sink
from pulsemill.workspace import new_folder_path

# Models are trained on events before this UTC date.
HELD_OUT_DAY = date(2025, 4, 2)


def cluster_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into four clusters by duration and variability to identify faulty batches."""
    return clusters.cluster_devices(tables.stored_events(spark, data_dir))


def infer_device_type(
    spark: SparkSession, data_dir: str, day: date = HELD_OUT_DAY
) -> DataFrame:
    """Predict the device type of events that lack a type or time, or occur on or after ``day``."""
    events = tables.stored_events(spark, data_dir)
    is_before_cutoff = has_time() & (col("event_time") < day_start(lit(day)))
    is_training = is_before_cutoff & col("device_type").isNotNull()
    predictions = TypeClassifier.fit(events.filter(is_training)).predict(
        events.filter(~is_training)
    )
    return predictions.select(
        "event_id", "device_id", "event_time", "device_type", "predicted_type"
    )


def forecast_hourly_value(
    spark: SparkSession, data_dir: str, day: date = HELD_OUT_DAY
) -> DataFrame:
    """Forecast hourly averages per device type one day ahead, as a baseline for live metrics."""
    return forecast_day(tables.stored_events(spark, data_dir), day)


def learn_duration_limits(
    spark: SparkSession, data_dir: str, day: date = HELD_OUT_DAY
) -> DataFrame:
    """Predict the p95 duration threshold for each event on or after ``day``."""
    events = finite_report_input(tables.stored_events(spark, data_dir))
    events = events.select("event_id", *SENSOR_KEYS, "event_time", "event_duration")
    is_training = col("event_time") < day_start(lit(day))
    return DurationLimits.fit(events.filter(is_training)).apply(
        events.filter(~is_training)
    )


def score_event_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each incoming event given its device, type and time of day."""
    sink = Sink.under(new_folder_path(spark, "stream"), "anomaly_scores")
    messages = tables.topic(data_dir).stream(spark)
    history = tables.stored_events(spark, data_dir)
    await_query(start_anomaly_scores(messages, history, sink))
    return read_anomaly_scores(spark, sink)

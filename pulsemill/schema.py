"""Schemas of the messages and tables shared between jobs."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Wire format: the fields of a device's JSON payload, all nullable.
TEXT_FIELDS = ("event_id", "device_id", "device_type", "event_timestamp")
NUMBER_FIELDS = ("event_duration", "value")
PAYLOAD_FIELDS = (*TEXT_FIELDS, *NUMBER_FIELDS)

# Stored events keep the device's raw timestamp string and add the parsed event_time.
EVENT_SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in TEXT_FIELDS),
        *(StructField(name, DoubleType()) for name in NUMBER_FIELDS),
        StructField("event_time", TimestampType()),
    ]
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

# Partition and offset uniquely identify a message; ARRIVAL_COLUMNS defines the arrival order.
POSITION_COLUMNS = ("partition_id", "message_offset")
ARRIVAL_COLUMNS = ("broker_time", *POSITION_COLUMNS)

MESSAGE_SCHEMA = StructType(
    [
        *(StructField(name, LongType()) for name in POSITION_COLUMNS),
        StructField("broker_time", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

# Daily aggregates are grouped by date and sensor type; one device may have several sensors.
DAY_AND_TYPE = ("event_date", "device_type")
SENSOR_KEYS = ("device_id", "device_type")

"""Data quality checks for stored tables and device payloads."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructField, StructType

from pulsemill.functions import payloads
from pulsemill.functions.rows import evaluate_once
from pulsemill.functions.times import calendar_day
from pulsemill.operators.events import (
    has_positive_duration,
    has_time,
    is_clean,
    parse_messages,
)
from pulsemill.schema import EVENT_COLUMNS, NUMBER_FIELDS, TEXT_FIELDS
from pulsemill.skew.lookup import Lookup


def preview_rows(
    df: DataFrame, num_rows: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by``, or arbitrary rows if it is empty."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each leaf column's type, row count and null count. Requires a full table scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count_if(column.isNull()).alias("null_count"),
        )
        for name, column, data_type in _iter_leaf_columns(struct("*"), df.schema)
    ]
    return df.agg(array(*column_stats).alias("census")).select(inline("census"))


def _iter_leaf_columns(
    parent: Column, schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, Column, DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_columns(
                parent[field.name], field.dataType, f"{prefix}{field.name}."
            )
        else:
            yield f"{prefix}{field.name}", parent[field.name], field.dataType


def daily_profile(events: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column and day, including the null date."""
    # Unpivot into one value column per data type to avoid casting values to strings.
    data_types = dict.fromkeys(field.dataType for field in events.schema)
    value_columns = {
        f"slot_{index}": data_type for index, data_type in enumerate(data_types)
    }

    def build_value_struct(index: int, field: StructField) -> Column:
        values = (
            (
                col(field.name)
                if data_type == field.dataType
                else lit(None).cast(data_type)
            ).alias(name)
            for name, data_type in value_columns.items()
        )
        return struct(lit(index).alias("column"), *values)

    unpivoted = events.select(
        calendar_day(col("event_time")).alias("event_date"),
        inline(
            array(
                *(
                    build_value_struct(index, field)
                    for index, field in enumerate(events.schema)
                )
            )
        ),
    )
    has_value = greatest(lit(False), *(col(name).isNotNull() for name in value_columns))
    column_name = get(lit(events.columns), col("column")).alias("column_name")
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("event_date", column_name)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(has_value, 0).otherwise(col("count"))).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
        )
    )


def find_duplicate_ids(events: DataFrame) -> DataFrame:
    """Return duplicated event ids. One version indicates redelivery; more indicate a conflict."""
    hashed_events = events.dropna(subset="event_id").withColumn(
        "id_hash", xxhash64("event_id")
    )
    # Most ids are unique, so only their hashes are shuffled before whole rows are compared.
    duplicate_hashes = (
        hashed_events.groupBy("id_hash").count().filter(col("count") > 1).drop("count")
    )
    versions = (
        Lookup.of(duplicate_hashes, ["id_hash"])
        .keep(hashed_events)
        .groupBy(*EVENT_COLUMNS)
        .count()
    )
    id_stats = versions.groupBy("event_id").agg(
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
        count_distinct("device_id").alias("devices"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return id_stats.filter(col("copies") > 1)


def reject_rates(messages: DataFrame) -> DataFrame:
    """Return each device's reject rate and counts by reason. Missing device ids group as null."""
    total_count = count("*")
    rejected_count = count_if(~is_clean())
    return (
        parse_messages(messages)
        .groupBy("device_id")
        .agg(
            total_count.alias("messages"),
            count_if(~has_time()).alias("bad_time"),
            (total_count - count_if(has_positive_duration())).alias("bad_duration"),
            rejected_count.alias("rejected"),
            (rejected_count / total_count).alias("reject_share"),
        )
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """List each top-level payload field and JSON type, and whether the schema expects it."""
    shape = payloads.payload_shape(payloads.decode_payload(col("value")))
    shapes = messages.groupBy(shape.alias("shape")).agg(
        count("*").alias("messages"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
    parsed = shapes.withColumn(
        "scan", evaluate_once(payloads.parse_members(col("shape")))
    )
    members = parsed.select("*", inline(payloads.extract_member_types(col("scan"))))
    field_name = col("field_name")
    json_type = col("json_type")
    is_expected_text = field_name.isin(*TEXT_FIELDS) & json_type.isin("string", "null")
    is_expected_number = field_name.isin(*NUMBER_FIELDS) & json_type.isin(
        "number", "null"
    )
    return (
        members.groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("expected", is_expected_text | is_expected_number)
    )

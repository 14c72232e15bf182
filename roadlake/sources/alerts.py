"""Kafka alert source and JSON serialization. All transforms support batch and streaming."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.dates import from_epoch_seconds
from roadlake.functions.evaluation import with_computed
from roadlake.functions.json_text import is_object, is_string, parse_object

# Topic name, payload schema, and the fixed alert text included in every message.
TOPIC = "live_accidents"
MESSAGE_SCHEMA = "timestamp double, city string, alert string, severity int"
ALERT_TEXT = "Accident Reported"

LOWEST_SEVERITY = 1
SEVERE_FROM = 4
TOP_SEVERITY = 5

# Larger timestamps are epoch milliseconds sent by mistake.
MAX_EPOCH_SECONDS = 4e9

# Low bits of a message id reserved for the topic partition; the high bits hold the offset.
_PARTITION_BITS = 16


def read_topic(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read the Kafka topic as a stream with the ``alert_messages`` schema.

    Requires Spark's Kafka connector. ``options`` supplies the brokers and any credentials.
    """
    options = {"subscribe": TOPIC, "startingOffsets": "earliest", **options}
    return kafka_records_to_messages(
        spark.readStream.format("kafka").options(**options).load()
    )


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``alert_messages`` schema."""
    return records_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def is_valid_severity(severity: Column) -> Column:
    """Return whether ``severity`` is in the valid range; false for null."""
    return F.coalesce(severity.between(LOWEST_SEVERITY, TOP_SEVERITY), F.lit(False))


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Add ``status`` and, if it is ``ok``, ``event_time``, ``city``, ``alert`` and ``severity``.

    Other statuses identify the first failed validation: ``malformed``, ``bad_timestamp``,
    ``bad_city`` or ``bad_severity``.
    """
    is_valid = F.col("status") == "ok"
    fields = {name: F.when(is_valid, value) for name, value in _alert_fields().items()}
    return _parse_and_validate(messages_df).withColumns(fields).drop("parsed")


def decode_valid_alerts(messages_df: DataFrame) -> DataFrame:
    """Decode messages and drop invalid ones. Duplicate and late-arriving alerts are kept."""
    valid_df = _parse_and_validate(messages_df).filter(F.col("status") == "ok")
    return valid_df.withColumns(_alert_fields()).drop("parsed", "status", "payload")


def encode_alert(event_time: Column, city: Column, severity: Column) -> Column:
    """Serialize an alert to JSON, with a decimal timestamp to preserve microsecond precision."""
    seconds = (F.unix_micros(event_time).cast("decimal(19,0)") / 1_000_000).cast(
        "decimal(19,6)"
    )
    return F.to_json(
        F.struct(
            seconds.alias("timestamp"),
            city.alias("city"),
            F.lit(ALERT_TEXT).alias("alert"),
            severity.alias("severity"),
        )
    )


def decode_trusted_messages(messages_df: DataFrame) -> DataFrame:
    """Losslessly decode messages known to have been produced by ``encode_alert``."""
    schema = "timestamp decimal(19,6), city string, alert string, severity int"
    fields = F.inline(F.array(F.from_json("payload", schema, {"mode": "FAILFAST"})))
    event_time = F.timestamp_seconds("timestamp").alias("event_time")
    return messages_df.select(fields).select(event_time, "city", "alert", "severity")


def _parse_and_validate(messages_df: DataFrame) -> DataFrame:
    """Add the ``parsed`` payload and its validation ``status``."""
    payload = F.col("payload")
    parsed = F.col("parsed")
    status = (
        F.when(~is_object(payload, parsed), "malformed")
        .when(_epoch_seconds().isNull(), "bad_timestamp")
        .when(~is_string(payload, parsed, "city") | (parsed["city"] == ""), "bad_city")
        .when(~is_valid_severity(parsed["severity"]), "bad_severity")
        .otherwise("ok")
    )
    parsed_df = with_computed(messages_df, parsed=parse_object(payload, MESSAGE_SCHEMA))
    return parsed_df.withColumn("status", status)


def _alert_fields() -> dict[str, Column]:
    """Return the typed alert columns for a message that passed ``_parse_and_validate``."""
    parsed = F.col("parsed")
    return {
        "event_time": from_epoch_seconds(_epoch_seconds()),
        "city": parsed["city"],
        "alert": F.when(is_string(F.col("payload"), parsed, "alert"), parsed["alert"]),
        "severity": parsed["severity"],
    }


def _epoch_seconds() -> Column:
    seconds = F.col("parsed.timestamp")
    return F.when(seconds.between(0, MAX_EPOCH_SECONDS), seconds)

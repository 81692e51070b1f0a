"""Hub envelopes: message ids, properties and a JSON body per delivery.

Decoding keeps the envelope's authenticated device id, ignores the body's
self-reported ``deviceId`` and reads the body with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.functions.columns import marker_seq, message_marker
from anemo.schemas import BODY, MESSAGE_MEASURES
from anemo.sources.records import PARSED, is_reading, local_time, with_parsed, with_problem

ALERT_PROPERTY = "temperatureAlert"


def alert_property(properties: Column) -> Column:
    """The ``temperatureAlert`` property as a boolean: 'true'/'false' in any case, else null."""
    value = F.lower(properties.getItem(ALERT_PROPERTY))
    return F.when(value == "true", True).when(value == "false", False)


def decode_messages(envelopes: DataFrame, keep_body: bool = False) -> DataFrame:
    """Typed reading rows from hub envelopes; non-reading bodies yield nothing.

    Works on batch and streaming DataFrames with the envelope columns.
    Repeated deliveries stay repeated.
    """
    body = F.col(PARSED)
    cols = [
        F.col("device_id"),
        F.col("message_id"),
        marker_seq(message_marker("message_id")).alias("seq"),
        local_time(body.getField("rec_time")).alias("rec_time"),
        F.col("enqueued_at"),
        F.col("partition_id"),
        F.col("sequence_number"),
        *[body.getField(m).alias(m) for m in MESSAGE_MEASURES],
        alert_property(F.col("properties")).alias("temperature_alert"),
    ]
    if keep_body:
        cols.append(F.col("body"))
    readings = with_parsed(envelopes.where(is_reading(F.col("body"))), F.col("body"), BODY)
    return readings.select(*cols)


def bad_messages(envelopes: DataFrame) -> DataFrame:
    """Envelope rows whose body is not a reading, unchanged, with the reason."""
    return with_problem(envelopes, F.col("body"), "empty").where(F.col("reason").isNotNull())


def hub_bad_messages(envelopes: DataFrame) -> DataFrame:
    """Quarantine report: one row per delivery (partition, sequence number) that is not a reading."""
    return (
        bad_messages(envelopes)
        .select("partition_id", "sequence_number", "device_id", "enqueued_at", "reason")
        .distinct()
    )


def distinct_deliveries(readings: DataFrame) -> DataFrame:
    """Decoded readings with consumer replays collapsed to one row per delivery.

    A replay repeats the whole envelope, so rows with equal (partition,
    sequence number) are identical and a whole-row ``distinct`` collapses
    them.  Unlike ``dropDuplicates`` on the two keys it plans as a hash
    aggregate, and every consumer of the readings shares its one exchange.
    """
    return readings.distinct()

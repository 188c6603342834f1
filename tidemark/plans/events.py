"""Jobs over the shared ``events`` table: the producer's labelling and wire text.

``events.event_id`` stands in for the producer's message counter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import codec
from tidemark.sources.tables import read_table


def label_every_nth(spark: SparkSession, folder: str) -> DataFrame:
    """Label each event illegitimate when its id is a multiple of 100, legitimate otherwise."""
    ev = read_table(spark, folder, "events").select("event_id")
    return codec.label_every_nth(ev, "event_id", 100)


LABEL_EVERY_NTH_SQL = """
SELECT event_id,
       CASE WHEN event_id % 100 = 0 THEN 'illegitimate' ELSE 'legitimate' END AS label
FROM events
"""


def encode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Render each event as the producer's wire text."""
    ev = read_table(spark, folder, "events").select("event_id")
    return codec.encode_events(ev, "event_id", 100)


ENCODE_EVENTS_SQL = """
SELECT event_id,
       CASE WHEN event_id % 100 = 0 THEN 'stream event illegitimate ' || chr(9) || event_id::VARCHAR
            ELSE 'stream event legitimate ' || chr(9) || ' ' || event_id::VARCHAR END AS value
FROM events
"""


def ingest_entry_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Label and encode events, publish them as UTF-8 bytes, decode them back and count each label.

    Encode and decode are one projection; the count is a hash aggregate with a
    map-side partial step, so only one row per label and task is shuffled.
    """
    ev = read_table(spark, folder, "events").select("event_id")
    wire = codec.encode_events(ev, "event_id", 100).select(F.col("value").cast("binary").alias("value"))
    decoded = codec.decode_events(wire, "value")
    return decoded.groupBy("legitimate_event").agg(F.count(F.lit(1)).alias("n"))


INGEST_ENTRY_SUMMARY_SQL = """
SELECT CASE WHEN event_id % 100 = 0 THEN 'stream event illegitimate '
            ELSE 'stream event legitimate ' END AS legitimate_event,
       count(*) AS n
FROM events
GROUP BY 1
"""

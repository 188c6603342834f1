"""Jobs over messages that cannot be decoded: which faults they have, and which of them can be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import codec as C
from tidemark.plans import duck as D
from tidemark.plans.ingest import quarantine_split
from tidemark.session import work_area
from tidemark.sources.tables import POSITION, distinct_records
from tidemark.streaming.versions import add_version, finished_versions, following, latest_version, read_versions

# A place in a template that stands for any word, and how many words a place may hold before it becomes one.
ANY_WORD = "<*>"
WORDS_PER_PLACE = 20


def message_templates(records: DataFrame, area: str) -> DataFrame:
    """``records`` (topic, text and any others) with their ``template``, written to ``area`` and read back.

    Words with a digit become ``<*>`` first. Then records of a topic with equally
    many words are compared place by place: where a place holds more than
    WORDS_PER_PLACE different words, it becomes ``<*>`` in all of them. Only the
    distinct words of each place are counted, so the order of the input does not matter.
    """
    words = F.regexp_extract_all("text", F.lit("[^ \t\r\n]+"), F.lit(0))
    plain = F.transform(words, lambda w: F.when(w.rlike("[0-9]"), F.lit(ANY_WORD)).otherwise(w))
    rows = records.withColumn("_words", plain).withColumn("_size", F.size("_words"))
    places = rows.select("topic", "_size", F.posexplode("_words").alias("_place", "_word")).distinct()
    varied = places.groupBy("topic", "_size", "_place").count().where(F.col("count") > WORDS_PER_PLACE)
    by_size = varied.groupBy("topic", "_size").agg(F.collect_set("_place").alias("_varied"))
    named = F.transform("_words", lambda w, i: F.when(F.array_contains("_varied", i), F.lit(ANY_WORD)).otherwise(w))
    found = rows.join(by_size, ["topic", "_size"], "left").withColumn("template", F.array_join(F.when(F.col("_varied").isNull(), F.col("_words")).otherwise(named), " "))
    found = found.select(*records.columns, "template")
    found.write.parquet(area)
    return records.sparkSession.read.schema(found.schema).parquet(area)


def malformed_message_templates(spark: SparkSession, folder: str) -> DataFrame:
    """The templates of messages that cannot be decoded, with their counts and first and last times."""
    text = C.raw_text("value")
    bad = distinct_records(spark, folder, ["timestamp", C.utf8_text("value").alias("text")], F.col("value").isNotNull() & ~C.line_ok(text))
    found = message_templates(bad, f"{work_area(spark, 'malformed_message_templates')}/records")
    return found.groupBy("topic", "template").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")
    )


MALFORMED_MESSAGE_TEMPLATES_SQL = f"""
WITH m AS (
  SELECT row_number() OVER () AS id, topic, timestamp, regexp_extract_all(text, '[^ \\t\\r\\n]+') AS words
  FROM {D.decoded_records_sql('topic, partition, "offset", timestamp, value')} WHERE NOT ok AND value IS NOT NULL
), w AS (
  SELECT id, topic, len(words) AS size, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM m
), p AS (
  SELECT id, topic, size, place, CASE WHEN regexp_matches(word, '[0-9]') THEN '<*>' ELSE word END AS word FROM w
), v AS (SELECT topic, size, place, count(DISTINCT word) > 20 AS varied FROM p GROUP BY ALL
), t AS (
  SELECT id, string_agg(CASE WHEN varied THEN '<*>' ELSE word END, ' ' ORDER BY place) AS template
  FROM p JOIN v USING (topic, size, place) GROUP BY id
)
SELECT topic, coalesce(template, '') AS template, count(*) AS n_records, min(timestamp) AS first_at, max(timestamp) AS last_at
FROM m LEFT JOIN t USING (id) GROUP BY ALL
"""


EVENTS = "topic string, partition int, offset long, legitimate_event string, legitimate_event_id string, raw binary"
QUARANTINE = "topic string, partition int, offset long, raw binary"


def lost_tab(text) -> tuple:
    """The fields of a standard message whose tab became a space, each null for any other text."""
    event = F.when(text.rlike(rf"^{C.ILLEGITIMATE} [0-9]+\z"), C.ILLEGITIMATE).when(text.rlike(rf"^{C.LEGITIMATE}  [0-9]+\z"), C.LEGITIMATE)
    return event, F.when(event.isNotNull(), F.substr(text, F.length(event) + 2))


def repair_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Move the records in ``base/quarantine`` that only lost their tab to ``base/events``, and return those moved.

    Both tables get a new version. The quarantine's is written last, and the
    events of a version count only with it, so a record is always in one of the two.
    """
    last = finished_versions(spark, f"{base}/quarantine")[-1]
    event, event_id = lost_tab(C.raw_text("raw"))
    held = read_versions(spark, f"{base}/quarantine", [last], QUARANTINE).withColumns({"legitimate_event": event, "legitimate_event_id": event_id})
    new, fixed = following(last, "repair"), F.col("legitimate_event").isNotNull()
    held.where(fixed).write.mode("overwrite").parquet(f"{base}/events/{new}")
    held.where(~fixed).select(*POSITION, "raw").write.mode("overwrite").parquet(f"{base}/quarantine/{new}")
    return read_versions(spark, f"{base}/events", [new], EVENTS)


def repair_quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the log, repair what its quarantine allows, and tell of each quarantined record what became of it."""
    base = work_area(spark, "repair_quarantined_records")
    good, bad = quarantine_split(distinct_records(spark, folder, ["value"]))
    good.select(*POSITION, "legitimate_event", "legitimate_event_id", F.lit(None).cast("binary").alias("raw")).write.parquet(f"{base}/events/{following(None, 'load')}")
    add_version(bad.select(*POSITION, "raw"), f"{base}/quarantine", "load")
    moved = repair_quarantine(spark, base)
    left = latest_version(spark, f"{base}/quarantine", QUARANTINE)
    return moved.withColumn("repaired", F.lit(True)).unionByName(left.withColumn("repaired", F.lit(False)), allowMissingColumns=True).select(
        *POSITION, "repaired", "legitimate_event", "legitimate_event_id", "raw"
    )


REPAIR_QUARANTINED_RECORDS_SQL = f"""
SELECT topic, partition, "offset", event IS NOT NULL AS repaired, event AS legitimate_event,
       CASE WHEN event IS NOT NULL THEN substr(text, length(event) + 2) END AS legitimate_event_id, value AS raw
FROM (SELECT *, CASE WHEN regexp_full_match(text, 'stream event illegitimate  [0-9]+') THEN 'stream event illegitimate '
                     WHEN regexp_full_match(text, 'stream event legitimate   [0-9]+') THEN 'stream event legitimate ' END AS event
      FROM {D.decoded_records_sql('topic, partition, "offset", value')} WHERE NOT ok)
"""

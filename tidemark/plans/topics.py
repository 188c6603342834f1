"""Jobs over the record log (``topic_records``): decoding, health reports and sketches.

The log is read with only the needed columns, so the Parquet scan is pruned.
Jobs that speak of distinct records first drop redelivered copies with one hash
aggregate on the log position (copies at a position are identical).
Aggregates are hash aggregates with a map-side partial step, so a hot topic or
key costs one partial row per task in the shuffle, not its full row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import codec as C
from tidemark.functions import timeutil as TU
from tidemark.operators import codec as ops
from tidemark.operators import ordered
from tidemark.operators.sketches import heavy_hitters
from tidemark.plans import duck as D
from tidemark.session import checkpointed, work_area
from tidemark.sources.tables import POSITION, distinct_records, topic_records
from tidemark.sources.topics import records_topic
from tidemark.streaming.versions import add_version, latest_version


# ---------------------------------------------------------------- decoding


def decode_topic_values(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each record's UTF-8 value into the two event fields; records that cannot be decoded give no row."""
    recs = topic_records(spark, folder).select("topic", "partition", "offset", "value")
    return ops.decode_events(recs, "value").select("topic", "partition", "offset", "legitimate_event", "legitimate_event_id")


DECODE_TOPIC_VALUES_SQL = f"""
SELECT topic, partition, "offset", label AS legitimate_event, id_text AS legitimate_event_id
FROM {D.decoded_records_sql('topic, partition, "offset", value', distinct=False)}
WHERE ok
"""


def replay_topic_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Read the whole log from its first record as a table and decode every record, flagging failures."""
    recs = records_topic(folder).replay(spark).select("topic", "partition", "offset", "timestamp", "value")
    return ops.decode_events(recs, "value", keep_bad=True).select(
        "topic", "partition", "offset", "timestamp", "ok", "legitimate_event", "legitimate_event_id"
    )


REPLAY_TOPIC_BATCH_SQL = f"""
SELECT topic, partition, "offset", timestamp, ok,
       CASE WHEN ok THEN label END AS legitimate_event,
       CASE WHEN ok THEN id_text END AS legitimate_event_id
FROM {D.decoded_records_sql('topic, partition, "offset", timestamp, value', distinct=False)}
"""


def invalid_utf8_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose non-null value is not valid UTF-8, with the repaired text and key."""
    recs = topic_records(spark, folder).select("topic", "partition", "offset", "key", "value")
    bad = recs.where(F.col("value").isNotNull() & ~C.is_valid_utf8("value"))
    return bad.select(
        "topic", "partition", "offset", C.utf8_text("key").alias("key_text"), C.utf8_text("value").alias("text")
    )


INVALID_UTF8_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", {D.utf8_text_sql('key')} AS key_text, {D.utf8_text_sql('value')} AS text
FROM topic_records
WHERE value IS NOT NULL AND try(decode(value)) IS NULL
"""


# ---------------------------------------------------------------- label reports


def label_counts_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """How many records of each label arrived on each topic (distinct records, ok values only)."""
    text = C.raw_text("value")
    recs = distinct_records(spark, folder, [C.event_label(text, True).alias("label")], where=C.line_ok(text))
    return recs.groupBy("topic", "label").agg(F.count(F.lit(1)).alias("n"))


LABEL_COUNTS_PER_TOPIC_SQL = f"""
SELECT topic, label, count(*) AS n
FROM {D.decoded_records_sql('topic, partition, "offset", value')}
WHERE ok
GROUP BY topic, label
"""


def producer_key_label_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer key: standard legitimate, standard illegitimate, other-labelled and undecodable records."""
    text = C.raw_text("value")
    label = C.event_label(text, True)
    kind = (
        F.when(~C.line_ok(text), F.lit(3))
        .when(label == C.LEGITIMATE, F.lit(0))
        .when(label == C.ILLEGITIMATE, F.lit(1))
        .otherwise(F.lit(2))
    )
    recs = distinct_records(spark, folder, ["key", kind.alias("kind")])
    k = F.col("kind")
    return recs.groupBy("key").agg(
        F.count(F.when(k == 0, 1)).alias("n_legit"),
        F.count(F.when(k == 1, 1)).alias("n_illegit"),
        F.count(F.when(k == 2, 1)).alias("n_other"),
        F.count(F.when(k == 3, 1)).alias("n_bad"),
    )


PRODUCER_KEY_LABEL_MIX_SQL = f"""
SELECT key,
       count(*) FILTER (WHERE ok AND label = 'stream event legitimate ') AS n_legit,
       count(*) FILTER (WHERE ok AND label = 'stream event illegitimate ') AS n_illegit,
       count(*) FILTER (WHERE ok AND label NOT IN ('stream event legitimate ', 'stream event illegitimate ')) AS n_other,
       count(*) FILTER (WHERE NOT ok) AS n_bad
FROM {D.decoded_records_sql('topic, partition, "offset", key, value')}
GROUP BY key
"""


def label_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Standard-labelled records that break the every-hundredth rule ("label") or its spacing ("format").

    Copies are merged by a hash aggregate on (position, label, id text); the
    checks run after it, once per record. The final filter also reads the
    aggregate's copy count, which keeps the optimizer from pushing it (and a
    re-evaluation of the decode per reference) back into the scan.
    """
    text = C.raw_text("value")
    standard = C.line_ok(text) & C.event_label(text, True).isin(C.LEGITIMATE, C.ILLEGITIMATE)
    std = (
        topic_records(spark, folder)
        .where(standard)
        .groupBy(*POSITION, C.event_label(text, True).alias("label"), C.event_id_text(text, True).alias("id_text"))
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    # The number as plain decimal text, so ids of any length count: leading spaces, zeros and a plus sign go.
    digits = F.regexp_extract("id_text", r"^ *[+-]?0*([0-9]+)\z", 1)
    minus = F.ltrim("id_text").startswith("-") & (digits != "0")
    std = std.withColumn("n", F.when(digits != "", F.when(minus, F.concat(F.lit("-"), digits)).otherwise(digits)))
    illegit = F.col("label") == C.ILLEGITIMATE
    mult = (F.col("n") == "0") | F.col("n").endswith("00")
    expected = F.when(illegit, F.col("n")).otherwise(F.concat(F.lit(" "), F.col("n")))
    reason = (
        F.when(F.col("n").isNotNull() & ((illegit & ~mult) | (~illegit & mult)), F.lit("label"))
        .when(F.col("n").isNull() | (F.col("id_text") != expected), F.lit("format"))
    )
    checked = std.withColumn("reason", F.when(F.col("_copies") > 0, reason))
    return checked.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("label").alias("event"), "id_text", "reason"
    )


LABEL_RULE_VIOLATIONS_SQL = f"""
WITH d AS (
  SELECT topic, partition, "offset", label, id_text, regexp_replace(id_text, '^ +', '') AS s
  FROM {D.decoded_records_sql('topic, partition, "offset", value')}
  WHERE ok AND label IN ('stream event legitimate ', 'stream event illegitimate ')
), n AS (
  SELECT *, CASE WHEN regexp_full_match(s, '[+-]?0+') THEN '0'
                 WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN regexp_replace(regexp_replace(s, '^[+]', ''), '^(-?)0+', '\\1') END AS n FROM d
), r AS (
  SELECT *, CASE
    WHEN n IS NOT NULL AND ((label = 'stream event illegitimate ' AND right(n, 2) NOT IN ('0', '00'))
                            OR (label = 'stream event legitimate ' AND right(n, 2) IN ('0', '00'))) THEN 'label'
    WHEN n IS NULL OR id_text <> CASE WHEN label = 'stream event illegitimate ' THEN n ELSE ' ' || n END THEN 'format'
  END AS reason FROM n
)
SELECT topic, partition, "offset", label AS event, id_text, reason FROM r WHERE reason IS NOT NULL
"""


# ---------------------------------------------------------------- health reports


def malformed_rate_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: rows, null values, undecodable values and their share (copies counted)."""
    recs = topic_records(spark, folder).select("topic", "partition", "value")
    ok = C.line_ok(C.raw_text("value"))
    out = recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
        F.count(F.when(~ok, 1)).alias("n_bad"),
    )
    return out.withColumn("bad_rate", F.col("n_bad") / F.col("n_records"))


MALFORMED_RATE_BY_PARTITION_SQL = f"""
SELECT topic, partition, count(*) AS n_records,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE NOT ok) AS n_bad,
       (count(*) FILTER (WHERE NOT ok))::DOUBLE / count(*) AS bad_rate
FROM {D.decoded_records_sql('topic, partition, value', distinct=False)}
GROUP BY topic, partition
"""


def null_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: distinct records, keyless ones, tombstones (null value) and empty values."""
    recs = distinct_records(
        spark, folder,
        [F.col("key").isNull().alias("no_key"), F.col("value").isNull().alias("no_value"), (F.octet_length("value") == 0).alias("empty")],
    )
    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("no_key"), 1)).alias("n_null_key"),
        F.count(F.when(F.col("no_value"), 1)).alias("n_null_value"),
        F.count(F.when(F.col("empty"), 1)).alias("n_empty_value"),
    )


NULL_MESSAGE_REPORT_SQL = f"""
SELECT topic, count(*) AS n_records,
       count(*) FILTER (WHERE key IS NULL) AS n_null_key,
       count(*) FILTER (WHERE value IS NULL) AS n_null_value,
       count(*) FILTER (WHERE octet_length(value) = 0) AS n_empty_value
FROM {D.distinct_records_sql('topic, partition, "offset", key, value')}
GROUP BY topic
"""


def message_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: count, min, max and mean of value sizes in bytes, and how many exceed 1 KiB."""
    recs = distinct_records(spark, folder, [F.octet_length("value").alias("len")])
    return recs.groupBy("topic").agg(
        F.count("len").alias("n_values"),
        F.min("len").cast("bigint").alias("min_bytes"),
        F.max("len").cast("bigint").alias("max_bytes"),
        F.avg("len").alias("avg_bytes"),
        F.count(F.when(F.col("len") > 1024, 1)).alias("n_over_1k"),
    )


MESSAGE_SIZE_STATS_SQL = f"""
SELECT topic, count(len) AS n_values, min(len)::BIGINT AS min_bytes, max(len)::BIGINT AS max_bytes,
       avg(len) AS avg_bytes, count(*) FILTER (WHERE len > 1024) AS n_over_1k
FROM (SELECT topic, octet_length(value) AS len FROM {D.distinct_records_sql('topic, partition, "offset", value')})
GROUP BY topic
"""


def topic_throughput_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records and value bytes per topic per minute of record time (UTC)."""
    recs = distinct_records(
        spark, folder, [TU.truncate_us("timestamp", TU.MICROS_PER_MINUTE).alias("minute"), F.octet_length("value").alias("len")]
    )
    return recs.groupBy("topic", "minute").agg(
        F.count(F.lit(1)).alias("n_records"), F.coalesce(F.sum("len"), F.lit(0)).cast("bigint").alias("n_bytes")
    )


TOPIC_THROUGHPUT_PER_MINUTE_SQL = f"""
SELECT topic, (date_trunc('minute', timestamp AT TIME ZONE 'UTC')) AT TIME ZONE 'UTC' AS minute,
       count(*) AS n_records, coalesce(sum(octet_length(value)), 0)::BIGINT AS n_bytes
FROM {D.distinct_records_sql('topic, partition, "offset", timestamp, value')}
GROUP BY 1, 2
"""


def partition_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """How unevenly each topic's distinct records spread over its partitions."""
    per = distinct_records(spark, folder, []).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    out = per.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_partitions"),
        F.sum("n").cast("bigint").alias("n_records"),
        F.max("n").cast("bigint").alias("max_records"),
    )
    out = out.withColumn("mean_records", F.col("n_records") / F.col("n_partitions"))
    return out.withColumn("skew", F.col("max_records") / F.col("mean_records"))


PARTITION_SKEW_REPORT_SQL = f"""
WITH p AS (SELECT topic, partition, count(*) AS n FROM {D.distinct_records_sql('topic, partition, "offset"')} GROUP BY 1, 2)
SELECT topic, count(*) AS n_partitions, sum(n)::BIGINT AS n_records, max(n)::BIGINT AS max_records,
       sum(n)::DOUBLE / count(*) AS mean_records, max(n) / (sum(n)::DOUBLE / count(*)) AS skew
FROM p GROUP BY topic
"""


# ---------------------------------------------------------------- order within a partition


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Offset ranges missing between the first and last record of each topic partition.

    Copies are not removed first: a copy sits next to its original in offset
    order, where the step is 0 and never a gap, so one ordered pass over the
    raw log finds each gap once and saves a shuffle of every position.
    """
    offs = topic_records(spark, folder).select("topic", "partition", "offset")
    nb = ordered.previous_values(offs, ["topic", "partition"], ["offset"], ["offset"])
    gaps = nb.where(F.col("offset") > F.col("prev_offset") + 1)
    return gaps.select("topic", "partition", (F.col("prev_offset") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
n AS (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM o)
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end FROM n WHERE "offset" > prev + 1
"""


def late_records_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose timestamp lags the latest timestamp already seen in their partition by over five minutes.

    The ordered pass runs over the raw log: a copy has its original's
    timestamp, which can raise the running maximum only to that timestamp,
    so both copies get the same lateness, and copies are removed among the
    late rows only, not over the whole log.
    """
    recs = topic_records(spark, folder).select("topic", "partition", "offset", "timestamp")
    hi = ordered.running_max_before(recs, ["topic", "partition"], ["offset"], "timestamp", "high")
    lag_us = TU.diff_us("high", "timestamp")
    late = hi.where(lag_us > 300_000_000)
    out = late.select("topic", "partition", "offset", "timestamp", TU.diff_ms("high", "timestamp").alias("lateness_ms"))
    return out.dropDuplicates(["topic", "partition", "offset"])


LATE_RECORDS_PER_PARTITION_SQL = f"""
WITH r AS (SELECT * FROM {D.distinct_records_sql('topic, partition, "offset", timestamp')}),
h AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM r)
SELECT topic, partition, "offset", timestamp, (epoch_us(high) - epoch_us(timestamp)) // 1000 AS lateness_ms
FROM h WHERE epoch_us(high) - epoch_us(timestamp) > 300000000
"""


# A retry is at most this far (microseconds) from its original in either direction.
RETRY_WINDOW_US = 1_000_000
# Groups of identical messages are cut into buckets of this much record time (at least RETRY_WINDOW_US).
RETRY_BUCKET_US = 60_000_000


def _message_digest() -> Column:
    """64-bit hash of a record's key (null distinct from empty) and value bytes."""
    return F.xxhash64(F.coalesce(F.col("key"), F.lit(b"")), F.col("key").isNull(), F.col("value"))


def _brief(column: str) -> Column:
    """What tells one content from another in at most 32 bytes: itself if it is shorter than that, else its SHA-256."""
    return F.when(F.octet_length(column) < 32, F.col(column)).otherwise(F.unhex(F.sha2(column, 256))).alias(column)


def _retries(placed: DataFrame) -> DataFrame:
    """The records of ``placed`` that repeat an earlier one, with its offset.

    Equal messages of a bucket are sent to one task. The hash is added there,
    and sorted by first, as numbers are compared faster than texts.
    """
    message = ["topic", "partition", "key", "value", "_bkt"]
    together = placed.repartition(*message).withColumn("_h", _message_digest())
    w = Window.partitionBy("_h", *message).orderBy("ts_us").rangeBetween(-RETRY_WINDOW_US, RETRY_WINDOW_US)
    home = TU.floor_div(F.col("ts_us"), RETRY_BUCKET_US)
    first = together.withColumn("original_offset", F.min("offset").over(w))
    return first.where((F.col("_bkt") == home) & (F.col("original_offset") < F.col("offset"))).select(*POSITION, "original_offset")


def producer_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Records a producer sent again: same key and value bytes at a later offset within one second.

    The log is read and shuffled once, and long message bodies stay out of the
    shuffle: a SHA-256 stands for them. Among equal messages of a topic
    partition, the smallest offset at most one second away in time (a range
    window over the record time) is the original exactly when it is below the
    record's own offset. So no pairs are formed, however many identical
    messages a hot text has. Equal messages are cut into one-minute buckets of
    record time (records within a second of a bucket edge are also placed in
    the neighbouring bucket), so no window holds more than a minute of one
    message.

    A redelivered copy has its record's offset and time, so it changes no
    minimum and gets the same original; copies are dropped among the retries.
    Should copies differ all the same, their record still gives one row.
    """
    ts = F.unix_micros("timestamp")
    reach = F.array_distinct(F.array(*[TU.floor_div(ts + us, RETRY_BUCKET_US) for us in (-RETRY_WINDOW_US, 0, RETRY_WINDOW_US)]))
    columns = [ts.alias("ts_us"), _brief("key"), _brief("value"), F.explode(reach).alias("_bkt")]
    comparable = F.col("value").isNotNull() & F.col("topic").isNotNull() & F.col("partition").isNotNull()
    found = distinct_records(spark, folder, columns, where=comparable, find=_retries)
    return found.groupBy(*POSITION).agg(F.min("original_offset").alias("original_offset"))


PRODUCER_RETRY_DUPLICATES_SQL = f"""
WITH r AS (SELECT * FROM {D.distinct_records_sql('topic, partition, "offset", timestamp, key, value')} WHERE value IS NOT NULL)
SELECT a.topic, a.partition, a."offset", min(b."offset") AS original_offset
FROM r a JOIN r b ON a.topic = b.topic AND a.partition = b.partition AND b."offset" < a."offset"
 AND a.value = b.value AND a.key IS NOT DISTINCT FROM b.key
 AND abs(epoch_us(a.timestamp) - epoch_us(b.timestamp)) <= 1000000
GROUP BY a.topic, a.partition, a."offset"
"""


def dedup_redelivered_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Drop redelivered copies (one row per log position), write the result as a table and read it back."""
    from tidemark.session import work_area

    target = out or work_area(spark, "dedup_redelivered_records")
    cols = ["topic", "partition", "offset", "timestamp", "timestampType", "key", "value"]
    distinct_records(spark, folder, cols).select(*cols).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select(*cols)


DEDUP_REDELIVERED_RECORDS_SQL = """
SELECT DISTINCT topic, partition, "offset", timestamp, timestampType, key, value FROM topic_records
"""


# ---------------------------------------------------------------- sketches


def approx_distinct_event_ids_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct id texts per topic (HyperLogLog++, about 1% standard error).

    Redelivered copies carry the id text of their original, and a sketch of
    distinct values ignores repeats, so no copy removal (and no shuffle of
    the log) is needed: each task merges its rows into one sketch per topic.
    """
    text = C.raw_text("value")
    recs = topic_records(spark, folder).where(C.line_ok(text)).select("topic", C.event_id_text(text, True).alias("id_text"))
    return recs.groupBy("topic").agg(F.approx_count_distinct("id_text", 0.01).alias("approx_ids"))


def approx_message_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of value size per topic from a mergeable quantile sketch."""
    recs = distinct_records(spark, folder, [F.octet_length("value").alias("len")], where=F.col("value").isNotNull())
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], 10000)
    out = recs.groupBy("topic").agg(q.alias("q"))
    return out.select("topic", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitter_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Producer keys carrying at least 1% of all records, with counts off by at most 0.5% of all records."""
    recs = topic_records(spark, folder).select("key")
    return heavy_hitters(recs, "key", share=0.01, error=0.005).select("key", F.col("approx_n").alias("approx_rows"))


# ---------------------------------------------------------------- traffic anomalies

ANOMALY_SCORE = 4.0


def throughput_anomaly_detection(spark: SparkSession, folder: str, threshold: float = ANOMALY_SCORE) -> DataFrame:
    """Minutes whose record count departs from the topic's normal per-minute rate.

    Each topic's minutes from its first to its last record form a grid, so
    silent minutes count as zero traffic. The baseline is the topic's median
    per-minute count and the spread its median absolute deviation (scaled to
    match a standard deviation under normal noise), both robust to the very
    bursts being looked for. Independent arrivals vary by the root of their
    rate, so the spread is never taken to be less. A minute is flagged when
    its score ``(n - median) / spread`` exceeds ``threshold`` in either
    direction: ``spike`` above, ``drop`` below. The grid has one row per topic
    and minute, so it grows with the time span, not with the records. The
    per-minute counts feed several branches; they are checkpointed (to the
    session's checkpoint folder) so the log is read and deduplicated once.
    """
    minute = TU.truncate_us("timestamp", TU.MICROS_PER_MINUTE)
    per_minute = checkpointed(distinct_records(spark, folder, ["timestamp"]).groupBy("topic", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("n_records")
    ))
    span = per_minute.groupBy("topic").agg(F.min("minute").alias("lo"), F.max("minute").alias("hi"))
    grid = span.select("topic", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    filled = grid.join(per_minute, ["topic", "minute"], "left").fillna(0, ["n_records"])
    median = filled.groupBy("topic").agg(F.percentile_approx("n_records", 0.5, 10000).alias("baseline"))
    dev = filled.join(median, "topic").withColumn("_dev", F.abs(F.col("n_records") - F.col("baseline")))
    mad = dev.groupBy("topic").agg(F.percentile_approx("_dev", 0.5, 10000).alias("_mad"))
    scored = dev.join(mad, "topic").withColumn("spread", F.greatest(F.lit(1.4826) * F.col("_mad"), F.sqrt("baseline"), F.lit(1.0)))
    scored = scored.withColumn("score", (F.col("n_records") - F.col("baseline")) / F.col("spread"))
    flagged = scored.where(F.abs("score") > threshold)
    return flagged.select(
        "topic", "minute", "n_records", F.col("baseline").cast("double").alias("baseline"), "spread", "score",
        F.when(F.col("score") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("kind"),
    )


def topic_key_cardinality_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct producer keys per topic and UTC hour of record time, to spot key explosions.

    Records with a key; HyperLogLog++ with about 1% standard error, merged
    map-side, so a hot topic costs one sketch per task and hour. Redelivered
    copies repeat their original's key and hour, which a distinct-value
    sketch ignores, so the log is not deduplicated (or shuffled) first.
    """
    hour = TU.truncate_us("timestamp", TU.MICROS_PER_HOUR)
    recs = topic_records(spark, folder).where(F.col("key").isNotNull()).select("topic", hour.alias("hour"), "key")
    return recs.groupBy("topic", "hour").agg(F.approx_count_distinct("key", 0.01).alias("approx_keys"))


LATEST = "topic string, partition int, key binary, offset long, timestamp timestamp, value binary"


def merge_latest(stored: DataFrame, records: DataFrame) -> DataFrame:
    """The latest record of each key per log partition, from a table of earlier ones and new records.

    A key whose latest value is null is deleted and leaves the table. Merging
    the log piece by piece in offset order gives what one merge of all gives,
    and merging the last piece again changes nothing.
    """
    new = records.where(F.col("key").isNotNull()).select("topic", "partition", "key", "offset", "timestamp", "value")
    rows = stored.unionByName(new)
    latest = F.max_by(F.struct("offset", "timestamp", "value"), "offset").alias("r")
    return rows.groupBy("topic", "partition", "key").agg(latest).where("r.value is not null").select("topic", "partition", "key", "r.*")


def load_latest(records: DataFrame, table: str) -> DataFrame:
    """Merge new records into the stored ``table`` of latest ones, as a new version of it, and return that."""
    return add_version(merge_latest(latest_version(records.sparkSession, table, LATEST), records), table)


def latest_state_per_key(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each producer key's latest message per log partition, without deleted keys, merged into a stored table."""
    return load_latest(topic_records(spark, folder), out or work_area(spark, "latest_state_per_key"))


LATEST_STATE_PER_KEY_SQL = """
SELECT topic, partition, key, "offset", timestamp, value FROM (
  SELECT DISTINCT topic, partition, key, "offset", timestamp, value,
         max("offset") OVER (PARTITION BY topic, partition, key) AS last
  FROM topic_records WHERE key IS NOT NULL)
WHERE "offset" = last AND value IS NOT NULL
"""

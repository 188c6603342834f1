"""Jobs over consumer-group position commits (``consumer_commits``) against the record log.

A group's *position* in a partition is its latest commit: greatest
``committed_at``, then greatest ``committed_offset``; backward moves (resets)
count. Positions are one row per (group, topic, partition), a dimension that
grows with the number of consumers, not with the log; joins against the log
are left to adaptive execution, which broadcasts positions when they measure
small and otherwise falls back to a skew-split sort-merge join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import timeutil as TU
from tidemark.operators.ordered import ordered_scan
from tidemark.plans import duck as D
from tidemark.session import checkpointed, work_area
from tidemark.sources.tables import distinct_records, read_table, topic_records
from tidemark.sources.topics import records_topic
from tidemark.streaming.groups import resume_groups

PARTITION_KEY = ["group_id", "topic", "partition"]


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "consumer_commits")


def latest_positions(commits: DataFrame) -> DataFrame:
    """One row per (group, topic, partition): the commit with the greatest (committed_at, committed_offset)."""
    best = F.max(F.struct("committed_at", "committed_offset")).alias("_p")
    return commits.groupBy(*PARTITION_KEY).agg(best).select(
        *PARTITION_KEY, F.col("_p.committed_offset").alias("committed_offset"), F.col("_p.committed_at").alias("committed_at")
    )


def merge_positions(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of commits into a position table.

    The merge keeps the greatest (committed_at, committed_offset) per key, a
    commutative, associative and idempotent choice: merging batches in any
    split or order, or one batch twice, gives the same table.
    """
    cols = [*PARTITION_KEY, "committed_offset", "committed_at"]
    rows = batch.select(*cols) if current is None else current.select(*cols).unionByName(batch.select(*cols))
    return latest_positions(rows).select(*cols)


POSITIONS_SQL = """
SELECT group_id, topic, partition, arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
       max(committed_at) AS committed_at
FROM consumer_commits GROUP BY group_id, topic, partition
"""


def commit_positions_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert the commits into a position table in two batches, re-merge the second, and read the table back.

    Each merge reads the previous version of the table and writes a new one (a
    fresh folder), so a failed merge never leaves a half-written table. The
    batches are a hash split of the commits; re-merging the second batch must
    change nothing.
    """
    commits = _commits(spark, folder)
    base = out or work_area(spark, "commit_positions_upsert")
    half = F.pmod(F.xxhash64(*commits.columns), F.lit(2))
    batches = [commits.where(half == 0), commits.where(half == 1), commits.where(half == 1)]
    current = None
    for version, batch in enumerate(batches):
        path = f"{base}/v{version:05d}"
        merge_positions(current, batch).write.mode("errorifexists").parquet(path)
        current = spark.read.parquet(path)
    return current


COMMIT_POSITIONS_UPSERT_SQL = POSITIONS_SQL


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and partition: log end offset minus the group's current position."""
    pos = latest_positions(_commits(spark, folder))
    ends = read_table(spark, folder, "topic_records").groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    out = pos.join(ends, ["topic", "partition"], "left")
    return out.select(*PARTITION_KEY, "committed_offset", "end_offset", (F.col("end_offset") - F.col("committed_offset")).alias("lag"))


CONSUMER_LAG_SQL = f"""
WITH p AS ({POSITIONS_SQL}),
e AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM topic_records GROUP BY topic, partition)
SELECT p.group_id, p.topic, p.partition, p.committed_offset, e.end_offset, e.end_offset - p.committed_offset AS lag
FROM p LEFT JOIN e USING (topic, partition)
"""


def commit_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a group's position backwards (distinct commits, in time then offset order)."""
    commits = _commits(spark, folder).distinct()
    nb = ordered_scan(commits, PARTITION_KEY, ["committed_at", "committed_offset"], carry=["committed_offset"])
    back = nb.where(F.col("committed_offset") < F.col("prev_committed_offset"))
    return back.select(*PARTITION_KEY, "committed_at", F.col("prev_committed_offset").alias("previous_offset"), "committed_offset")


COMMIT_REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_commits),
n AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, partition
                                            ORDER BY committed_at, committed_offset) AS prev FROM c)
SELECT group_id, topic, partition, committed_at, prev AS previous_offset, committed_offset
FROM n WHERE committed_offset < prev
"""


def _pending(spark: SparkSession, folder: str, cols: list) -> DataFrame:
    pos = latest_positions(_commits(spark, folder)).select(*PARTITION_KEY, F.col("committed_offset").alias("_from"))
    lowest = checkpointed(pos.groupBy("topic", "partition").agg(F.min("_from").alias("_lowest")))
    later = topic_records(spark, folder).join(lowest, ["topic", "partition"]).where(F.col("offset") >= F.col("_lowest"))
    recs = later.select("topic", "partition", "offset", *cols).distinct()
    return recs.join(pos, ["topic", "partition"]).where(F.col("offset") >= F.col("_from"))


def backlog_after_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Records and bytes each group still has to read in each partition after its position.

    No join of records with positions: each group's position becomes a marker
    row among the partition's distinct records, and one ordered pass per
    partition, in descending offset order (split across tasks for large
    partitions), sums the records and bytes up to each marker: exactly those
    at or after the position. The work is one pass over the records whatever
    the number of consumer groups.
    """
    pos = latest_positions(_commits(spark, folder)).select(*PARTITION_KEY, "committed_offset")
    recs = distinct_records(spark, folder, [F.octet_length("value").alias("len")]).select(
        "topic", "partition", (-F.col("offset")).alias("_at"), F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("group_id"),
        F.lit(1).alias("_one"), F.coalesce(F.col("len"), F.lit(0)).cast("long").alias("_len"),
    )
    marks = pos.select(
        "topic", "partition", (-F.col("committed_offset")).alias("_at"), F.lit(1).alias("_kind"), "group_id",
        F.lit(0).alias("_one"), F.lit(0).cast("long").alias("_len"),
    )
    # descending offsets; a marker sorts after the record at its own offset, which is still pending
    scanned = ordered_scan(
        recs.unionByName(marks), ["topic", "partition"], ["_at", "_kind"],
        running_sum=[("_one", "_n_pending"), ("_len", "_b_pending")],
    )
    return scanned.where(F.col("_kind") == 1).select(
        *PARTITION_KEY,
        F.coalesce("_n_pending", F.lit(0)).cast("bigint").alias("n_pending"),
        F.coalesce("_b_pending", F.lit(0)).cast("bigint").alias("pending_bytes"),
    )


BACKLOG_AFTER_COMMIT_SQL = f"""
WITH p AS ({POSITIONS_SQL}),
r AS ({D.distinct_records_sql('topic, partition, "offset", value')[1:-1]})
SELECT p.group_id, p.topic, p.partition, count(r."offset") AS n_pending, coalesce(sum(octet_length(r.value)), 0)::BIGINT AS pending_bytes
FROM p LEFT JOIN r ON r.topic = p.topic AND r.partition = p.partition AND r."offset" >= p.committed_offset
GROUP BY p.group_id, p.topic, p.partition
"""


def replay_from_committed_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The records each group would consume after a restart: everything from its stored position on."""
    return _pending(spark, folder, ["timestamp", "value"]).select(*PARTITION_KEY, "offset", "timestamp", "value")


REPLAY_FROM_COMMITTED_POSITIONS_SQL = f"""
WITH p AS ({POSITIONS_SQL}),
r AS ({D.distinct_records_sql('topic, partition, "offset", timestamp, value')[1:-1]})
SELECT p.group_id, p.topic, p.partition, r."offset", r.timestamp, r.value
FROM p JOIN r ON r.topic = p.topic AND r.partition = p.partition AND r."offset" >= p.committed_offset
"""


def resume_consumer_groups(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every group reads on from its latest commit, and its positions after catching up are stored and returned.

    The log is read without a limit per micro-batch, as its files do not follow
    the order of offsets.
    """
    records = records_topic(folder).stream(spark, max_files_per_trigger=None)
    return resume_groups(records, latest_positions(_commits(spark, folder)), out or work_area(spark, "resume_consumer_groups"))


RESUME_CONSUMER_GROUPS_SQL = f"""
WITH p AS ({POSITIONS_SQL}),
r AS {D.decoded_records_sql('topic, partition, "offset", value')}
SELECT p.group_id, p.topic, p.partition, p.committed_offset AS start_offset,
       coalesce(max(r."offset") + 1, p.committed_offset) AS next_offset,
       count(*) FILTER (WHERE r.ok) AS n_good, count(*) FILTER (WHERE NOT r.ok) AS n_bad
FROM p LEFT JOIN r ON r.topic = p.topic AND r.partition = p.partition AND r."offset" >= p.committed_offset
GROUP BY p.group_id, p.topic, p.partition, p.committed_offset
"""

# ---------------------------------------------------------------- processing delay

# Records are matched to commits in chunks of this many offsets of a partition.
OFFSET_CHUNK = 1 << 20
# Commits reach the chunks through buckets of this much commit time (microseconds).
COMMIT_BUCKET_US = TU.MICROS_PER_HOUR


def _covering_delays(pdf_recs: pd.DataFrame, pdf_commits: pd.DataFrame) -> pd.DataFrame:
    """Per group: covered records, summed and greatest delay (ms) for one chunk of one partition.

    For a record (offset o, time ts) the covering commit is the first commit in
    (committed_at, committed_offset) order with committed_at >= ts and
    committed_offset > o. With commits sorted, the first candidate index comes
    from a binary search on time, and the first offset above o from there on
    from a sparse table of range maxima, all vectorised over the records.
    """
    out = []
    if len(pdf_recs) == 0 or len(pdf_commits) == 0:
        return pd.DataFrame(columns=["group_id", "topic", "n", "s", "mx"])
    topic = pdf_recs["topic"].iloc[0]
    o = pdf_recs["offset"].to_numpy(dtype=np.int64)
    ts = pdf_recs["ts_us"].to_numpy(dtype=np.int64)
    for gid, c in pdf_commits.groupby("group_id", sort=False):
        c = c.sort_values(["ca_us", "committed_offset"], kind="stable")
        ca = c["ca_us"].to_numpy(dtype=np.int64)
        co = c["committed_offset"].to_numpy(dtype=np.int64)
        m = len(co)
        levels = [co]
        step = 1
        while step * 2 <= m:
            prev = levels[-1]
            levels.append(np.maximum(prev[: len(prev) - step], prev[step:]))
            step *= 2
        j = np.searchsorted(ca, ts, side="left")
        for k in range(len(levels) - 1, -1, -1):
            width = 1 << k
            table = levels[k]
            ok = j + width <= m
            idx = np.where(ok, j, 0)
            jump = ok & (table[np.minimum(idx, len(table) - 1)] <= o)
            j = np.where(jump, j + width, j)
        hit = j < m
        jj = np.where(hit, j, 0)
        hit &= co[jj] > o
        if not hit.any():
            continue
        delay = (ca[jj][hit] - ts[hit]) // 1000
        out.append((gid, topic, int(hit.sum()), int(delay.sum()), int(delay.max())))
    return pd.DataFrame(out, columns=["group_id", "topic", "n", "s", "mx"])


def _earliest_step_time(steps: DataFrame, marks: DataFrame, step_key: str, mark_key: str, inclusive: bool, out: str) -> DataFrame:
    """Per mark: the commit time of the earliest step whose ``step_key`` reaches the mark's ``mark_key``.

    Steps (a staircase, rising in both time and offset) and marks are scanned
    in descending key order per (group, topic, partition); the running maximum
    of minus the step time over the rows before a mark is minus the earliest
    step at or above it (strictly above when not ``inclusive``).
    """
    step_rank, mark_rank = (0, 1) if inclusive else (1, 0)
    rows = steps.select(
        *PARTITION_KEY, F.lit(None).cast("bigint").alias("chunk"), (-F.col(step_key)).alias("_k"),
        F.lit(step_rank).alias("_r"), (-F.col("ca_us")).alias("_neg_at"),
    ).unionByName(marks.select(
        *PARTITION_KEY, "chunk", (-F.col(mark_key)).alias("_k"), F.lit(mark_rank).alias("_r"),
        F.lit(None).cast("bigint").alias("_neg_at"),
    ))
    scanned = ordered_scan(rows, PARTITION_KEY, ["_k", "_r"], max_before=("_neg_at", "_best"))
    return scanned.where(F.col("chunk").isNotNull()).select(*PARTITION_KEY, "chunk", (-F.col("_best")).alias(out))


def _commits_per_chunk(commits: DataFrame, chunks: DataFrame) -> DataFrame:
    """The commits of each group that can cover a record of an offset chunk, labelled with the chunk.

    A chunk spans record times [t_lo, t_hi] and offsets [o_lo, o_hi]. Any
    commit with committed_at >= t_hi and committed_offset > o_hi covers every
    record of the chunk, so the covering commit of each record is no later
    than the earliest such commit. The earliest commit passing both is found
    on the staircase of the group's commits in partition order (the commits
    that raise the running maximum offset): the staircase rises in time and
    offset together, so the answer is the later of the first step at or
    after t_hi and the first step above o_hi, two as-of lookups. A chunk
    therefore meets only commits with committed_offset > o_lo and
    committed_at between t_lo and that bound (or the group's last commit when
    none passes), which keeps the match exact while each commit reaches only
    the chunks whose records it can cover. The commit-time band is an equi
    join on hour buckets plus a range filter.
    """
    steps = ordered_scan(commits, PARTITION_KEY, ["ca_us", "committed_offset"], max_before=("committed_offset", "_pm"))
    steps = steps.where(F.col("_pm").isNull() | (F.col("committed_offset") > F.col("_pm"))).select(
        *PARTITION_KEY, "ca_us", "committed_offset"
    )
    spans = commits.groupBy(*PARTITION_KEY).agg(F.min("ca_us").alias("_first"), F.max("ca_us").alias("_last"))
    marks = chunks.join(spans, ["topic", "partition"])
    by_time = _earliest_step_time(steps, marks, "ca_us", "t_hi", True, "_at_time")
    by_offset = _earliest_step_time(steps, marks, "committed_offset", "o_hi", False, "_at_offset")
    key = [*PARTITION_KEY, "chunk"]
    bound = F.when(F.col("_at_time").isNotNull() & F.col("_at_offset").isNotNull(), F.greatest("_at_time", "_at_offset"))
    windows = (
        marks.join(by_time, key, "left").join(by_offset, key, "left")
        .select(*key, "o_lo", F.greatest("t_lo", "_first").alias("_lo"), F.coalesce(bound, F.col("_last")).alias("_hi"))
        .where(F.col("_lo") <= F.col("_hi"))
        .withColumn("_b", F.explode(F.sequence(TU.floor_div(F.col("_lo"), COMMIT_BUCKET_US), TU.floor_div(F.col("_hi"), COMMIT_BUCKET_US))))
    )
    bucketed = commits.withColumn("_b", TU.floor_div(F.col("ca_us"), COMMIT_BUCKET_US))
    return (
        windows.join(bucketed, [*PARTITION_KEY, "_b"])
        .where(F.col("ca_us").between(F.col("_lo"), F.col("_hi")) & (F.col("committed_offset") > F.col("o_lo")))
        .select(*key, "committed_offset", "ca_us")
    )


def consumer_processing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and topic: how long records waited between their timestamp and the first commit covering them.

    Records are cut into offset chunks of each partition; each chunk meets, in
    one cogroup, only the commits that can cover one of its records (see
    ``_commits_per_chunk``), so no task holds more than a chunk of records,
    commits are not copied to every chunk of their partition, and only
    per-chunk partial sums are shuffled afterwards.
    """
    recs = distinct_records(spark, folder, ["timestamp"]).select(
        "topic", "partition", "offset", F.unix_micros("timestamp").alias("ts_us"), TU.floor_div(F.col("offset"), OFFSET_CHUNK).alias("chunk")
    )
    commits = _commits(spark, folder).select(
        "group_id", "topic", "partition", "committed_offset", F.unix_micros("committed_at").alias("ca_us")
    ).distinct()
    # Extremes ignore copies, so the chunk summary comes from the raw log with
    # a map-side partial aggregate; it has one row per chunk and feeds several
    # lookups, so it is checkpointed once.
    raw = read_table(spark, folder, "topic_records").select(
        "topic", "partition", "offset", F.unix_micros("timestamp").alias("ts_us"), TU.floor_div(F.col("offset"), OFFSET_CHUNK).alias("chunk")
    )
    chunks = checkpointed(raw.groupBy("topic", "partition", "chunk").agg(
        F.min("ts_us").alias("t_lo"), F.max("ts_us").alias("t_hi"), F.min("offset").alias("o_lo"), F.max("offset").alias("o_hi")
    ))
    per_chunk = _commits_per_chunk(commits, chunks)
    schema = "group_id string, topic string, n long, s long, mx long"
    parts = (
        recs.groupBy("topic", "partition", "chunk")
        .cogroup(per_chunk.groupBy("topic", "partition", "chunk"))
        .applyInPandas(_covering_delays, schema)
    )
    agg = parts.groupBy("group_id", "topic").agg(F.sum("n").alias("n_covered"), F.sum("s").alias("_s"), F.max("mx").alias("max_delay_ms"))
    return agg.select("group_id", "topic", "n_covered", (F.col("_s") / F.col("n_covered")).alias("avg_delay_ms"), "max_delay_ms")


CONSUMER_PROCESSING_DELAY_SQL = f"""
WITH r AS ({D.distinct_records_sql('topic, partition, "offset", timestamp')[1:-1]}),
cov AS (
  SELECT c.group_id, r.topic, r.partition, r."offset",
         (epoch_us(min(c.committed_at)) - epoch_us(any_value(r.timestamp))) // 1000 AS d
  FROM r JOIN consumer_commits c
    ON c.topic = r.topic AND c.partition = r.partition AND c.committed_offset > r."offset" AND c.committed_at >= r.timestamp
  GROUP BY c.group_id, r.topic, r.partition, r."offset"
)
SELECT group_id, topic, count(*) AS n_covered, avg(d) AS avg_delay_ms, max(d) AS max_delay_ms
FROM cov GROUP BY group_id, topic
"""


# ---------------------------------------------------------------- consumption rate


def consumer_group_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each consumer group moves through each topic, per hour of commit time.

    Per (group, topic, partition), distinct commits in (committed_at,
    committed_offset) order; a commit advances the group by its offset minus
    the previous commit's when that is positive, and is a reset when it is
    negative. The first commit of a partition advances nothing. Per (group,
    topic, UTC hour): commits made, records advanced, resets.
    """
    commits = _commits(spark, folder).select(*PARTITION_KEY, "committed_offset", "committed_at").distinct()
    nb = ordered_scan(commits, PARTITION_KEY, ["committed_at", "committed_offset"], carry=["committed_offset"])
    step = F.col("committed_offset") - F.col("prev_committed_offset")
    hour = TU.truncate_us("committed_at", TU.MICROS_PER_HOUR)
    return nb.groupBy("group_id", "topic", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.coalesce(F.sum(F.when(step > 0, step)), F.lit(0)).cast("bigint").alias("records_advanced"),
        F.count(F.when(step < 0, 1)).alias("n_resets"),
    )


CONSUMER_GROUP_THROUGHPUT_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, partition, committed_offset, committed_at FROM consumer_commits),
n AS (SELECT *, committed_offset - lag(committed_offset) OVER (PARTITION BY group_id, topic, partition
                                                               ORDER BY committed_at, committed_offset) AS step FROM c)
SELECT group_id, topic, (date_trunc('hour', committed_at AT TIME ZONE 'UTC')) AT TIME ZONE 'UTC' AS hour,
       count(*) AS n_commits, coalesce(sum(CASE WHEN step > 0 THEN step END), 0)::BIGINT AS records_advanced,
       count(*) FILTER (WHERE step < 0) AS n_resets
FROM n GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- stalls

# A position unchanged for at least this long (microseconds) is a stall.
STALL_US = 3_600_000_000


def consumer_stall_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of an hour or more in which a group's position in a partition stood still while records arrived.

    Per (group, topic, partition), distinct commits in (committed_at,
    committed_offset) order; a stall starts at a commit that sets a new
    position and lasts until the next such commit, or, for the current
    position, until the latest record time of the partition
    (``still_stalled``). Stalls of at least ``STALL_US`` are reported with the
    number of distinct records at or after the stuck offset whose timestamp
    falls in [stall_start, stall_end).

    Position changes come from one ordered pass over the commits and the
    next change from a second one over the changes only. Stalls are few, so
    records meet them through an equi join on hour buckets of record time
    plus a range filter (adaptive execution broadcasts the stall side when it
    measures small); copies are removed from the log once, before the join,
    so a partition with several stalled groups does not multiply that work.
    """
    commits = _commits(spark, folder).select(*PARTITION_KEY, "committed_offset", "committed_at").distinct()
    scanned = ordered_scan(commits, PARTITION_KEY, ["committed_at", "committed_offset"], carry=["committed_offset"])
    starts = scanned.where(
        F.col("prev_committed_offset").isNull() | (F.col("committed_offset") != F.col("prev_committed_offset"))
    ).select(*PARTITION_KEY, F.col("committed_offset").alias("stuck_offset"), F.unix_micros("committed_at").alias("_start"))
    # descending order, so each change carries the time of the next one
    backwards = ordered_scan(
        starts.withColumn("_neg_start", -F.col("_start")).withColumn("_neg_off", -F.col("stuck_offset")),
        PARTITION_KEY, ["_neg_start", "_neg_off"], carry=["_start"],
    )
    raw = read_table(spark, folder, "topic_records").select("topic", "partition", F.unix_micros("timestamp").alias("ts_us"))
    log_end = raw.groupBy("topic", "partition").agg(F.max("ts_us").alias("_log_end"))
    # copies removed once over the log, so the per-stall counts need no distinct over matched rows
    records = distinct_records(spark, folder, ["timestamp"]).select("topic", "partition", "offset", F.unix_micros("timestamp").alias("ts_us"))
    stalls = (
        backwards.join(log_end, ["topic", "partition"])
        .select(
            *PARTITION_KEY, "stuck_offset", "_start",
            F.coalesce(F.col("prev__start"), F.col("_log_end")).alias("_end"),
            F.col("prev__start").isNull().alias("still_stalled"),
        )
        .where(F.col("_end") - F.col("_start") >= STALL_US)
    )
    buckets = stalls.withColumn(
        "_b", F.explode(F.sequence(TU.floor_div(F.col("_start"), TU.MICROS_PER_HOUR), TU.floor_div(F.col("_end") - 1, TU.MICROS_PER_HOUR)))
    )
    bucketed = records.withColumn("_b", TU.floor_div(F.col("ts_us"), TU.MICROS_PER_HOUR))
    stall_key = [*PARTITION_KEY, "stuck_offset", "_start", "_end", "still_stalled"]
    arrived = (
        buckets.join(bucketed, ["topic", "partition", "_b"])
        .where((F.col("offset") >= F.col("stuck_offset")) & (F.col("ts_us") >= F.col("_start")) & (F.col("ts_us") < F.col("_end")))
        .groupBy(*stall_key)
        .agg(F.count(F.lit(1)).alias("n_arrived"))
    )
    return arrived.select(
        *PARTITION_KEY, "stuck_offset", F.timestamp_micros("_start").alias("stall_start"),
        F.timestamp_micros("_end").alias("stall_end"), "still_stalled", "n_arrived",
    )


CONSUMER_STALL_DETECTION_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, partition, committed_offset, committed_at FROM consumer_commits),
n AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, partition
                                            ORDER BY committed_at, committed_offset) AS prev FROM c),
s AS (SELECT group_id, topic, partition, committed_offset AS stuck_offset, committed_at AS stall_start
      FROM n WHERE prev IS NULL OR prev <> committed_offset),
e AS (SELECT *, lead(stall_start) OVER (PARTITION BY group_id, topic, partition ORDER BY stall_start, stuck_offset) AS next_start FROM s),
lt AS (SELECT topic, partition, max(timestamp) AS log_end FROM topic_records GROUP BY topic, partition),
st AS (SELECT e.group_id, e.topic, e.partition, e.stuck_offset, e.stall_start,
              coalesce(e.next_start, lt.log_end) AS stall_end, e.next_start IS NULL AS still_stalled
       FROM e JOIN lt ON lt.topic = e.topic AND lt.partition = e.partition),
d AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_records)
SELECT st.group_id, st.topic, st.partition, st.stuck_offset, st.stall_start, st.stall_end, st.still_stalled, count(*) AS n_arrived
FROM st JOIN d ON d.topic = st.topic AND d.partition = st.partition AND d."offset" >= st.stuck_offset
               AND d.timestamp >= st.stall_start AND d.timestamp < st.stall_end
WHERE epoch_us(st.stall_end) - epoch_us(st.stall_start) >= 3600000000
GROUP BY st.group_id, st.topic, st.partition, st.stuck_offset, st.stall_start, st.stall_end, st.still_stalled
"""

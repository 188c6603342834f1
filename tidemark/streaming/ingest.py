"""Streaming ingest: topic → decode → trace → audit log, with quarantine and restartable position.

``ingest_stream`` is the continuous form of the batch pipelines. It reads a
topic as a stream with the record schema, decodes each record, and for every
micro-batch writes ok records (as trace lines or as decoded events) to the
output table and not-ok records, with their raw bytes, to a quarantine. The
checkpoint holds the consumed position: a restart resumes where the last
committed micro-batch ended, and a replayed micro-batch rewrites its own
folders, so every consumed record is logged exactly once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark.operators import codec as ops
from tidemark.streaming.runner import run_until_caught_up, write_batch

TRACE = "trace: "


def decoded_stream(records: DataFrame) -> DataFrame:
    """Records with ``ok`` and the two event fields (null when not ok); the raw ``value`` is kept."""
    return ops.decode_events(records.withColumn("_raw", F.col("value")), "value", keep_bad=True)


def ingest_stream(
    records: DataFrame,
    out: str,
    quarantine: str,
    checkpoint: str,
    stage: str = "ingest",
    mode: str = "audit",
    timeout_s: float | None = None,
):
    """Consume ``records`` (a streaming DataFrame of log records) until caught up.

    ``mode="audit"`` writes ``stage, line`` trace rows partitioned by stage;
    ``mode="events"`` writes ``topic, partition, offset, legitimate_event,
    legitimate_event_id``. Not-ok records go to ``quarantine`` with ``raw``.
    """
    decoded = decoded_stream(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        # both outputs read the source: kept decoded, a micro-batch is many times larger than its files
        good = batch.where("ok")
        if mode == "audit":
            good = ops.trace_lines(good, stage, TRACE).select("line")
            write_batch(good, out, batch_id, {"stage": stage})
        else:
            good = good.select("topic", "partition", "offset", "legitimate_event", "legitimate_event_id")
            write_batch(good, out, batch_id)
        bad = batch.where(~F.col("ok")).select("topic", "partition", "offset", "timestamp", F.col("_raw").alias("raw"))
        write_batch(bad, quarantine, batch_id)

    return run_until_caught_up(decoded.writeStream.foreachBatch(write), checkpoint, timeout_s)


def resume_ingest(records: DataFrame, out: str, root: str, consumer: str, **kwargs):
    """Continue the named consumer from its stored position: the checkpoint lives at ``root/consumer``."""
    return ingest_stream(records, out, f"{out.rstrip('/')}_quarantine", f"{root.rstrip('/')}/{consumer}", **kwargs)


def ingest_pipeline(spark, topic, out: str, consumer: str = "ingest"):
    """Topic → decode → trace → audit log, as one checkpointed streaming run under ``out``."""
    return ingest_stream(
        topic.stream(spark), f"{out}/audit", f"{out}/quarantine", f"{out}/_checkpoints/{consumer}", stage="ingest", mode="audit"
    )


OFFSET_RUN = 1 << 16  # consecutive offsets that stay in one lane
LANES = 64  # lanes of each partition, which different tasks can check


def unseen_positions(pos: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``pos`` are new, and the intervals with them added.

    ``bounds`` are the borders of disjoint intervals in order: first, behind
    the last, first, behind the last, ... A copy within ``pos`` is not new. Where
    one interval ends as the next begins, both borders go and the two are one.
    """
    new = (np.searchsorted(bounds, pos, side="right") % 2 == 0) & ~pd.Series(pos).duplicated().to_numpy()
    borders, times = np.unique(np.concatenate([bounds, pos[new], pos[new] + 1]), return_counts=True)
    return new, borders[times == 1]


def dedup_positions(records: DataFrame) -> DataFrame:
    """Drop redelivered copies on a stream, remembering seen offsets as intervals.

    The first copy of a position passes; later copies, within the micro-batch,
    in a later one or after a restart, are dropped. Records without an offset
    cannot be placed and pass unchanged.

    A partition's offsets go to ``LANES`` lanes in turn, ``OFFSET_RUN`` at a
    time, so that a busy partition is checked by many tasks. A lane numbers its
    own offsets without gaps and keeps the intervals it has seen. They merge as
    gaps fill: the state grows with the gaps of the log, not with its length,
    and a log without gaps needs one interval per lane for good.
    """
    turn = F.floor(F.col("offset") / F.lit(OFFSET_RUN))
    keyed = records.withColumns({"_lane": F.pmod(turn, F.lit(LANES)).cast("long"), "_place": F.floor(turn / LANES) * OFFSET_RUN + F.pmod("offset", F.lit(OFFSET_RUN))})

    def step(key, chunks, state):
        bounds = np.array(state.get[0] if state.exists else [], dtype=np.int64)
        for pdf in chunks:
            if key[2] is not None and not pd.isna(key[2]):
                new, bounds = unseen_positions(pdf["_place"].to_numpy(dtype=np.int64), bounds)
                pdf = pdf.loc[new]
            if len(pdf):
                yield pdf.drop(columns=["_lane", "_place"])
        state.update((bounds.tolist(),))

    return keyed.groupBy("topic", "partition", "_lane").applyInPandasWithState(
        step, records.schema, "bounds array<long>", "append", GroupStateTimeout.NoTimeout
    )

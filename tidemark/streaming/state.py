"""Row numbers on a stream: each micro-batch is numbered by the batch operator.

What one micro-batch hands to the next is one row per key, its next number. These
rows are a small versioned table, so a stop and restart changes nothing, and no
key's rows are ever held together in memory. Rows are numbered 0, 1, 2, ... across
micro-batches and restarts, in the given order within a micro-batch. That equals
the batch result when each key's rows arrive in order across micro-batches; a
late row takes the next number. How many files the source reads at once thus
decides which rows are put in order together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.ordered import sequence_numbers
from tidemark.streaming.runner import run_until_caught_up
from tidemark.streaming.versions import finished_versions, next_version, read_versions


def counters_after(numbered: DataFrame, counters: DataFrame, key: str, seq: str) -> DataFrame:
    """Each key's next number after the rows in ``numbered``; it never goes back."""
    new = numbered.select(key, (F.col(seq) + 1).alias("next"))
    return new.unionByName(counters).groupBy(key).agg(F.max("next").alias("next"))


def sequence_stream(rows: DataFrame, out: str, state: str, key: str, order: list[str], seq: str = "seq") -> DataFrame:
    """Number all new rows of the stream ``rows``, add them to the table ``out`` and return all of that table.

    ``seq`` is a counter per ``key`` (null is a key too); nulls sort first in
    ``order``. ``state`` is the folder for positions and counters.
    """
    counters = f"{state}/counters"
    kept = T.StructType([rows.schema[key], T.StructField("next", T.LongType())])
    schema = T.StructType([*rows.schema.fields, T.StructField(seq, T.LongType())])

    def number(batch: DataFrame, batch_id: int) -> None:
        last, new = next_version(batch.sparkSession, counters, batch_id)
        if new is None:
            return
        before = read_versions(batch.sparkSession, counters, [last] if last else [], kept)
        numbered = sequence_numbers(batch, [key], [F.col(c).asc_nulls_first() for c in order], seq)
        start = before.select(F.col(key).alias("_key"), "next")
        going_on = numbered.join(start, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn(seq, F.col(seq) + F.coalesce("next", F.lit(0)))
        going_on.select(*schema.names).write.mode("overwrite").parquet(f"{out}/{new}")
        written = read_versions(batch.sparkSession, out, [new], schema)
        counters_after(written, before, key, seq).write.mode("overwrite").parquet(f"{counters}/{new}")

    run_until_caught_up(rows.writeStream.foreachBatch(number), f"{state}/checkpoint")
    return read_versions(rows.sparkSession, out, finished_versions(rows.sparkSession, counters), schema)

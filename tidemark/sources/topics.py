"""Topics: a replayable message log read as a table or a stream, and written by appending.

A topic is either a Kafka topic (``KafkaTopic``) or a Parquet directory holding
the log's record schema (``ParquetTopic``). Both expose the same three verbs:

- ``replay(spark)``: the whole log from its first record, as a batch DataFrame;
- ``stream(spark)``: the log as an unbounded stream of records;
- ``publish(df)``: append keyless or keyed messages (``value`` and optional
  ``key``, binary or string) to the log.

Parquet topics keep the Kafka record schema (``key, value, topic, partition,
offset, timestamp, timestampType``) so downstream jobs do not care which one
they read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import RECORD_SCHEMA, table_pattern
from tidemark.streaming.runner import write_batch

# Rate limits per micro-batch, so that even a first run over a long log is cut
# into micro-batches of bounded size (an available-now trigger honours them).
MAX_OFFSETS_PER_TRIGGER = 10_000_000
MAX_FILES_PER_TRIGGER = 256


def _to_binary(df: DataFrame, name: str) -> DataFrame:
    if name not in df.columns:
        return df.withColumn(name, F.lit(None).cast("binary"))
    if df.schema[name].dataType.typeName() == "binary":
        return df
    return df.withColumn(name, F.col(name).cast("string").cast("binary"))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; ``options`` are passed to the Kafka source and sink (``kafka.bootstrap.servers`` etc.)."""

    name: str | None
    options: dict[str, str] = field(default_factory=dict)
    acks: str = "1"
    # the producer acknowledgement level is a per-write option of the Kafka sink
    honours_acks = True

    def reader_options(self, starting: str = "earliest") -> dict[str, str]:
        return {**self.options, "subscribe": self.name, "startingOffsets": starting}

    def writer_options(self) -> dict[str, str]:
        """Sink options; without a name each row's ``topic`` column picks its topic."""
        opts = {**self.options, "kafka.acks": self.acks}
        if self.name:
            opts["topic"] = self.name
        return opts

    def replay(self, spark: SparkSession, starting: str = "earliest") -> DataFrame:
        """The topic as a table, from ``starting``: "earliest", or a JSON text of offsets per topic and partition."""
        return spark.read.format("kafka").options(**self.reader_options(starting)).load()

    def stream(self, spark: SparkSession, max_per_trigger: int | None = MAX_OFFSETS_PER_TRIGGER, starting: str = "earliest") -> DataFrame:
        """The topic as a stream from ``starting``; each micro-batch takes at most ``max_per_trigger`` records."""
        opts = self.reader_options(starting)
        if max_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
        return spark.readStream.format("kafka").options(**opts).load()

    def publish(self, df: DataFrame) -> None:
        out = _to_binary(_to_binary(df, "value"), "key")
        cols = ["key", "value"] + (["topic"] if not self.name and "topic" in out.columns else [])
        out.select(*cols).write.format("kafka").options(**self.writer_options()).save()

    def publish_batch(self, df: DataFrame, batch_id: int, timestamp_col: str | None = None) -> None:
        """Append one micro-batch of a streaming query; a batch replayed after a failure is sent again."""
        self.publish(df)

    def publish_stream(self, df: DataFrame, checkpoint: str):
        """Start a streaming append of ``key, value`` rows to the topic."""
        out = _to_binary(_to_binary(df, "value"), "key")
        cols = ["key", "value"] + (["topic"] if not self.name and "topic" in out.columns else [])
        return out.select(*cols).writeStream.format("kafka").options(**self.writer_options()).option("checkpointLocation", checkpoint).start()


@dataclass(frozen=True)
class ParquetTopic:
    """A topic kept as Parquet files of log records: a folder, a single file, or a path pattern.

    Publishing appends files. Only a broker assigns partitions and offsets, so
    they stay null unless the messages bring their own.
    """

    path: str
    name: str | None = None
    # file appends are committed atomically per job; there is no broker acknowledgement
    honours_acks = False

    def _only_this(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("topic") == self.name) if self.name else df

    def replay(self, spark: SparkSession) -> DataFrame:
        return self._only_this(spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(self.path))

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
        """The log as a stream with the record schema; each micro-batch takes at most ``max_files_per_trigger`` files."""
        reader = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return self._only_this(reader.parquet(self.path))

    def _records(self, df: DataFrame, timestamp_col: str | None) -> DataFrame:
        """Messages in the record schema, followed by any other columns they have."""
        msgs = _to_binary(_to_binary(df, "value"), "key")
        time = F.col(timestamp_col) if timestamp_col else F.current_timestamp()
        msgs = msgs.withColumn("timestamp", time.cast("timestamp")).withColumn("timestampType", F.lit(0 if timestamp_col else 1))
        defaults = {"topic": F.lit(self.name or "topic"), "partition": F.lit(None).cast("int"), "offset": F.lit(None).cast("bigint")}
        msgs = msgs.withColumns({c: v for c, v in defaults.items() if c not in msgs.columns})
        names = RECORD_SCHEMA.fieldNames()
        return msgs.select(*names, *[c for c in msgs.columns if c not in names])

    def publish(self, df: DataFrame, timestamp_col: str | None = None) -> None:
        """Append messages to the topic; every call appends."""
        self._records(df, timestamp_col).write.mode("append").parquet(self.path)

    def publish_batch(self, df: DataFrame, batch_id: int, timestamp_col: str | None = None) -> None:
        """Append one micro-batch of a streaming query; the same batch of the same query is appended once."""
        write_batch(self._records(df, timestamp_col), self.path, batch_id)


def records_topic(folder: str) -> ParquetTopic:
    """The record log kept as ``topic_records.parquet`` in a table folder."""
    return ParquetTopic(path=table_pattern(folder, "topic_records"))


def topic_stream(spark: SparkSession, topic: KafkaTopic | ParquetTopic) -> DataFrame:
    """Subscribe to ``topic`` as an unbounded stream of byte messages with the record schema."""
    return topic.stream(spark)


def topic_replay(spark: SparkSession, topic: KafkaTopic | ParquetTopic) -> DataFrame:
    """Read ``topic`` from its first message, as a table."""
    return topic.replay(spark)


def topic_publish(df: DataFrame, topic: KafkaTopic | ParquetTopic) -> None:
    """Append ``value`` (and optional ``key``) rows to ``topic`` as messages."""
    topic.publish(df)

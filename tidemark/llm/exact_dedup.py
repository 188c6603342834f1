"""Exact duplicates by a stateful stream of text digests, with a check of full texts on every hit."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpointed, work_area
from tidemark.sources.tables import read_table

WHITE_SPACE = "\t\n\x0b\x0c\r "

DIGEST_SCHEMA = "digest binary, doc_id long, chars long, locator string"

# Keyed state on each executor's disk, uploaded to the stream's checkpoint after every micro-batch.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def without_white_space(text: Column) -> Column:
    """The text without tabs, line breaks, form feeds and spaces; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def update_groups(digests: str, state: str, out: str, spark: SparkSession) -> None:
    """Feed the digest files in folder ``digests`` that are new into the keyed state, and write changed groups to ``out``.

    The state lives in checkpoint folder ``state`` and never expires. It keeps, per
    digest, how many documents had it and the one to keep: most characters, then
    smallest doc_id, with its locator (the file that holds its text). Run it
    again with the same folders to add documents later. Each micro-batch writes
    ``out/batch=<number>``, replacing what an interrupted attempt left there.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    for k, v in STATE_CONF.items():
        session.conf.set(k, v)
    groups = (
        session.readStream.schema(DIGEST_SCHEMA).parquet(digests)
        .groupBy("digest")
        .agg(
            F.min(F.struct((-F.col("chars")).alias("order"), "doc_id", "locator")).alias("keep"),
            F.count("*").alias("group_size"),
        )
        .select("digest", F.col("keep.doc_id").alias("keep_id"), F.col("keep.locator").alias("locator"), "group_size")
    )
    query = (
        groups.writeStream.outputMode("update").option("checkpointLocation", state).trigger(availableNow=True)
        .foreachBatch(lambda rows, number: rows.write.mode("overwrite").parquet(f"{out}/batch={number}"))
        .start()
    )
    query.awaitTermination()


def read_groups(spark: SparkSession, out: str) -> DataFrame:
    """The latest row of each digest: digest, keep_id, locator, group_size."""
    rows = spark.read.schema("digest binary, keep_id long, locator string, group_size long, batch long").parquet(out)
    latest = F.max_by(F.struct("keep_id", "locator", "group_size"), "batch")
    return rows.groupBy("digest").agg(latest.alias("g")).select("digest", "g.*")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without white space. Of equal
    texts the one with the most characters, white space included, is kept;
    among those, the smallest doc_id. Null counts as empty, and empty texts are
    equal to each other. Only ``doc_id`` (unique) and ``text`` are read. An
    empty table gives an empty result.

    Digests pass through the keyed state of ``update_groups``. Every document
    that met an earlier one there is then compared with the kept text in full;
    should two texts share a digest, their documents are grouped by text instead.
    """
    spark = docs.sparkSession
    area = work_area(spark, "exact-dedup")
    text = without_white_space(F.col("text"))
    size = F.char_length(F.coalesce("text", F.lit(""))).cast("long")
    docs.select(
        digest(text).alias("digest"), "doc_id", size.alias("chars"), F.input_file_name().alias("locator")
    ).write.parquet(f"{area}/digests")
    update_groups(f"{area}/digests", f"{area}/state", f"{area}/groups", spark)

    rows = spark.read.schema(DIGEST_SCHEMA).parquet(f"{area}/digests")
    groups = checkpointed(read_groups(spark, f"{area}/groups"))
    shared = groups.where("group_size > 1").select("digest", "keep_id")
    docs.select(digest(text).alias("digest"), "doc_id", size.alias("chars"), text.alias("body")).join(
        shared, "digest"
    ).write.parquet(f"{area}/hits")
    hits = spark.read.parquet(f"{area}/hits")
    kept = hits.where("doc_id = keep_id").select("digest", F.col("body").alias("kept_body"))
    clashing = checkpointed(
        hits.where("doc_id != keep_id").join(kept, "digest").where("body != kept_body").select("digest")
    )
    result = rows.join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size")
    if not clashing.isEmpty():
        mixed = hits.join(clashing, "digest", "left_semi")
        by_text = mixed.groupBy("digest", "body").agg(
            F.min(F.struct((-F.col("chars")).alias("order"), "doc_id"))["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
        )
        apart = mixed.select("doc_id", "digest", "body").join(by_text, ["digest", "body"]).select("doc_id", "digest", "keep_id", "group_size")
        result = result.join(clashing, "digest", "left_anti").unionByName(apart)
    return result.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each, over all documents."""
    return exact_duplicates(read_table(spark, folder, "documents"))

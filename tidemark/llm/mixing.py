"""Mixing sources to target weights: a budget of words per source, filled in random order, over several epochs if needed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.session import checkpointed
from tidemark.sources.tables import read_table

SENT_SOURCES = 50_000  # up to so many sources, their places are sent to every task; beyond, they are joined by a shuffle


@dataclass(frozen=True)
class Mix:
    """How to mix.

    ``weights`` repeat over the sources in order of name, null last. Together the
    sources share ``total`` times all words. No source gets more than
    ``max_epochs`` times its own words. ``seed`` picks the random order.
    """

    weights: tuple[float, ...] = (3, 1, 2)
    total: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _name(source: Column) -> Column:
    """A source's name as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _order(mix: Mix) -> Column:
    """The document's place in its source's random order."""
    return F.xxhash64(F.col("doc_id"), F.lit(mix.seed)).bitwiseAND((1 << 62) - 1)


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Adds each source's ``target`` to ``sizes`` (source, name, source_size; one row per source).

    A level L gives each source the smaller of its limit and L times its weight.
    Going through the sources in order of limit / weight, the level is what is
    left of the budget per weight left, at the first source whose limit it does
    not pass. The two windows hold one short row per source.
    """
    by_name, by_limit = W.orderBy(F.asc_nulls_last("source")), W.orderBy("full_at", "name")
    weights = F.array(*[F.lit(float(w)) for w in mix.weights])
    rows = (
        sizes.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(mix.weights)))
        .withColumn("limit", F.col("source_size") * mix.max_epochs)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    budget = F.sum("source_size").over(W.partitionBy()) * mix.total
    level = (budget - F.sum("limit").over(by_limit.rowsBetween(W.unboundedPreceding, 0)) + F.col("limit")) / F.sum(
        "weight"
    ).over(by_limit.rowsBetween(0, W.unboundedFollowing))
    rows = rows.withColumn("level", level)
    chosen = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "name", "level"))).over(W.partitionBy())["level"]
    target = F.least("limit", F.coalesce(chosen * F.col("weight"), F.col("limit")))
    return rows.select("source", "name", "source_size", target.alias("target"))


def mixture(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, and how the mix takes it.

    ``size`` counts the document's words; ``taken`` the words the mix takes of it,
    repeats counted: all of them once per full epoch, and in the last epoch up
    to where the source's budget ends. A source's taken words sum up to its
    target, rounded. ``copies`` is how often the document is written whole: in the
    last epoch, the document at the cut is written if at least half is taken.
    Only ``doc_id``, ``text`` and ``source`` are read. Null texts count no words; a
    null source is a source of its own; an empty table gives an empty result.

    The running word counts come from sums per slice of the random order, then a
    window within each slice, so a large source spreads over many tasks.
    """
    sized = checkpointed(
        docs.select("doc_id", "source", _name(F.col("source")).alias("name"), word_count(F.col("text")).alias("size"), _order(mix).alias("place"))
    )
    slices = max(1, round(sized.count() ** 0.5 / 2))
    rows = sized.withColumn("slice", F.floor(F.col("place") / F.lit(float(1 << 62)) * slices))
    sums = checkpointed(rows.groupBy("name", "slice").agg(F.first("source").alias("source"), F.sum("size").alias("words")))
    sizes = sums.groupBy("name").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    before = F.sum("words").over(W.partitionBy("name").orderBy("slice")) - F.col("words")
    starts = sums.select("name", "slice", before.alias("before")).join(source_targets(sizes, mix).drop("source"), "name")
    running = F.sum("size").over(W.partitionBy("name", "slice").orderBy("place", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0))
    full = F.floor(F.when(F.col("source_size") > 0, F.round("target") / F.col("source_size")).otherwise(0))
    placed = (
        rows.withColumn("within", running - F.col("size")).join(starts, ["name", "slice"])
        .withColumn("epochs", full)
        .withColumn("left", F.round("target").cast("long") - F.col("epochs") * F.col("source_size") - F.col("before") - F.col("within"))
        .withColumn("last", F.greatest(F.lit(0), F.least("left", "size")))
    )
    whole = (F.col("left") > 0) & (2 * F.col("last") >= F.col("size"))
    return placed.select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("last")).alias("taken"),
        (F.col("epochs") + whole.cast("long")).alias("copies"), "name", "place", "epochs",
    )


def mixed_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mix itself: the rows of ``docs``, each written as often as ``mixture`` says, in the same columns.

    A document is taken once more than the full epochs if it comes no later in
    the random order than the last one taken of its source. Only those places, one per source, are joined, so
    texts stay where they are unless there are very many sources.
    """
    last = F.max(F.when(F.col("copies") > F.col("epochs"), F.struct("place", "doc_id")))
    cuts = checkpointed(mixture(docs, mix).groupBy("name").agg(F.max("epochs").alias("_epochs"), last.alias("_last")))
    if cuts.count() <= SENT_SOURCES:
        cuts = F.broadcast(cuts)
    extra = F.coalesce(F.struct(_order(mix).alias("place"), "doc_id") <= F.col("_last"), F.lit(False)).cast("int")
    times = F.array_repeat(F.lit(0), F.col("_epochs").cast("int") + extra)
    return (
        docs.withColumn("_name", _name(F.col("source"))).join(cuts.withColumnRenamed("name", "_name"), "_name")
        .withColumn("_copy", F.explode(times)).select(*docs.columns)
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How all documents are mixed with weights 3, 1, 2 over the sources, for 1.5 times all words."""
    return mixture(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")

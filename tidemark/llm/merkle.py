"""A Merkle manifest of a dataset: digests that prove of each row that it belongs to the dataset unchanged.

Rows are leaves. Within each group they are ordered by key, and every FAN
consecutive nodes (the last ones may be fewer) are hashed together, level by
level, until one is left. The groups' last nodes, ordered by group, are hashed
in the same way to the root. A row's proof holds, for each level, the digests to
the left and right of its own node: with it and the root, anybody can verify the
row without the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.session import work_area

FAN = 3
LEVELS = 7  # levels that are nested in one row
BLOCK = FAN**LEVELS

NO_PROOF = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, as hexadecimal text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: for each field its length in bytes, a colon and its text, or ``-`` for null."""
    text = [f.cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text))


def ranked(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``rank``, their number within ``grp`` by key and leaf, from 0, and ``n``, the group's size.

    Rows are sorted across all tasks and written in that order; each part of the
    written table then only needs to know how many rows of a group came before it.
    """
    area = work_area(rows.sparkSession, "ranked")
    laid = rows.repartitionByRange(F.col("grp"), F.col(key), F.col("leaf")).sortWithinPartitions("grp", key, "leaf")
    laid.withColumn("at", F.monotonically_increasing_id()).write.parquet(area)
    rows = rows.sparkSession.read.parquet(area).withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("grp", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    group = W.partitionBy("grp")
    earlier = F.coalesce(F.sum("size").over(group.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("grp", "part", (earlier - F.col("first")).alias("shift"), F.sum("size").over(group).alias("n"))
    return rows.join(starts, ["grp", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def nested_blocks(nodes: DataFrame) -> DataFrame:
    """Each BLOCK consecutive nodes as one row: grp, block, n, hash (the node above them all) and tree.

    The digits of a node's rank in base FAN say where it stands. One digit after
    another is grouped away, and the nodes below become an array within the new
    node. All rows of a block are in one task from the start, so the data moves
    once. Where a level has one node in all, the node is passed on as it is.
    """
    digits = [F.expr(f"cast(rank div {FAN**level} % {FAN} as int)").alias(f"d{level}") for level in range(LEVELS)]
    rows = nodes.select("grp", "n", F.expr(f"rank div {BLOCK}").alias("block"), *digits, "hash", F.struct("kept").alias("below"))
    rows = rows.repartition("grp", "block")
    for level in range(LEVELS):
        left = [f"d{i}" for i in range(level + 1, LEVELS)]
        node = F.struct(F.col(f"d{level}").alias("digit"), "hash", "below")
        rows = rows.groupBy("grp", "n", "block", *left).agg(F.array_sort(F.collect_list(node), lambda a, b: a["digit"] - b["digit"]).alias("below"))
        together = digest(F.array_join(F.transform("below", lambda x: x["hash"]), ""))
        rows = rows.withColumn("hash", F.when(F.col("n") > FAN**level, together).otherwise(F.col("below")[0]["hash"]))
    return rows.withColumnRenamed("below", "tree")


def _unfolded(tree: Column, proof: Column, level: int = LEVELS - 1) -> Column:
    """All nodes at the bottom of ``tree`` with their proofs; ``proof`` is what lies above the tree."""
    joined = lambda nodes: F.array_join(F.transform(nodes, lambda x: x["hash"]), "")

    def each(node: Column, i: Column) -> Column:
        beside = F.struct(joined(F.slice(tree, F.lit(1), i)).alias("left"), joined(F.slice(tree, i + 2, F.lit(FAN))).alias("right"))
        longer = F.when(F.col("n") > FAN**level, F.concat(F.array(beside), proof)).otherwise(proof)
        return _unfolded(node["below"], longer, level - 1) if level else F.array(F.struct(node["below"]["kept"].alias("kept"), longer.alias("proof")))

    return F.flatten(F.transform(tree, each))


def _proofs(nodes: DataFrame, most: int, grouped: bool) -> DataFrame:
    """Columns kept, proof, subroot and root for nodes (grp, rank, n, hash, kept) of groups of up to ``most``.

    The nodes above the blocks are proved first, by the same steps. Their proofs
    and the blocks then meet in one aggregation by block, and each block's tree
    is unfolded into its nodes.
    """
    spark, area = nodes.sparkSession, work_area(nodes.sparkSession, "blocks")
    nested_blocks(nodes).write.parquet(area)
    blocks = spark.read.parquet(area)
    tops = blocks.select("grp", F.col("block").alias("rank"), F.expr(f"ceil(n / {BLOCK})").alias("n"), "hash", F.struct("grp", "block").alias("kept"))
    if most > BLOCK:
        above = _proofs(tops, -(-most // BLOCK), grouped)
    elif grouped:
        groups = ranked(tops.select(F.lit("").alias("grp"), F.col("grp").alias("name"), F.col("hash").alias("leaf"), "kept"), "name")
        above = _proofs(groups.withColumnRenamed("leaf", "hash"), groups.count(), False)
        above = above.withColumn("subroot", F.lit(None).cast("string"))
    else:
        whole = blocks.withColumn("proof", F.expr(f"cast(array() as {NO_PROOF})")).withColumn("subroot", F.col("hash")).withColumn("root", F.col("hash"))
        return _emitted(whole)
    known = above.select("kept.grp", "kept.block", "proof", "subroot", "root")
    both = blocks.select("grp", "block", "n", "hash", "tree").unionByName(known, allowMissingColumns=True)
    whole = both.groupBy("grp", "block").agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("n", "hash", "tree", "proof", "subroot", "root")))
    return _emitted(whole.withColumn("subroot", F.coalesce("subroot", "hash")))


def _emitted(blocks: DataFrame) -> DataFrame:
    nodes = blocks.select("subroot", "root", F.explode(_unfolded(F.col("tree"), F.col("proof"))).alias("node"))
    return nodes.select("node.kept", "node.proof", "subroot", "root")


def manifest(rows: DataFrame, group: str, key: str, fields: list[str], *keep: Column) -> DataFrame:
    """One row per row of the dataset: its key, leaf, subroot (its group's last node), root, proof and the columns ``keep``.

    ``leaf`` is the digest of ``fields``. Groups are ordered by the bytes of their
    names, null first and as a group of its own. Rows with the same key are
    ordered by their leaves; equal rows have a leaf each. An empty table has an
    empty manifest. Rows are hashed first; after that, only digests move.
    """
    area = work_area(rows.sparkSession, "leaves")
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows.select(name.alias("grp"), F.col(key).alias("key"), leaf_digest(*map(F.col, fields)).alias("leaf"), F.struct(F.lit(0), *keep).alias("more")).write.parquet(area)
    leaves = ranked(rows.sparkSession.read.parquet(area), "key")
    most = leaves.agg(F.max("n")).first()[0] or 0
    nodes = leaves.select("grp", "rank", "n", F.col("leaf").alias("hash"), F.struct("key", "leaf", "more").alias("kept"))
    kept = [F.col("kept.more")[c].alias(c) for c in leaves.schema["more"].dataType.names[1:]]
    return _proofs(nodes, most, True).select(F.col("kept.key").alias(key), "kept.leaf", "subroot", "root", "proof", *kept)


def proof_digest(proof: Column) -> Column:
    """The digest of all digests in a proof, from the leaf's level up and from left to right."""
    return digest(F.array_join(F.transform(proof, lambda p: F.concat(p["left"], p["right"])), ""))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it is the dataset's if the row belongs to it unchanged."""
    return F.aggregate(proof, leaf, lambda node, p: digest(p["left"], node, p["right"]))

"""Connected components of a graph held in a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node, component: for each node of ``links`` (long columns a, b) a node that names its component.

    Each round merges every node into the one of its neighbours (or itself)
    that comes first in a random order, and carries the links over. The number
    of nodes shrinks by a constant factor a round whatever the graph's shape,
    long chains and large stars included. Each round's links and merges are
    checkpointed, so a lost executor repeats one round at most.
    """
    links = checkpointed(links.select("a", "b").where("a != b"))
    merged = links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    rounds = 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(rounds)), F.col(c).alias("id"))
        step = checkpointed(
            both.groupBy("a").agg(F.min(order("b")).alias("other"))
            .select(F.col("a").alias("at"), F.least(order("a"), F.col("other"))["id"].alias("to"))
        )
        links = checkpointed(
            links.join(step, links.a == step["at"]).select(F.col("to").alias("a"), "b")
            .join(step.select(F.col("at").alias("at_b"), F.col("to").alias("to_b")), F.col("b") == F.col("at_b"))
            .select("a", F.col("to_b").alias("b")).where("a != b").distinct()
        )
        if rounds:
            merged = checkpointed(
                merged.join(step, merged.component == step["at"], "left").select("node", F.coalesce("to", "component").alias("component"))
            )
        else:
            merged = step.select(F.col("at").alias("node"), F.col("to").alias("component"))
        rounds += 1
    return merged

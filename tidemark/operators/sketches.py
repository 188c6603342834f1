"""Bounded-memory frequency sketches.

``heavy_hitters`` finds the values of a column that carry at least a given
share of all rows in one pass over the data, with a Misra-Gries summary per
input partition (Misra and Gries, "Finding repeated elements", 1982).

Each task keeps at most ``k`` counters, where ``k + 1 >= 1 / error``; a batch is
folded in by adding its exact value counts and, when more than ``k`` values
are held, subtracting the (k+1)-th largest count from all and dropping the
ones that reach zero. Every count then under-estimates its value's true count
in that partition by at most ``n_p / (k + 1)``, and a value absent from the
summary has at most that many rows. Summing the per-partition summaries keeps
the bound: the total under-estimate is at most ``N / (k + 1) <= error * N``.
So reporting values whose summed estimate reaches ``(share - error) * N`` lists
every value with at least ``share * N`` rows and none with less than
``(share - 2 * error) * N`` rows.

Only ``k`` rows per task are shuffled, whatever the data size or skew.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import checkpointed


def _fold(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _summaries(k: int, value_type: T.DataType):
    def run(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            col = pdf["v"]
            total += len(col)
            present = col[col.notna()]
            if len(present) == 0:
                continue
            batch = present.value_counts()
            summary = _fold(summary.add(batch, fill_value=0).astype("int64"), k)
        rows = [(v, int(n), False) for v, n in summary.items()]
        rows.append((None, int(total), True))
        yield pd.DataFrame(rows, columns=["v", "n", "is_total"])

    return run


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01, error: float = 0.005) -> DataFrame:
    """Values of ``col`` with at least ``share`` of all rows (nulls excluded but counted in the total).

    Returns ``col, approx_n`` where ``approx_n`` is at most ``error * N`` below
    the true count and never above it.
    """
    if not 0 < error < share <= 1:
        raise ValueError("need 0 < error < share <= 1")
    k = max(1, math.ceil(1.0 / error) - 1)
    value_type = df.schema[col].dataType
    schema = T.StructType(
        [T.StructField("v", value_type), T.StructField("n", T.LongType()), T.StructField("is_total", T.BooleanType())]
    )
    parts = df.select(F.col(col).alias("v")).mapInPandas(_summaries(k, value_type), schema)
    # at most (tasks x k) rows; checkpointed so the summaries run over the input once for both uses below
    merged = checkpointed(parts.groupBy("is_total", "v").agg(F.sum("n").alias("n")))
    # The total is exactly one row, so broadcasting it is safe at any scale.
    total = merged.where("is_total").groupBy("is_total").agg(F.sum("n").alias("_total")).withColumn("_one", F.lit(1))
    counts = merged.where(~F.col("is_total")).select("v", "n", F.lit(1).alias("_one"))
    out = counts.join(F.broadcast(total.select("_one", "_total")), "_one").where(
        F.col("n") >= F.lit(share - error) * F.col("_total")
    )
    return out.select(F.col("v").alias(col), F.col("n").cast("bigint").alias("approx_n"))

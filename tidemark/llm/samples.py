"""Bounded, repeatable samples of labelled rows for fitting small models on the Spark driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crc_fold(key: Column, folds: int) -> Column:
    """The fold 0 .. folds - 1 of a row: CRC-32 of its key written as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % F.lit(folds)


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int, max_labels: int = 200) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    Rows are chosen by a hash of ``key``, so reruns agree whatever the partitioning.
    Rows without a label are left out. At most ``max_labels`` labels, the most
    frequent ones, are sampled: the result never exceeds about
    ``1.1 * per_label * max_labels`` rows.
    """
    counts = (
        rows.where(F.col(label).isNotNull()).groupBy(label).count()
        .orderBy(F.desc("count"), label).limit(max_labels)
        .select(F.col(label).alias("_label"), (F.lit(1.1 * per_label) / F.col("count")).alias("_share"))
    )
    uniform = (F.xxhash64(F.col(key), F.lit("sample")).bitwiseAND(0xFFFFFFFF)) / F.lit(float(1 << 32))
    return rows.join(F.broadcast(counts), F.col(label) == F.col("_label")).where(uniform < F.col("_share")).select(*rows.columns)

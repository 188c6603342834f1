"""Order-dependent operators within a key: neighbours, running maxima, running sums and numbering.

These are the building blocks for gap, restart, session, lateness and sequence
jobs. Each works on any DataFrame and keeps the input columns.

A key's rows must be seen in order, so the plain plan is a window partitioned
by the key: one shuffle, one task per key. A key holding a large share of all
rows would make that one long task, so keys with more than ``slice_rows``
rows are first cut into *slices* by the first order column:

1. one cheap aggregate counts rows per key;
2. for the large keys only, one more aggregate takes the range and
   approximate quantiles of the first order column (one row per large key);
   the table is checkpointed, so every later use sees the same parameters,
   and broadcast when it has few keys;
3. a row's slice follows from its first order value: the quantiles cut the
   key into ranges of about equal row counts and each range is split into
   equal-width steps of about ``slice_rows`` rows, so a key gets about
   count / slice_rows slices and equal values share a slice;
4. the window runs per (key, slice), and the first row of each slice is
   repaired from a small summary with one row per (key, slice): its last
   row, row count, maximum and sum.

The slice of a row is a pure function of the row and the checkpointed
parameters, so the result does not depend on partitioning, task retries or
how often Spark evaluates a branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys with more rows than this are cut into slices.
SLICE_ROWS = 1_000_000
# Quantile cut points per large key; each of the ranges between them is split
# further into steps of about SLICE_ROWS rows.
CUTS = 63


def _cols(xs):
    return [F.col(x) if isinstance(x, str) else x for x in xs]


# Inputs the optimizer estimates below this size fit one task whole, so no key
# can need slicing and the per-key count is skipped.
SMALL_INPUT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate for ``df`` in bytes, or None when it gives none."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def _order_column(order: list[Column | str]) -> Column | None:
    first = order[0]
    return F.col(first) if isinstance(first, str) else None


def _as_number(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("double")
    return col.cast("double")


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys``, where a null key equals a null key as it does in a window's partitions."""
    named = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(named, same, how).drop(*[f"_right_{k}" for k in keys])


def _slices(df: DataFrame, keys: list[str], order: list[Column | str], slice_rows: int) -> DataFrame | None:
    """Slicing parameters for keys larger than ``slice_rows`` (None when no key is that large).

    Per large key: its row count, the smallest and greatest first order value,
    and ``CUTS`` approximate quantiles of it. The table has one row per large
    key and is checkpointed, so it is computed once and every use of it sees
    the same parameters.
    """
    first = _order_column(order)
    if first is None or not slice_rows:
        return None
    name = order[0]
    dtype = df.schema[name].dataType
    if not isinstance(dtype, (T.NumericType, T.TimestampType, T.TimestampNTZType, T.DateType)):
        return None
    size = estimated_bytes(df)
    if size is not None and size < SMALL_INPUT_BYTES:
        return None
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    large = counts.where(F.col("_n") > slice_rows).select(*keys)
    if large.limit(1).count() == 0:
        return None
    from tidemark.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    fractions = [(i + 1) / (CUTS + 1) for i in range(CUTS)]
    v = _as_number(F.col(name), dtype)
    cuts = (
        _join_keys(df, large, keys, "left_semi")
        .withColumn("_v", v)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("_v").alias("_lo"),
            F.max("_v").alias("_hi"),
            F.percentile_approx("_v", fractions, 10_000).alias("_cuts"),
        )
    )
    return cuts.checkpoint(eager=True)


def _slice_of(first: str, dtype: T.DataType, slice_rows: int) -> Column:
    """Slice number of a row from its first order value and its key's slicing parameters.

    The quantile cuts give ``CUTS + 1`` ranges of about equal row counts; each
    range is split further into equal-width steps sized for about
    ``slice_rows`` rows, so a key gets about count / slice_rows slices. The
    number only grows with the value, and equal values share it.
    """
    v = _as_number(F.col(first), dtype)
    j = F.size(F.filter("_cuts", lambda c: c < v))
    lo = F.when(j == 0, F.col("_lo")).otherwise(F.element_at("_cuts", j))
    hi = F.when(j == CUTS, F.col("_hi")).otherwise(F.element_at("_cuts", j + 1))
    per_range = F.col("_n") / F.lit(CUTS + 1)
    steps = F.greatest(F.lit(1.0), F.ceil(per_range / F.lit(slice_rows)))
    width = (hi - lo) / steps
    sub = F.when(width > 0, F.least(F.floor((v - lo) / width), steps - 1)).otherwise(F.lit(0))
    inside = F.coalesce(sub.cast("long"), F.lit(0))
    return F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(j.cast("long") * F.lit(1 << 32) + inside)


# Cut-point tables up to this many keys are broadcast; larger ones are joined
# with a shuffle, where adaptive execution splits the large keys' partitions.
BROADCAST_CUT_KEYS = 20_000


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    carry: list[str] = (),
    seq: str | None = None,
    max_before: tuple[str, str] | None = None,
    running_sum: tuple[str, str] | list[tuple[str, str]] | None = None,
    prefix: str = "prev_",
    slice_rows: int | None = None,
) -> DataFrame:
    """One pass over each key's rows in ``order``.

    Adds ``prev_<c>`` for each ``carry`` column (its value on the previous row of
    the key, null on the first), ``seq`` (0, 1, 2, ... per key) when named, for
    ``max_before = (col, out)`` the greatest ``col`` over earlier rows, and for
    ``running_sum = (col, out)`` (or a list of such pairs) the sum of ``col``
    over this and earlier rows.
    Rows whose whole sort key ties are ordered arbitrarily among themselves.
    ``slice_rows`` defaults to ``SLICE_ROWS``; 0 turns slicing off.
    """
    if running_sum and isinstance(running_sum[0], str):
        running_sum = [running_sum]
    limit = SLICE_ROWS if slice_rows is None else slice_rows
    cuts = _slices(df, keys, order, limit) if limit else None
    if cuts is None:
        return _scan(df, keys, order, carry, seq, max_before, running_sum, prefix, sliced=False)
    first = order[0]
    side = F.broadcast(cuts) if cuts.count() <= BROADCAST_CUT_KEYS else cuts
    staged = _join_keys(df, side, keys, "left").withColumn("_slice", _slice_of(first, df.schema[first].dataType, limit))
    staged = staged.drop("_cuts", "_n", "_lo", "_hi")
    return _scan(staged, keys, order, carry, seq, max_before, running_sum, prefix, sliced=True)


def _scan(df, keys, order, carry, seq, max_before, running_sum, prefix, sliced: bool) -> DataFrame:
    part = ["_slice", *keys] if sliced else list(keys)
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    local = df
    for c in carry:
        local = local.withColumn(prefix + c, F.lag(c).over(w))
    if seq or sliced:
        local = local.withColumn("_rn", F.row_number().over(w) - 1)
    if max_before:
        col, out = max_before
        local = local.withColumn(out, F.max(col).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    for col, out in running_sum or []:
        local = local.withColumn(out, F.sum(col).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if not sliced:
        if seq:
            local = local.withColumn(seq, F.col("_rn").cast("bigint")).drop("_rn")
        return local

    aggs = [F.count(F.lit(1)).alias("_n")]
    if carry:
        # the slice's last row: the greatest (order, carry) struct
        tail = F.max(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_cols(order))], *[F.col(c).alias("_v_" + c) for c in carry]))
        aggs.append(tail.alias("_tail"))
    if max_before:
        aggs.append(F.max(max_before[0]).alias("_mx"))
    for i, (col, _) in enumerate(running_sum or []):
        aggs.append(F.sum(col).alias(f"_sm{i}"))
    summary = df.groupBy("_slice", *keys).agg(*aggs)
    ws = Window.partitionBy(*keys).orderBy("_slice")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if carry:
        summary = summary.withColumn("_before", F.lag("_tail").over(ws)).drop("_tail")
    if max_before:
        summary = summary.withColumn("_mx_before", F.max("_mx").over(before)).drop("_mx")
    for i, _ in enumerate(running_sum or []):
        summary = summary.withColumn(f"_sm_before{i}", F.coalesce(F.sum(f"_sm{i}").over(before), F.lit(0))).drop(f"_sm{i}")
    summary = summary.drop("_n")

    out_df = _join_keys(local, summary, ["_slice", *keys], "left")
    first = F.col("_rn") == 0
    for c in carry:
        out_df = out_df.withColumn(prefix + c, F.when(first, F.col("_before")["_v_" + c]).otherwise(F.col(prefix + c)))
    if max_before:
        col, out = max_before
        out_df = out_df.withColumn(out, F.greatest(F.col(out), F.col("_mx_before")))
    for i, (_, out) in enumerate(running_sum or []):
        out_df = out_df.withColumn(out, F.col(out) + F.col(f"_sm_before{i}"))
    if seq:
        out_df = out_df.withColumn(seq, (F.col("_base") + F.col("_rn")).cast("bigint"))
    drop = ["_slice", "_rn", "_base"] + (["_before"] if carry else []) + (["_mx_before"] if max_before else [])
    drop += [f"_sm_before{i}" for i, _ in enumerate(running_sum or [])]
    return out_df.drop(*drop)


def previous_values(df: DataFrame, keys: list[str], order: list[Column | str], carry: list[str], prefix: str = "prev_",
                    slice_rows: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous row of the same key."""
    return ordered_scan(df, keys, order, carry=carry, prefix=prefix, slice_rows=slice_rows)


def running_max_before(df: DataFrame, keys: list[str], order: list[Column | str], col: str, out: str,
                       slice_rows: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``col`` over earlier rows of the same key (null on the first row)."""
    return ordered_scan(df, keys, order, max_before=(col, out), slice_rows=slice_rows)


def sequence_numbers(df: DataFrame, keys: list[str], order: list[Column | str], out: str = "seq",
                     slice_rows: int | None = None) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... per key in ``order``, with no gaps."""
    return ordered_scan(df, keys, order, seq=out, slice_rows=slice_rows)

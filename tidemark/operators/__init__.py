"""DataFrame operators: each takes and returns a DataFrame (batch or, where noted, streaming)."""

from tidemark.operators.codec import (
    decode_events,
    encode_events,
    format_pair,
    generate_events,
    label_every_nth,
    parse_lines,
    split_malformed,
    trace_lines,
)
from tidemark.operators.layout import consolidate, rebalance, shard_by_key
from tidemark.operators.ordered import ordered_scan, previous_values, running_max_before, sequence_numbers
from tidemark.operators.sketches import heavy_hitters


def sequence_per_source(df, key, order_by, out="seq"):
    """Number each source's rows 0, 1, 2, ... in ``order_by`` order (a hot source is split across tasks)."""
    keys = [key] if isinstance(key, str) else list(key)
    return sequence_numbers(df, keys, list(order_by), out)


__all__ = [
    "consolidate",
    "decode_events",
    "encode_events",
    "format_pair",
    "generate_events",
    "heavy_hitters",
    "label_every_nth",
    "ordered_scan",
    "parse_lines",
    "previous_values",
    "rebalance",
    "running_max_before",
    "sequence_numbers",
    "shard_by_key",
    "split_malformed",
    "trace_lines",
]

"""Column expressions for the event wire format.

The wire text of an event is ``label + TAB + id``. The standard producer writes
``"stream event illegitimate " + TAB + n`` when ``n`` is a multiple of the
labelling step (0 included) and ``"stream event legitimate " + TAB + " " + n``
otherwise. Nothing is ever trimmed: both labels keep their trailing space and
legitimate ids keep their leading one.

A line is *ok* (decodable into two fields) exactly when some tab is followed by
a non-tab character; the label is the text before the first tab and the id the
text after it up to the next tab or the end. All of this is built-in Spark SQL,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two standard labels and the producer's default labelling step.
LEGITIMATE = "stream event legitimate "
ILLEGITIMATE = "stream event illegitimate "
DEFAULT_EVERY = 100
TAB = "\t"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def label_for(n: Column | str, every: Column | int = DEFAULT_EVERY) -> Column:
    """``"illegitimate"`` when ``n`` is a multiple of ``every`` (0 and negatives included), else ``"legitimate"``."""
    step = F.lit(every) if isinstance(every, int) else every
    return F.when(F.pmod(_c(n), step) == 0, F.lit("illegitimate")).otherwise(F.lit("legitimate"))


def wire_text(n: Column | str, every: Column | int = DEFAULT_EVERY) -> Column:
    """The producer's wire text for number ``n`` (decimal, minus sign when negative)."""
    step = F.lit(every) if isinstance(every, int) else every
    num = _c(n).cast("string")
    return F.when(F.pmod(_c(n), step) == 0, F.concat(F.lit(ILLEGITIMATE + TAB), num)).otherwise(
        F.concat(F.lit(LEGITIMATE + TAB + " "), num)
    )


def join_wire(event: Column | str, event_id: Column | str) -> Column:
    """``event + TAB + id``; null when either part is null."""
    return F.concat(_c(event), F.lit(TAB), _c(event_id))


def utf8_text(value: Column | str) -> Column:
    """Bytes read as UTF-8, each maximal invalid sequence replaced by one U+FFFD."""
    return F.make_valid_utf8(_c(value).cast("string"))


def raw_text(value: Column | str) -> Column:
    """Bytes viewed as a string without checking them; only byte-level functions should touch it.

    A tab byte is never part of an invalid UTF-8 sequence, so splitting the raw
    bytes at tabs and repairing each part equals repairing first and splitting
    after, while only the short parts are ever repaired.
    """
    return _c(value).cast("string")


def is_valid_utf8(value: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (overlong forms and encoded surrogates are not)."""
    return F.is_valid_utf8(_c(value).cast("string"))


def line_ok(text: Column | str) -> Column:
    """True exactly when some tab is followed by a non-tab character; false for null.

    Byte-level and cheap in the usual case: a non-empty remainder after the
    last tab settles it. Only a line ending in a tab counts its tabs, which
    are then all trailing exactly when they fill everything after the first.
    """
    s = _c(text)
    after_last = F.substring_index(s, TAB, -1)
    before_first = F.substring_index(s, TAB, 1)
    tabs = F.octet_length(s) - F.octet_length(F.replace(s, F.lit(TAB), F.lit("")))
    trailing_only = tabs == F.octet_length(s) - F.octet_length(before_first)
    ok = F.when(~s.contains(TAB), F.lit(False)).when(after_last != "", F.lit(True)).otherwise(~trailing_only)
    return F.coalesce(ok, F.lit(False))


def event_label(text: Column | str, repair: bool = False) -> Column:
    """Text before the first tab (the whole text when it has none); ``repair`` fixes invalid UTF-8 in it."""
    part = F.substring_index(_c(text), TAB, 1)
    return F.make_valid_utf8(part) if repair else part


def event_id_text(text: Column | str, repair: bool = False) -> Column:
    """Text after the first tab up to the next tab or the end; ``repair`` fixes invalid UTF-8 in it."""
    part = F.substring_index(F.substring_index(_c(text), TAB, 2), TAB, -1)
    return F.make_valid_utf8(part) if repair else part


def parsed_fields(text: Column | str, repair: bool = False) -> tuple[Column, Column]:
    """(legitimate_event, legitimate_event_id) of an ok line, both null when the line is not ok."""
    ok = line_ok(text)
    return (
        F.when(ok, event_label(text, repair)),
        F.when(ok, event_id_text(text, repair)),
    )


def id_number(id_text: Column | str) -> Column:
    """The id as a number: ASCII whitespace (space, tab, CR, LF) trimmed, then a base-10 integer, else null."""
    trimmed = F.regexp_replace(_c(id_text), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def pair_text(event: Column | str, event_id: Column | str, sep: str = ",") -> Column:
    """``event + sep + id`` with no quoting or trimming; null when either field is null."""
    return F.concat(_c(event), F.lit(sep), _c(event_id))


def trace_text(event: Column | str, event_id: Column | str, prefix: str = "trace: ") -> Column:
    """``prefix + "[" + event + ", " + id + "]"``, a null field rendered as ``null``."""
    return F.concat(
        F.lit(prefix + "["),
        F.coalesce(_c(event), F.lit("null")),
        F.lit(", "),
        F.coalesce(_c(event_id), F.lit("null")),
        F.lit("]"),
    )


def byte_length(value: Column | str) -> Column:
    """Length of a binary value in bytes (null stays null)."""
    return F.octet_length(_c(value))

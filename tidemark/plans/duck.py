"""Building blocks for the DuckDB reference SQL that tests compare each job with.

DuckDB's ``decode`` rejects invalid UTF-8, while the jobs replace each maximal
invalid sequence with one U+FFFD. ``utf8_text_sql`` spells that replacement out
on the hex form of the bytes: well-formed sequences are kept, truncated
sequences and stray bytes become EF BF BD.
"""

from __future__ import annotations

_CONT = "[89AB][0-9A-F]"

# Well-formed UTF-8 sequences, as hex pairs (Unicode Table 3-7).
_VALID = "|".join(
    [
        "[0-7][0-9A-F]",
        f"(?:C[2-9A-F]|D[0-9A-F]){_CONT}",
        f"E0[AB][0-9A-F]{_CONT}",
        f"E[1-9A-CEF]{_CONT}{_CONT}",
        f"ED[89][0-9A-F]{_CONT}",
        f"F0(?:9[0-9A-F]|[AB][0-9A-F]){_CONT}{_CONT}",
        f"F[1-3]{_CONT}{_CONT}{_CONT}",
        f"F48[0-9A-F]{_CONT}{_CONT}",
    ]
)

# Maximal invalid subparts: a truncated well-formed prefix, else one byte.
_INVALID = "|".join(
    [
        "E0[AB][0-9A-F]",
        f"E[1-9A-CEF]{_CONT}",
        "ED[89][0-9A-F]",
        f"F0(?:9[0-9A-F]|[AB][0-9A-F])(?:{_CONT})?",
        f"F[1-3]{_CONT}(?:{_CONT})?",
        f"F48[0-9A-F](?:{_CONT})?",
        "[0-9A-F]{2}",
    ]
)


def utf8_text_sql(col: str) -> str:
    """DuckDB expression: the bytes of ``col`` as text, invalid sequences replaced by U+FFFD."""
    marked = f"regexp_replace(hex({col}), '({_VALID})|({_INVALID})', '\\1<\\2>', 'g')"
    fixed = f"replace(regexp_replace({marked}, '<[0-9A-F]+>', 'EFBFBD', 'g'), '<>', '')"
    return f"(CASE WHEN {col} IS NULL THEN NULL ELSE coalesce(try(decode({col})), decode(unhex({fixed}))) END)"


def ok_sql(text: str) -> str:
    """DuckDB expression: some tab is followed by a non-tab character (false for null)."""
    return f"coalesce(regexp_matches({text}, '\\t[^\\t]'), false)"


def label_sql(text: str) -> str:
    return f"split_part({text}, chr(9), 1)"


def id_text_sql(text: str) -> str:
    return f"split_part({text}, chr(9), 2)"


def id_number_sql(id_text: str) -> str:
    """DuckDB expression: ASCII whitespace trimmed, then a base-10 integer, else null."""
    t = f"regexp_replace({id_text}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS BIGINT) END)"


def distinct_records_sql(columns: str = "*") -> str:
    """The log with copies removed (copies share topic, partition and offset and are identical)."""
    return f"(SELECT DISTINCT {columns} FROM topic_records)"


def decoded_records_sql(columns: str = 'topic, partition, "offset", timestamp, key, value', distinct: bool = True) -> str:
    """Records with ``text``, ``ok``, ``label`` and ``id_text`` added."""
    src = distinct_records_sql(columns) if distinct else f"(SELECT {columns} FROM topic_records)"
    return f"""(SELECT *, {ok_sql('text')} AS ok, {label_sql('text')} AS label, {id_text_sql('text')} AS id_text
    FROM (SELECT *, {utf8_text_sql('value')} AS text FROM {src}))"""

"""Text builders for the DuckDB reference SQL kept beside each job.

The reference SQL states, in a second engine, what a job returns; the tests run
it over the same tables and compare. These helpers only assemble SQL text.
"""

from __future__ import annotations

DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?"
ALNUM = r"\p{L}\p{Nd}"


def trim_ws(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def converts(c: str) -> str:
    return f"(regexp_full_match({trim_ws(c)}, '{DECIMAL}') AND {to_int(c)} IS NOT NULL)"


def to_int(c: str) -> str:
    t = trim_ws(c)
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL}') THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END)"


def nan_null(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def recoded_col_lr(c: str = "col_lr") -> str:
    return f"(CASE WHEN {c} = 'l' THEN '1' WHEN {c} = 'r' THEN '2' ELSE {c} END)"


def verdict(c: str) -> str:
    v = f"lower({trim_ws(c)})"
    return f"(CASE WHEN {v} IN ('yes', 'y', 'interesting') THEN TRUE WHEN {v} IN ('no', 'n', 'not interesting') THEN FALSE END)"


def ascii_lower(c: str) -> str:
    return f"translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def phrase_match(text: str, phrase: str) -> str:
    """Whole-word phrase match on lower-cased text, words separated by white space."""
    words = [_quote(w) for w in phrase.lower().split()]
    body = r"\s+".join(words)
    return f"coalesce(regexp_matches(lower({text}), '(^|[^{ALNUM}]){body}([^{ALNUM}]|$)'), FALSE)"


def _quote(word: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in word)


POS = ["part", "page", "col_lr", "table_from_top", "entry_nr"]
KEY = POS[:4]

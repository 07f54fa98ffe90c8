"""Column expressions for cleaning text cells, parsing numbers and matching words.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A letter or a decimal digit, in any script.
ALNUM = r"\p{L}\p{Nd}"
# A cell converts to an integer when, trimmed, it is a decimal number: sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_present(columns) -> Column:
    """True when none of ``columns`` is null."""
    out = F.lit(True)
    for c in columns:
        out = out & col(c).isNotNull()
    return out


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """True when the cell is null, empty or only white space."""
    return col(c).isNull() | (strip_ws(c) == "")


def blank_to_null(c: str | Column) -> Column:
    """Null for a null, empty or white-space-only cell; the cell unchanged otherwise."""
    return F.when(~is_blank(c), col(c))


def ascii_lower(c: str | Column) -> Column:
    """Lower-case the ASCII letters only, leaving other characters as they are."""
    return F.translate(col(c), _UPPER, _LOWER)


def nan_to_null(c: str | Column) -> Column:
    """Missing doubles are NaN in some sources; treat them as SQL NULL."""
    return F.when(~F.isnan(col(c)), col(c))


def converts_to_int(c: str | Column) -> Column:
    """True when the text cell holds a decimal number whose integer part fits an INT."""
    return to_int(c).isNotNull()


def to_int(c: str | Column) -> Column:
    """The integer of a decimal text cell, truncated toward zero; null when it does not convert.

    One regular expression both validates the trimmed cell and captures its whole part.
    """
    whole = F.regexp_extract(col(c), r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$", 1)
    return whole.try_cast("int")


def last_token(c: str | Column, delimiter: str) -> Column:
    """Text after the last ``delimiter``; the whole text when it has none; null stays null."""
    return F.substring_index(col(c), delimiter, -1)


def word_tokens(c: str | Column) -> Column:
    """Maximal runs of letters or digits, lower-cased, in text order (repeats kept)."""
    return F.regexp_extract_all(F.lower(col(c)), F.lit(f"[{ALNUM}]+"), 0)


def phrase_regex(phrase: str) -> str:
    """A Java regex that finds ``phrase`` in lower-cased text as whole words.

    The phrase's words must appear consecutively, separated by white space, with
    no letter or digit directly before or after.
    """
    words = [_quote(w) for w in phrase.lower().split()]
    return rf"(?<![{ALNUM}])" + r"\s+".join(words) + rf"(?![{ALNUM}])"


def contains_phrase(c: str | Column, phrase: str) -> Column:
    """True when the text holds ``phrase`` as whole words, ignoring case; null text gives false."""
    return F.coalesce(F.lower(col(c)).rlike(phrase_regex(phrase)), F.lit(False))


def _quote(word: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in word)


# --- phrase keys -----------------------------------------------------------------
#
# A text is cut into pieces: each maximal run of letters or digits is one piece and
# every other visible character is a piece of its own. A phrase key is a run of
# consecutive pieces, joined with one space where white space separated them and with
# nothing otherwise. Two texts hold the same phrase, in the whole-word sense of
# ``phrase_regex``, exactly when they share its key at valid boundaries, so matching
# a list of phrases against many texts becomes an equi-join on the key.

_PIECE = rf"(\s*)([{ALNUM}]+|[^{ALNUM}\s])"


def pieces(c: str | Column) -> tuple[Column, Column]:
    """The pieces of lower-cased text and, aligned with them, the white space before each."""
    low = F.lower(col(c))
    return (
        F.regexp_extract_all(low, F.lit(_PIECE), 2),
        F.regexp_extract_all(low, F.lit(_PIECE), 1),
    )


def phrase_key(c: str | Column) -> Column:
    """The key of a whole phrase: its pieces joined as described above."""
    toks, gaps = pieces(c)
    joined = F.transform(
        toks,
        lambda t, i: F.when(i == 0, t).when(F.element_at(gaps, i + 1) != "", F.concat(F.lit(" "), t)).otherwise(t),
    )
    return F.array_join(joined, "")


def phrase_keys(df: DataFrame, text: str, max_pieces: int, keep: list[str]) -> DataFrame:
    """(keep..., key) for every phrase key of 1 to ``max_pieces`` pieces found in ``text``.

    A run may not start with a non-letter piece glued to a letter or digit before
    it, nor end with one glued to a letter or digit after it. The piece arrays are
    materialised in their own projection so every lookup into them is O(1).
    """
    toks, gaps = pieces(text)
    arrays = df.select(*keep, toks.alias("_t"), gaps.alias("_g")).select(
        *keep, "_t", "_g",
        F.transform("_t", lambda t, i: F.when(F.element_at("_g", i + 1) != "", F.concat(F.lit(" "), t)).otherwise(t)).alias("_j"),
        F.transform("_t", lambda t: t.rlike(f"^[{ALNUM}]")).alias("_a"),
    ).withColumn("_n", F.size("_t"))
    t, g, j, a, n = (F.col(c) for c in ("_t", "_g", "_j", "_a", "_n"))

    def glued_before(i: Column) -> Column:
        # Piece i (1-based) touches piece i-1, and both cannot be split there.
        return (i > 1) & (F.element_at(g, F.greatest(i, F.lit(1))) == "")

    def key_maker(k: int):
        def key_at(i: Column) -> Column:
            last = i + (k - 1)
            start_ok = F.element_at(a, i) | ~glued_before(i) | ~F.element_at(a, F.greatest(i - 1, F.lit(1)))
            nxt = F.least(last + 1, n)
            end_ok = F.element_at(a, last) | (last == n) | ~glued_before(last + 1) | ~F.element_at(a, nxt)
            body = F.concat(F.element_at(t, i), F.array_join(F.slice(j, i + 1, F.lit(k - 1)), "")) if k > 1 else F.element_at(t, i)
            return F.when(start_ok & end_ok, body)

        return key_at

    per_len = []
    for k in range(1, max_pieces + 1):
        starts = F.when(n >= k, F.sequence(F.lit(1), n - (k - 1))).otherwise(F.array().cast("array<int>"))
        per_len.append(F.transform(starts, key_maker(k)))
    keys = F.filter(F.flatten(F.array(*per_len)), lambda x: x.isNotNull())
    return arrays.select(*keep, F.explode(keys).alias("key"))


def verdict_value(c: str | Column) -> Column:
    """Read a raw screening verdict: true for yes, false for no, null for anything else."""
    v = F.lower(strip_ws(c))
    return F.when(v.isin("yes", "y", "interesting"), F.lit(True)).when(
        v.isin("no", "n", "not interesting"), F.lit(False)
    )

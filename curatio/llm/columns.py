"""Column helpers shared by the corpus operators.

Operators keep every column of their input. They pack the input row into one
struct column while they work, so a caller's column can have any name; a column
that an operator adds replaces an input column of the same name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of anything but blank and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(col: Column) -> Column:
    """Lower-case A to Z only; every other character stays."""
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def word_count(col: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(col, F.lit(WORD)), F.lit(0)).cast("long")


def text_key(id_col: str, text_col: str) -> Column:
    """Tells texts apart where ids are null or repeated. It sorts by id; rows with equal ids and equal texts share it."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct."""
    return F.struct(*[df[f"`{c}`"].alias(c) for c in df.columns])


def restored(df: DataFrame, row: str, columns: list[str], *added: Column | str) -> DataFrame:
    """The packed input ``columns`` followed by the ``added`` ones, which win where names clash."""
    extra = df.select(*added)
    taken = {c.lower() for c in extra.columns}
    kept = [F.col(row).getField(c).alias(c) for c in columns if c.lower() not in taken]
    return df.select(*kept, *added)

"""Joins and set operations for reconciling a table with a frozen copy of it.

Joins are plain equi-joins; Spark's adaptive execution turns a side into a
broadcast only after measuring it at runtime, and splits skewed partitions of
a sort-merge join. Rows whose join key is null can never match, so they skip the
shuffle instead of all hashing into one partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.functions.text import all_present
from curatio.operators.groups import dealt_by_key, unique_key


def left_join_present_keys(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING ``on``, where null keys never match.

    Left rows with a null key bypass the join and get null right-hand columns.
    """
    on = list(on)
    present = all_present(on)
    extra = [c for c in right.columns if c not in on]
    matched = left.where(present).join(right.where(present), on, "left")
    unmatched = left.where(~present).select(
        *left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in extra]
    )
    return matched.select(*left.columns, *extra).unionByName(unmatched)


def enrich(df: DataFrame, lookup: DataFrame, on: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``columns`` of ``lookup`` to ``df`` by ``on``; unmatched and null-key rows get nulls."""
    return left_join_present_keys(df, lookup.select(*on, *columns), on)


def not_covered(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` key has no row in ``other``; a null key cell never matches."""
    keys = other.where(all_present(on)).select(*on).distinct()
    return df.join(keys, list(on), "left_anti")


def deleted_keys(old: DataFrame, new: DataFrame, on: str) -> DataFrame:
    """Distinct ``on`` values of ``old`` that no row of ``new`` holds. New values are allowed."""
    old_keys, new_keys = dealt_by_key(on, old, new)
    return old_keys.distinct().join(new_keys, on, "left_anti")


def cardinality_violations(left: DataFrame, right: DataFrame, on: str, names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """(side, key, n) for keys repeated on either side of a join meant to be one-to-one."""
    out = []
    for side, keys in zip(names, dealt_by_key(on, left, right)):
        rep = unique_key(keys, [on])
        out.append(rep.select(F.lit(side).alias("side"), F.col(on), F.col("n")))
    return out[0].unionByName(out[1])


def changed_values(
    old: DataFrame,
    new: DataFrame,
    on: str,
    text_columns: Sequence[str],
    value_columns: Sequence[str],
    new_row_key: str,
) -> DataFrame:
    """Every cell of ``old`` that a ``new`` row with the same key no longer matches.

    Each old row is paired with every new row holding its key, or once with
    nulls when none does. A cell changed when exactly one side is null, or both
    are present and differ; doubles compare exactly. Returns (key, new_row_key,
    column_name, old_text, new_text, old_value, new_value).
    """
    cols = [*text_columns, *value_columns]
    o = old.select(on, *[F.col(c).alias(f"_o_{c}") for c in cols])
    n = new.where(F.col(on).isNotNull()).select(on, new_row_key, *[F.col(c).alias(f"_n_{c}") for c in cols])
    pairs = o.join(n, on, "left")

    def cell(c: str, is_text: bool) -> Column:
        a, b = F.col(f"_o_{c}"), F.col(f"_n_{c}")
        return F.struct(
            F.lit(c).alias("column_name"),
            (~a.eqNullSafe(b)).alias("changed"),
            (a if is_text else F.lit(None).cast("string")).alias("old_text"),
            (b if is_text else F.lit(None).cast("string")).alias("new_text"),
            (F.lit(None).cast("double") if is_text else a).alias("old_value"),
            (F.lit(None).cast("double") if is_text else b).alias("new_value"),
        )

    cells = F.array(*[cell(c, True) for c in text_columns], *[cell(c, False) for c in value_columns])
    return (
        pairs.select(on, new_row_key, F.explode(F.filter(cells, lambda x: x["changed"])).alias("c"))
        .select(on, new_row_key, "c.column_name", "c.old_text", "c.new_text", "c.old_value", "c.new_value")
    )


def suspected_reentries(
    new: DataFrame,
    old: DataFrame,
    match_on: Sequence[str],
    new_id: str,
    old_id: str,
    new_keep: Sequence[str] = (),
    exceptions: DataFrame | None = None,
) -> DataFrame:
    """Pairs of new and old rows equal on ``match_on`` (null equals null) where either id is null.

    Instead of joining everything and filtering on an OR that spans both sides,
    null-id new rows are joined to all old rows and id-bearing new rows only to
    null-id old rows; the two parts are disjoint. Old ids listed in
    ``exceptions`` (one column, ``old_id``) are dropped. Returns ``new_keep``
    columns of the new row, then ``new_id`` and the old row's id as ``old_<old_id>``.
    """
    keep = [c for c in dict.fromkeys([*new_keep, new_id])]
    n = new.select(*keep, *[F.col(c).alias(f"_m_{c}") for c in match_on if c not in keep], *[c for c in match_on if c in keep])
    o = old.select(F.col(old_id).alias(f"old_{old_id}"), *[F.col(c).alias(f"_p_{c}") for c in match_on])

    def pairs(a: DataFrame, b: DataFrame) -> DataFrame:
        cond = None
        for c in match_on:
            left = a[c] if c in keep else a[f"_m_{c}"]
            term = left.eqNullSafe(b[f"_p_{c}"])
            cond = term if cond is None else cond & term
        return a.join(b, cond, "inner").select(*keep, f"old_{old_id}")

    out = pairs(n.where(F.col(new_id).isNull()), o).unionByName(
        pairs(n.where(F.col(new_id).isNotNull()), o.where(F.col(f"old_{old_id}").isNull()))
    )
    if exceptions is not None:
        ex = exceptions.select(F.col(old_id).alias(f"old_{old_id}")).distinct()
        out = out.join(ex, f"old_{old_id}", "left_anti")
    return out


def stack(dfs: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union by name of ``dfs``, absent columns as null, each row tagged with the name of its input in a first column."""
    tagged = [df.select(F.lit(name).alias(name_col), "*") for name, df in dfs.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)

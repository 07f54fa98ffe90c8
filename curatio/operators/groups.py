"""Group checks: uniqueness, functional dependencies, numbering, repeated rows.

Every check is a hash aggregation, so Spark combines partial results on the map
side before shuffling; a key that holds a third of all rows costs one row per
partition in the shuffle, not a third of the data. Checks never collect a
group's rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.functions.text import all_present


#: Keys that one task groups or sorts, where nearly every row has its own key.
KEYS_PER_TASK = 100_000


def dealt_by_key(key: str, *dfs: DataFrame) -> list[DataFrame]:
    """The present ``key`` cells of each of ``dfs``, dealt alike to as many partitions as the longest of them needs.

    Long keys that share most of their text shrink so much in a shuffle that partitions
    merged by their bytes would hold millions of keys in one task's memory.
    """
    keys = [df.select(key).where(F.col(key).isNotNull()) for df in dfs]
    parts = max(df.count() for df in keys) // KEYS_PER_TASK + 1
    return [df.repartition(parts, key) for df in keys]


def unique_each(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n) for every non-null value held by more than one row, per column."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return (
        df.select(F.explode(cells).alias("cell"))
        .select("cell.column_name", "cell.value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def unique_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, n) for every composite key held by more than one row; null equals null."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def constant_within(df: DataFrame, keys: Sequence[str], columns: Sequence[str], skip_null_keys: bool = True) -> DataFrame:
    """(keys, column_name, n_values) where a group holds more than one value of a column.

    Null counts as a value. Values are compared as text, exactly. The rows are
    unpivoted to (keys, column, value), reduced to distinct triples with a
    partial aggregation, and counted per (keys, column).
    """
    src = df.where(all_present(keys)) if skip_null_keys else df
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return (
        src.select(*keys, F.explode(cells).alias("cell"))
        .select(*keys, "cell.column_name", "cell.value")
        .distinct()
        .groupBy(*keys, "column_name")
        .agg(F.count(F.lit(1)).alias("n_values"))
        .where(F.col("n_values") > 1)
    )


def _numbering(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return df.where(all_present(keys)).groupBy(*keys).agg(
        F.min(column).alias("lo"),
        F.max(column).alias("hi"),
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(column).alias("n_distinct"),
    )


def exact_sequence(df: DataFrame, keys: Sequence[str], column: str, start: int = 1) -> DataFrame:
    """Groups whose ``column`` values are not exactly start..max, each once: (keys, lo, hi, n, n_distinct)."""
    g = _numbering(df, keys, column)
    ok = (F.col("lo") == start) & (F.col("hi") - F.col("lo") + 1 == F.col("n")) & (F.col("n") == F.col("n_distinct"))
    return g.where(~ok)


def dense_sequence(df: DataFrame, keys: Sequence[str], column: str, start: int = 1) -> DataFrame:
    """Groups whose distinct ``column`` values are not exactly start..max: (keys, lo, hi, n_distinct)."""
    g = _numbering(df, keys, column).drop("n")
    ok = (F.col("lo") == start) & (F.col("hi") - F.col("lo") + 1 == F.col("n_distinct"))
    return g.where(~ok)


def null_safe_join_condition(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def duplicate_rows(df: DataFrame, keys: Sequence[str], ignore_null: bool = True) -> DataFrame:
    """Every row whose ``keys`` are shared with another row, with ``n``, the group size.

    Counts come from an aggregation joined back to the rows, so a hot key never
    has to fit in one window partition.
    """
    src = df.where(all_present(keys)) if ignore_null else df
    counts = unique_key(src, keys)
    if ignore_null:
        return src.join(counts, list(keys), "inner")
    return src.alias("r").join(counts.alias("c"), null_safe_join_condition(src.alias("r"), counts.alias("c"), keys)).select(
        "r.*", "c.n"
    )


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """One whole row per key: the row that sorts first by ``order_by``.

    Written as ``min`` over a struct led by the ordering fields, which Spark
    aggregates partially on the map side.
    """
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order_by)]
    packed = F.struct(*order_fields, *[F.col(c) for c in columns])
    return df.groupBy(*keys).agg(F.min(packed).alias("_first")).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in columns]
    )


def copies(df: DataFrame, row_key: str) -> DataFrame:
    """Rows equal to an earlier row in every column but ``row_key``: (row_key, first_<row_key>, n).

    Nulls equal nulls. Group sizes and first keys come from one aggregation,
    joined back on all columns with null-safe equality.
    """
    cols = [c for c in df.columns if c != row_key]
    groups = df.groupBy(*cols).agg(F.min(row_key).alias("_first"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    left, right = df.alias("r"), groups.alias("g")
    joined = left.join(right, null_safe_join_condition(left, right, cols))
    return joined.where(F.col(f"r.{row_key}") != F.col("g._first")).select(
        F.col(f"r.{row_key}").alias(row_key), F.col("g._first").alias(f"first_{row_key}"), F.col("g._n").alias("n")
    )

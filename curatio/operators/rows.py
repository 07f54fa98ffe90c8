"""Row-level cleaning steps and row rules.

Each rule returns the rows that break it, so an empty result is a pass. All of
them are narrow transformations: no shuffle, one pass, inside code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.functions.text import col, converts_to_int, nan_to_null, to_int


def recode(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole cells of ``column`` that equal a mapping key (case-sensitive); others pass."""
    expr = F.col(column)
    out = None
    for old, new in mapping.items():
        out = (F.when(expr == old, F.lit(new)) if out is None else out.when(expr == old, F.lit(new)))
    return df if out is None else df.withColumn(column, out.otherwise(expr))


def drop_marked(df: DataFrame, column: str, markers: Sequence[str]) -> DataFrame:
    """Drop rows whose ``column`` is exactly one of ``markers``; a null cell stays."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(*markers))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.dropna(subset=list(columns))


def null_count(columns: Sequence[str]) -> Column:
    """How many of ``columns`` are null in the row."""
    return sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))


def cast_ints(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose ``columns`` all convert to integers, and convert them."""
    typed = df.withColumns({c: to_int(c) for c in columns})
    return typed.dropna(subset=list(columns))


def uncastable(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """One row per (key, column_name, value) whose text cell does not convert to an integer."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return (
        df.select(F.col(key), F.explode(cells).alias("cell"))
        .select(key, "cell.column_name", "cell.value")
        .where(~converts_to_int("value"))
    )


def nan_as_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in columns})


def required_when(df: DataFrame, condition: Column, column: str) -> DataFrame:
    """Rows where ``condition`` holds but ``column`` is null."""
    return df.where(F.coalesce(condition, F.lit(False)) & F.col(column).isNull())


def all_or_none(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where some but not all of ``columns`` are null, with ``n_null``."""
    return df.withColumn("n_null", null_count(columns)).where(
        (F.col("n_null") > 0) & (F.col("n_null") < len(columns))
    )


def forbid_pattern(df: DataFrame, column: str, regex: str) -> DataFrame:
    """Rows whose ``column`` matches ``regex`` anywhere; nulls pass."""
    return df.where(F.coalesce(F.col(column).rlike(regex), F.lit(False)))


def allowed_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Rows whose ``column`` is null or outside ``values``."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(*values))


def count_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: the number of rows and of rows with a null in any of ``columns``."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(null_count(columns) > 0).alias("n_incomplete"),
    )


def shape(df: DataFrame, columns: Sequence[str | Column], blanks: Sequence[str] = ()) -> DataFrame:
    """Project ``columns`` in order and append empty-text columns ``blanks``."""
    return df.select(*[col(c) for c in columns], *[F.lit("").alias(b) for b in blanks])

"""Joins of rows and texts that agree but for one slip.

Neither compares all pairs. Two rows that differ in one column agree on the others, so rows
meet once for each column that is left out. Two texts that are one edit apart become equal
when one character is left out. Only keys are shuffled, and equal rows or texts are joined once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a group of equal rows that one task expands into pairs.
PART_ROWS = 10_000


def one_column_apart(left: DataFrame, right: DataFrame, columns: Sequence[str], left_id: str, right_id: str) -> DataFrame:
    """(left_id, right_id, column_name) for each pair of rows equal in all ``columns`` but ``column_name``.

    Null equals null and nothing else. Every pair of rows is listed, repeated rows included. The search runs
    on distinct rows; where many rows are equal, their pairs are dealt over several tasks.
    """
    def name(cols: Sequence[str]) -> Column:
        """Two hashes of the values, 128 bits together, which stand for them in every shuffle."""
        cells = [x for c in cols for x in (F.col(c).isNull(), F.col(c))]
        return F.struct(F.xxhash64(F.lit(0), *cells).alias("x"), F.xxhash64(F.lit(1), *cells).alias("y"))

    def keys(rows: DataFrame) -> DataFrame:
        """Each distinct row once per column, without that column."""
        left_out = [F.struct(F.lit(n).alias("column"), name([x for x in columns if x != c]).alias("name")) for n, c in enumerate(columns)]
        return rows.select(*columns).distinct().select(name(columns).alias("values"), F.explode(F.array(*left_out)).alias("others"))

    rows_a, rows_b = (rows.select(F.col(i).alias(new), name(columns).alias("values")) for rows, i, new in ((left, left_id, "_a"), (right, right_id, "_b")))
    sizes = rows_b.groupBy("values").agg(F.count(F.lit(1)).alias("n")).withColumn("parts", F.ceil(F.col("n") / PART_ROWS)).drop("n")
    a, b = keys(left).alias("a"), keys(right).alias("b")
    found = a.join(b, (F.col("a.others") == F.col("b.others")) & (F.col("a.values") != F.col("b.values"))).select(
        F.col("a.values").alias("values"), F.col("b.values").alias("near"),
        F.get(F.array(*[F.lit(c) for c in columns]), F.col("a.others.column")).alias("column_name"))
    parts = found.join(sizes.withColumnRenamed("values", "near"), "near").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = rows_b.join(sizes, "values").select(F.col("values").alias("near"), F.pmod(F.xxhash64("_b"), F.col("parts")).alias("part"), "_b")
    return rows_a.join(parts, "values").join(dealt, ["near", "part"]).select(
        F.col("_a").alias(left_id), F.col("_b").alias(right_id), "column_name")


def _without_one(text: str, marked: bool) -> Column:
    """Hashes of ``text`` with one character left out, for every place; ``marked`` with that place."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))
    rest = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))
    return F.array_distinct(F.transform(places, lambda i: F.xxhash64(i, rest(i)) if marked else F.xxhash64(rest(i))))


def one_edit_apart(texts: DataFrame, kind: str, text: str) -> DataFrame:
    """(kind, value_a, value_b) for texts of one ``kind`` that inserting, deleting or replacing one character makes equal.

    ``texts`` holds distinct pairs of kind and text without nulls; value_a is the smaller one by code point.
    Characters are Unicode code points. Texts of one kind meet by 64-bit hashes and are then compared exactly.
    """
    rows = texts.select(F.col(kind).alias("kind"), F.col(text).alias("value")).withColumn("id", F.xxhash64("kind", "value"))
    marked = rows.select("kind", "id", F.explode(_without_one("value", True)).alias("key"))
    shorter = rows.select("kind", "id", F.xxhash64("value").alias("key"))
    longer = rows.select("kind", "id", F.explode(_without_one("value", False)).alias("key"))
    pair = [F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")]
    meet = lambda x, y, less: x.alias("a").join(y.alias("b"), (F.col("a.kind") == F.col("b.kind")) & (F.col("a.key") == F.col("b.key")) & less).select(*pair)
    pairs = meet(marked, marked, F.col("a.id") < F.col("b.id")).union(meet(shorter, longer, F.col("a.id") != F.col("b.id"))).distinct()
    x, y = rows.select("kind", F.col("id").alias("a"), F.col("value").alias("x")), rows.select(F.col("kind").alias("_kind"), F.col("id").alias("b"), F.col("value").alias("y"))
    return pairs.join(x, "a").join(y, "b").where((F.col("kind") == F.col("_kind")) & (F.levenshtein("x", "y") == 1)).select(
        F.col("kind").alias(kind), F.least("x", "y").alias("value_a"), F.greatest("x", "y").alias("value_b"))

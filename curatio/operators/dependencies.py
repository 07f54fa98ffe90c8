"""Which columns of a table fix which others, apart from a few rows.

Sets of columns are tried from small to large. A set that contains one already found for the
same column is skipped, so only the smallest rules are listed. Rows that are equal in all
columns are counted once and carry their number, and hashes stand for their texts, which is
what keeps each step small.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.session import checkpoint_dir


#: Pairs are first counted over one in so many groups.
PARTS = 16


def _exceptions(rows: DataFrame, columns: Sequence[str], pairs: list[tuple[tuple[str, ...], str]], parts: int = 1) -> dict[int, int]:
    """By place in ``pairs``: rows to remove so that equal values of the set's columns mean equal values of the other one.

    ``rows`` has n and ``values``, the hashes of the columns' values. With ``parts``, only one in so many groups of
    rows with equal values of the set is counted, which gives a lower bound.
    """
    tried = F.array(*[
        F.struct(F.lit(k).alias("pair"), F.array(*[F.lit(columns.index(c)) for c in given]).alias("held"), F.lit(columns.index(fixed)).alias("at"))
        for k, (given, fixed) in enumerate(pairs)
    ])
    held = F.transform("held", lambda i: F.get("values", i)).alias("held")
    values = rows.select("n", "values", F.inline(tried)).select("n", "pair", held, F.get("values", F.col("at"))["x"].alias("fixed"))
    # Two hashes together, 128 bits, so that different values are told apart.
    values = values.select("n", "pair", F.xxhash64("held").alias("a"), F.xxhash64(F.lit(1), "held").alias("b"), "fixed")
    values = values.where(F.pmod("a", F.lit(parts)) == 0).groupBy("pair", "a", "b", "fixed").agg(F.sum("n").alias("n"))
    groups = values.groupBy("pair", "a", "b").agg((F.sum("n") - F.max("n")).alias("n"))
    return dict(groups.groupBy("pair").agg(F.sum("n")).collect())  # one row for each pair of a set and a column


def _hashed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(values, n): each distinct row of ``columns`` with two hashes for each value, and how often it occurs."""
    rows = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    value = lambda c: F.struct(F.xxhash64(F.col(c).isNull(), c).alias("x"), F.xxhash64(F.lit(1), F.col(c).isNull(), c).alias("y"))
    return rows.select("n", F.array(*[value(c) for c in columns]).alias("values"))


def near_dependencies(df: DataFrame, columns: Sequence[str], share: float = 0.01) -> DataFrame:
    """(determinant, dependent, n_exceptions) for each smallest set of ``columns`` that fixes another one.

    A set fixes a column if removing at most ``share`` of all rows leaves no two that agree on the set and differ
    in the column; n_exceptions is the fewest such rows. Null is a value equal to itself. The determinant is the
    set's names, sorted and joined by '|'. Columns are texts, few enough to try their combinations.
    """
    checkpoint_dir(df.sparkSession)
    rows = _hashed(df, columns).checkpoint()
    allowed = share * (rows.agg(F.sum("n")).first()[0] or 0)
    found: list[tuple[tuple[str, ...], str, int]] = []
    for size in range(1, len(columns)):
        open_pairs = [
            (given, fixed) for given in combinations(sorted(columns), size) for fixed in columns
            if fixed not in given and not any(fixed == f and set(g) <= set(given) for g, f, _ in found)
        ]
        if not open_pairs:
            break
        # Most pairs have too many exceptions in a part of the groups already; only the others are counted in full.
        least = _exceptions(rows, columns, open_pairs, PARTS)
        open_pairs = [pair for k, pair in enumerate(open_pairs) if least.get(k, 0) <= allowed]
        exceptions = _exceptions(rows, columns, open_pairs) if open_pairs else {}
        found += [(*pair, exceptions.get(k, 0)) for k, pair in enumerate(open_pairs) if exceptions.get(k, 0) <= allowed]
    return df.sparkSession.createDataFrame([("|".join(g), f, n) for g, f, n in found], "determinant string, dependent string, n_exceptions long")

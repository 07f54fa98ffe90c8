"""How many items exist if several searches found overlapping parts of them.

If searches find items independently, their overlap tells how many all of them missed: the
more they agree, the fewer are left. Estimated by maximum likelihood over whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Log-likelihood below the greatest at which the interval of 95 % ends.
DROP = 1.92


def _first(holds: Callable[[int], bool], low: int) -> int:
    """The smallest number from ``low`` up for which ``holds``; it must go on to hold from there."""
    step = 1
    while not holds(low + step - 1):
        step *= 2
    low, high = low + step // 2, low + step - 1
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if holds(middle) else (middle + 1, high)
    return low


def estimate(n: int, found: Sequence[int]) -> tuple[int, int, int] | None:
    """Likeliest total, and the ends of its interval, for ``n`` items of which each search ``found`` some; None without overlap."""
    if sum(found) <= n:
        return None

    def gain(total: int) -> float:
        """Log-likelihood of one item more, less that of ``total``."""
        missed = [(total - k) * math.log1p(1 / (total - k)) if total > k else 0.0 for k in found]
        return math.fsum([-math.log1p(-n / (total + 1)), *[math.log1p(-k / (total + 1)) for k in found], *missed, -len(found) * total * math.log1p(1 / total)])

    def likelihood(total: int) -> float:
        power = lambda x: x * math.log(x / total) if x else 0.0
        return math.lgamma(total + 1) - math.lgamma(total - n + 1) + math.fsum(power(total - k) + k * math.log(k / total) for k in found if k)

    total = _first(lambda x: gain(x) <= 1e-15, n)
    least = likelihood(total) - DROP
    return total, _first(lambda x: x >= total or likelihood(x) >= least, n), _first(lambda x: likelihood(x + 1) < least, total)


def missed(found: DataFrame, item: str, search: str) -> DataFrame:
    """One row (n_found, total, total_low, total_high) for the distinct pairs of ``item`` and ``search`` in ``found``.

    The last three are null if no item was found by two searches.
    """
    pairs = found.select(F.col(item).alias("item"), F.col(search).alias("search")).distinct()
    # As many numbers as there are searches.
    sizes = pairs.groupBy("search").agg(F.count(F.lit(1)).alias("n")).agg(F.collect_list("n").alias("sizes"))
    n = pairs.agg(F.count_distinct("item").alias("n_found"))

    @F.pandas_udf("array<bigint>")
    def totals(n: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([estimate(int(a), [int(x) for x in b]) for a, b in zip(n, sizes, strict=True)], dtype=object)

    return n.crossJoin(F.broadcast(sizes)).select("n_found", totals("n_found", "sizes").alias("t")).select(
        "n_found", *[F.get("t", F.lit(i)).alias(c) for i, c in enumerate(["total", "total_low", "total_high"])])

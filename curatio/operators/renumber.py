"""The fewest repairs that turn a group's numbers into 1, 2, 3 and so on."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kept_rows(numbers: Sequence[int]) -> tuple[int, list[int]]:
    """The smallest number of repairs, and the places of the rows that stay as they are.

    Rows that stay must rise. Between two of them, rows are given the numbers that are wanted there; spare
    rows go and lacking ones are added. So a stretch costs as many repairs as the larger of both counts.
    """
    x = np.array([0, *numbers], np.int64)  # a kept row numbered 0 stands before the first
    cost, before = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
    for j in range(1, len(x)):
        stretch = np.maximum(j - np.arange(j), x[j] - x[:j]) - 1
        ways = np.where((x[:j] < x[j]) & ((np.arange(j) == 0) | (x[:j] > 0)), cost[:j] + stretch, 1 << 40)
        before[j] = ways.argmin()
        cost[j] = ways[before[j]]
    whole = np.where((x > 0) | (np.arange(len(x)) == 0), cost + len(x) - 1 - np.arange(len(x)), 1 << 40)
    last, kept = int(whole.argmin()), []
    fewest = int(whole[last])
    while last:
        kept.append(last - 1)
        last = int(before[last])
    return fewest, kept[::-1]


def repairs(rows: Sequence[int], numbers: Sequence[int]) -> list[tuple[int | None, int | None, int | None]]:
    """(row, number, new number) of one smallest set of repairs; the first two are None for an added row, the last for a removed one."""
    _, kept = kept_rows(numbers)
    out: list[tuple[int | None, int | None, int | None]] = []
    at, wanted = 0, 1
    for k in [*kept, len(numbers)]:
        spare = list(range(at, k))
        until = numbers[k] if k < len(numbers) else wanted + len(spare)
        for number in range(wanted, until):
            row = spare.pop(0) if spare else None
            out.append((None, None, number) if row is None else (rows[row], numbers[row], number))
        out += [(rows[row], numbers[row], None) for row in spare]
        at, wanted = k + 1, until + 1
    return out


def renumber(df: DataFrame, keys: Sequence[str], row: str, number: str) -> DataFrame:
    """(keys, n_repairs, repairs) for each group of ``df``, whose rows follow each other by ``row``.

    Repairs are structs (``row``, ``number``, proposed_nr), without nulls in the first two but for added rows. ``row`` is
    unique and neither column is null. A group is one list, as a printed table is; its time grows with the square of its rows.
    """
    kinds = dict(df.dtypes)
    returned = f"array<struct<{row}:{kinds[row]},{number}:{kinds[number]},proposed_nr:{kinds[number]}>>"

    @F.pandas_udf(f"struct<repairs:{returned}>")
    def mended(groups: pd.Series) -> pd.DataFrame:
        one = lambda g: [dict(zip((row, number, "proposed_nr"), r, strict=True)) for r in repairs([x[row] for x in g], [x[number] for x in g])]
        return pd.DataFrame({"repairs": groups.map(one)})

    lists = df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(row, number))).alias("rows"))
    found = lists.select(*keys, mended("rows").alias("m")).select(*keys, "m.repairs")
    return found.select(*keys, F.size("repairs").cast("long").alias("n_repairs"), "repairs")

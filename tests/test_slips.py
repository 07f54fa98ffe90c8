"""Joins of rows and texts that agree but for one slip, against comparing all pairs. All rows are made up for the tests."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from curatio.operators import slips


def _edits(a: str, b: str) -> int:
    """Edit distance by the plain table."""
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def test_texts_one_edit_apart(spark):
    chance = random.Random(3)
    texts = {"".join(chance.choices("abß🙂", k=chance.randrange(6))) for _ in range(300)} | {"x" * 3_000, "x" * 2_999, "x" * 1_500 + "y" + "x" * 1_499}
    rows = [("a", t) for t in texts] + [("b", t) for t in list(texts)[::3]]
    got = slips.one_edit_apart(spark.createDataFrame(rows, "kind string, t string"), "kind", "t").collect()
    near = lambda x, y: abs(len(x) - len(y)) < 2 and (max(len(x), len(y)) > 100 or _edits(x, y) == 1)
    want = [(k, *sorted(p, key=str.encode)) for k in "ab" for p in itertools.combinations([t for g, t in rows if g == k], 2) if near(*p)]
    assert Counter(map(tuple, got)) == Counter(want)


def test_rows_one_column_apart_with_a_common_row(spark, monkeypatch):
    monkeypatch.setattr(slips, "PART_ROWS", 7)
    chance = random.Random(4)
    pick = lambda n: [(i, chance.choice(["r", "s", None]), chance.choice([1.0, 2.0, None]), chance.choice([0.5, None])) for i in range(n)] + [(n + i, "r", None, None) for i in range(40)]
    a, b = pick(60), pick(50)
    schema = "{} long, ref string, t double, p double"
    got = slips.one_column_apart(spark.createDataFrame(a, schema.format("x")), spark.createDataFrame(b, schema.format("y")), ["ref", "t", "p"], "x", "y").collect()
    differing = lambda x, y: [c for c, u, v in zip(["ref", "t", "p"], x[1:], y[1:], strict=True) if u != v]
    assert Counter(map(tuple, got)) == Counter((x[0], y[0], differing(x, y)[0]) for x in a for y in b if len(differing(x, y)) == 1)


def test_rows_one_column_apart_meet_by_hashes(spark):
    rows = [(1, "r", None, 2.0), (2, None, 2.0, None)]
    a = spark.createDataFrame(rows, "x int, ref string, t double, p double")
    b = spark.createDataFrame([(7, "r", 2.0, None), (8, "r", 5.0, 2.0), (9, "s", 2.0, None)], "y int, ref string, t double, p double")
    found = slips.one_column_apart(a, b, ["ref", "t", "p"], "x", "y")
    assert sorted(tuple(r) for r in found.collect()) == [(1, 8, "t"), (2, 7, "ref"), (2, 9, "ref")]
    # Only hashes and ids are compared: the text column is no join key.
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert joins and not any("ref#" in line for line in joins)

"""Operators checked on small inputs built here, including odd rows, against brute-force answers."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from curatio.functions.text import to_int, verdict_value, word_tokens
from curatio.operators import graph, groups, joins
from curatio.operators.graph import connected_components


def _brute_jaccard(sets: dict[str, set[str]], threshold: float) -> dict[tuple[str, str], float]:
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = sets[a], sets[b]
        if not sa or not sb:
            continue
        sim = len(sa & sb) / len(sa | sb)
        if sim >= threshold - 1e-9:
            out[(a, b)] = sim
    return out


def _brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_equals_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(70)]
    # A long path, a self loop, a repeated edge in both directions, and isolated nodes.
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(40)]
    edges += [("n000", "n000"), ("n001", "n002"), ("n002", "n001")]
    nodes += [f"c{i:02d}" for i in range(41)] + ["lonely"]
    nd = spark.createDataFrame([(n,) for n in nodes], "node string")
    ed = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(nd, ed).collect()}
    assert got == _brute_components(nodes, edges)


def test_rounds_of_connected_components_broadcast_no_edges(spark):
    edges = spark.range(50).selectExpr("id + 1 AS a", "id AS b")
    found = graph._small_star(graph._large_star(edges))
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_to_int_truncates_decimal_text(spark):
    cells = ["123", "123.0", " 7 ", "-3.9", "+4", "p123", "1e3", "", None, "12.", "L", "99999999999"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(to_int("c")).collect()]
    assert got == [123, 123, 7, -3, 4, None, None, None, None, None, None, None]


def test_verdict_value_reads_raw_verdicts(spark):
    cells = ["yes", " Yes", "y", "interesting", "no", "NO", "n", "not interesting", "maybe", None, "yess"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(verdict_value("c")).collect()]
    assert got == [True, True, True, True, False, False, False, False, None, None, None]


def test_word_tokens_keeps_letters_and_digits_of_any_script(spark):
    df = spark.createDataFrame([("Équilibre K'eq=5.2, ΔG° -- naïve",), (None,)], "t string")
    got = [r[0] for r in df.select(word_tokens("t")).collect()]
    assert got[0] == ["équilibre", "k", "eq", "5", "2", "δg", "naïve"]


def test_stacked_tables_keep_their_names_and_repeats(spark):
    a, b = spark.createDataFrame([(1, "x"), (1, "x")], "n int, only_a string"), spark.createDataFrame([(True, 2)], "only_b boolean, n int")
    got = joins.stack({"a": a, "b": b, "none": a.limit(0)}, "source")
    assert got.columns == ["source", "n", "only_a", "only_b"]
    assert sorted(map(tuple, got.collect())) == [("a", 1, "x", None), ("a", 1, "x", None), ("b", 2, None, True)]


def test_keys_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    """Long keys that differ in a few characters only are nearly nothing in a shuffle, but not in a task's memory."""
    monkeypatch.setattr(groups, "KEYS_PER_TASK", 100, raising=False)
    keys = spark.range(2000).select(F.concat(F.lit("https://example.org/measurements/2020/entry"), F.col("id")).alias("id"))
    for found in (joins.deleted_keys(keys, keys.limit(1), "id"), joins.cardinality_violations(keys.union(keys), keys, "id").select("id")):
        held = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(held) >= 1999 and max(held) < 200

"""Consensus, missed papers, linkage and renumbering against plain versions and planted truth. All rows are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from curatio.operators import consensus, dependencies, linkage, recapture, renumber


def _plain_consensus(rows, rounds):
    votes = defaultdict(list)
    for group, item, rater, yes in rows:
        votes[group, item].append((rater, yes))
    p = {k: sum(y for _, y in v) / len(v) for k, v in votes.items()}
    for _ in range(rounds):
        sums, prior = defaultdict(lambda: [1.0, 2.0, 1.0, 2.0]), defaultdict(lambda: [1.0, 2.0])
        for (group, item), v in votes.items():
            q = p[group, item]
            prior[group][0] += q
            prior[group][1] += 1
            for rater, yes in v:
                for k, x in enumerate([q * yes, q, (1 - q) * yes, 1 - q]):
                    sums[group, rater][k] += x
        for (group, item), v in votes.items():
            a, n = prior[group]
            good, bad = a / n, 1 - a / n
            for rater, yes in v:
                hits, true, wrong, false = sums[group, rater]
                good *= hits / true if yes else 1 - hits / true
                bad *= wrong / false if yes else 1 - wrong / false
            p[group, item] = good / (good + bad)
    return p


def test_consensus_equals_plain_version_and_recovers_error_rates(spark):
    chance = random.Random(6)
    planted = {"a": (0.95, 0.05), "b": (0.8, 0.1), "c": (0.9, 0.4), "d": (0.6, 0.3)}
    truth = [chance.random() < 0.4 for _ in range(3_000)]
    rows = [("s", i, r, chance.random() < rates[not t]) for i, t in enumerate(truth) for r, rates in planted.items() if chance.random() < 0.8]
    rows += [("t", i, r, chance.random() < 0.5) for i in range(9) for r in "ab"]
    verdicts = spark.createDataFrame(rows, "group string, item long, rater string, yes boolean")
    found, rates = consensus.weigh(verdicts, rounds=12)
    want = _plain_consensus(rows, 12)
    got = {(r.group, r.item): r.p_yes for r in found.collect()}
    assert got == pytest.approx(want, abs=1e-9)
    for r in rates.where("group = 's'").collect():
        assert (r.hit_rate, r.false_yes_rate) == pytest.approx(planted[r.rater], abs=0.08)


def test_missed_items_match_exhaustive_search_and_cover_a_planted_total(spark):
    def likelihood(n, found, total):
        term = lambda x: x * math.log(x) if x else 0.0
        return math.lgamma(total + 1) - math.lgamma(total - n + 1) + sum(term(k) + term(total - k) - term(total) for k in found)

    for n, found in [(10, [6, 7]), (10, [10, 10]), (1, [1, 1]), (30, [12, 15, 9]), (12, [11, 2]), (40, [30, 25, 1])]:
        values = [likelihood(n, found, t) for t in range(n, 4_000)]
        top = max(values)
        inside = [n + i for i, v in enumerate(values) if v >= top - recapture.DROP]
        assert recapture.estimate(n, found) == (n + next(i for i, v in enumerate(values) if v > top - 1e-9), inside[0], inside[-1])
    chance = random.Random(8)
    pairs = [(i, s) for i in range(1_000) for s, p in (("x", 0.5), ("y", 0.4), ("z", 0.3)) if chance.random() < p]
    df = spark.createDataFrame(pairs + pairs[:50], "item long, search string")
    row = recapture.missed(df, "item", "search").first()
    assert row.n_found == len({i for i, _ in pairs}) and row.total_low <= 1_000 <= row.total_high
    assert tuple(recapture.missed(df.where("search = 'x'"), "item", "search").first())[1:] == (None, None, None)
    assert tuple(recapture.missed(df.limit(0), "item", "search").first()) == (0, None, None, None)


def test_renumbering_is_the_shortest(spark):
    def fewest(x):
        """Edit distance to 1..m for the best m."""
        best = None
        for m in range(1, len(x) + max([*x, 1]) + 1):
            last = list(range(m + 1))
            for i, a in enumerate(x, 1):
                row = [i]
                for j in range(1, m + 1):
                    row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != j)))
                last = row
            best = last[-1] if best is None else min(best, last[-1])
        return best

    chance = random.Random(1)
    lists = [[1, 2, 4, 4], [1, 2, 2, 3, 4], [1, 2, 4, 5, 6], [9], [-1, 0, 1]] + [[chance.randrange(-1, 8) for _ in range(chance.randrange(1, 8))] for _ in range(150)]
    rows = [(g, 10 * i, x) for g, numbers in enumerate(lists) for i, x in enumerate(numbers)]
    found = renumber.renumber(spark.createDataFrame(rows, "g long, at long, nr int").withColumn("other", F.lit(1)), ["g"], "at", "nr")
    for r in found.collect():
        x = lists[r.g]
        assert r.n_repairs == fewest(x), x
        new = {p["at"]: p["proposed_nr"] for p in r.repairs if p["at"] is not None}
        assert all(x[p["at"] // 10] == p["nr"] for p in r.repairs if p["at"] is not None)
        left = [new.get(10 * i, v) for i, v in enumerate(x)]
        added = [p["proposed_nr"] for p in r.repairs if p["at"] is None]
        kept = [v for v in left if v is not None]
        assert kept == sorted(kept) and sorted(kept + added) == list(range(1, len(kept + added) + 1))


def test_linkage_recovers_planted_links(spark):
    chance = random.Random(2)
    word = lambda n: "".join(chance.choices("abcdefghij", k=n))
    records = [(i, word(6), chance.choice([word(5), None]), chance.choice("PQR"), 1950 + i % 60, str(i % 40)) for i in range(1_200)]

    def damaged(r):
        r = list(r)
        for _ in range(chance.randrange(3)):
            k = chance.randrange(1, 6)
            r[k] = None if k != 4 else r[4] + 1 if r[4] else None
        return tuple(r)

    columns = "name string, second string, journal string, year int, volume string"
    fields = {"name": "text", "second": "text", "journal": "text", "year": "number", "volume": "text"}
    entries = spark.createDataFrame([damaged(r) for r in records], f"entry long, {columns}")
    searched = spark.createDataFrame([r for r in records if r[0] % 10], f"id long, {columns}")
    got = linkage.link(entries, searched, fields, "entry", "id", 2, ["name", "journal", "year", "volume"]).collect()
    links = [r for r in got if r.id is not None]
    assert len(got) == 1_200 and sum(r.id == r.entry for r in links) >= 0.97 * len(links)
    assert sum(r.id == r.entry for r in links) >= 0.8 * 1_080
    assert all(0.5 < r.probability <= 1 for r in links)
    nothing = linkage.link(entries.limit(5), searched.limit(0), fields, "entry", "id", 2, ["name", "journal", "year", "volume"])
    assert [r.id for r in nothing.collect()] == [None] * 5


def test_near_dependencies_match_brute_force(spark):
    chance, columns = random.Random(11), ["c", "a", "d", "b"]
    rows = []
    for _ in range(400):
        a, b = chance.randrange(6), chance.choice(["x", "y", None])
        rows.append((str(a % 3) if chance.random() < 0.98 else "9", str(a), f"{a}{b}" if chance.random() < 0.999 else None, b))
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    want = {}
    for size in (1, 2, 3):
        for given in itertools.combinations(sorted(columns), size):
            for fixed in set(columns) - set(given):
                groups = defaultdict(lambda: defaultdict(int))
                for r in rows:
                    values = dict(zip(columns, r, strict=True))
                    groups[tuple(values[c] for c in given)][values[fixed]] += 1
                n = sum(sum(g.values()) - max(g.values()) for g in groups.values())
                if n <= 0.03 * len(rows) and not any(f == fixed and set(g.split("|")) <= set(given) for g, f in want):
                    want["|".join(given), fixed] = n
    assert {tuple(r[:2]): r[2] for r in dependencies.near_dependencies(df, columns, 0.03).collect()} == want and want


def test_near_dependencies_carry_no_texts(spark):
    long = "x" * 5_000
    df = spark.createDataFrame([(f"{long}{n}", n % 3) for n in range(20)], "a string, b int").selectExpr("a", "CAST(b AS string) AS b")
    hashed = dependencies._hashed(df, ["a", "b"])
    assert "string" not in hashed.schema.simpleString() and hashed.select("values").distinct().count() == 20
    assert [tuple(r) for r in dependencies.near_dependencies(df, ["a", "b"]).collect()] == [("a", "b", 0)]

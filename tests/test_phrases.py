"""Frequent phrases against a plain count of every phrase. The texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from curatio.functions.text import word_tokens
from curatio.operators.phrases import frequent_phrases
from curatio.plans import literature
from table_checks import data_root


def _plain(rows, n_marked, one_in=100, least=3):
    holders = defaultdict(set)
    for record, marked, words in rows:
        for n in range(2, len(words) + 1):
            for i in range(len(words) - n + 1):
                holders[tuple(words[i:i + n])].add((record, marked))
    counts = {p: sum(m for _, m in held) for p, held in holders.items()}
    frequent = {p: n for p, n in counts.items() if n >= least and one_in * n >= n_marked}
    inner = {(part, n) for p, n in frequent.items() for part in (p[1:], p[:-1])}
    return {(" ".join(p), n, len(holders[p]) - n) for p, n in frequent.items() if (p, n) not in inner}


def test_phrases_equal_a_plain_count(spark):
    chance = random.Random(5)
    passage = [f"p{i}" for i in range(11)]
    rows = []
    for record in range(60):
        for _ in range(chance.choice([1, 1, 1, 2, 3])):
            words = chance.choices("abcdefgh", k=chance.randrange(0, 9))
            if chance.random() < 0.3:
                start = chance.randrange(4)
                words += passage[start:] + chance.choices("abc", k=2) + passage[:chance.randrange(11)]
            rows.append((record, record % 3 > 0, words))
    rows += [(100 + i, i > 1, passage * 2) for i in range(6)] + [(0, False, ["a", "b", "a", "b", "a", "b"])] * 3
    odd = [(None, True, ["a", "b"]), (7, None, ["a", "b"]), (8, True, None)]
    texts = spark.createDataFrame(rows + odd, "id int, marked boolean, words array<string>")
    for n_marked in (44, 700):
        got = frequent_phrases(texts, "id", "words", "marked", n_marked).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == _plain(rows, n_marked)
    assert frequent_phrases(texts.limit(0), "id", "words", "marked", 0).isEmpty()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_exclusion_phrases_equal_a_plain_count(spark, tables):
    folder = os.path.join(data_root(), tables)
    status = {r.pmid: r.status for r in literature.literature_screening(spark, folder).collect()}
    texts = literature._hits(spark, folder).select("pmid", word_tokens("abstract").alias("w")).where(F.col("w").isNotNull()).distinct().collect()
    rows = [(p, status[p] == "rejected_abstract", w) for p, w in texts if status.get(p) in ("rejected_abstract", "accepted")]
    # Nothing longer than eight words is frequent in these tables, so longer phrases need no plain count.
    pieces = [(p, m, w[i:i + 8]) for p, m, w in rows for i in range(max(1, len(w) - 7))]
    want = _plain(pieces, sum(s == "rejected_abstract" for s in status.values()))
    assert {tuple(r) for r in literature.exclusion_phrases(spark, folder).collect()} == want

"""Link records of two tables that describe the same thing but share no key.

Two records are compared field by field: equal, close, different or missing. How much each
outcome says is learnt from the tables themselves (Fellegi and Sunter, JASA 1969): how often
it comes up by chance follows from the counts of all values; how often among true links is
fitted by expectation maximisation. No labelled links are needed.

Only pairs that agree on some fields are compared. The fit sees them as counts of outcomes,
a table whose size depends on the number of fields alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from operator import and_, mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.operators.slips import one_edit_apart
from curatio.session import checkpoint_dir

#: Outcomes of comparing a field.
MISSING, DIFFERENT, CLOSE, EQUAL = range(4)
ROUNDS = 100


def _outcome(a: Column, b: Column, kind: str) -> Column:
    near = F.abs(a - b) == 1 if kind == "number" else F.levenshtein(a, b, 1) == 1
    return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL).when(near, CLOSE).otherwise(DIFFERENT)


def _candidates(entries: DataFrame, records: DataFrame, fields: Mapping[str, str], keys: Sequence[tuple[str, ...]]) -> DataFrame:
    """(entry, record, an outcome per field) for every pair that agrees on all fields of one of ``keys``, once."""

    def spread(rows: DataFrame) -> DataFrame:
        present = lambda key: reduce(and_, [F.col(f).isNotNull() for f in key])
        found = F.array(*[F.when(present(key), F.struct(F.lit(k).alias("no"), F.xxhash64(F.lit(k), *key).alias("hash"))) for k, key in enumerate(keys)])
        return rows.withColumn("key", F.explode(F.filter(found, lambda x: x.isNotNull())))

    a, b = spread(entries).alias("a"), spread(records).alias("b")
    met = a.join(b, F.col("a.key.hash") == F.col("b.key.hash")).select(
        "entry", "record", F.col("a.key.no").alias("no"), *[_outcome(F.col(f"a.{f}"), F.col(f"b.{f}"), kind).alias(f) for f, kind in fields.items()])
    first = F.coalesce(*[F.when(reduce(and_, [F.col(f) == EQUAL for f in key]), F.lit(k)) for k, key in enumerate(keys)])
    return met.where(F.col("no") == first).drop("no")


def chances(entries: DataFrame, records: DataFrame, fields: Mapping[str, str]) -> dict[str, tuple[float, float]]:
    """By field: how likely an entry and a record taken at random are close, and equal, if both have a value."""
    def counts(rows: DataFrame, name: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
        return rows.select(F.inline(cells)).where("value is not null").groupBy("field", "value").agg(F.count(F.lit(1)).alias(name))

    both = counts(entries, "a").join(counts(records, "b"), ["field", "value"], "full").na.fill(0, ["a", "b"])
    numbers = [f for f, kind in fields.items() if kind == "number"]
    is_number = F.col("field").isin(numbers)
    next_one = both.where(is_number).select("field", F.col("value").alias("value_a"), (F.col("value").cast("long") + 1).cast("string").alias("value_b"))
    near = one_edit_apart(both.where(~is_number).select("field", "value"), "field", "value").unionByName(next_one)
    x, y = (both.select("field", F.col("value").alias(f"value_{s}"), F.col("a").alias(f"a_{s}"), F.col("b").alias(f"b_{s}")) for s in "ab")
    near = near.join(x, ["field", "value_a"]).join(y, ["field", "value_b"])
    close = dict(near.groupBy("field").agg(F.sum(F.col("a_a") * F.col("b_b") + F.col("a_b") * F.col("b_a")).cast("double")).collect())
    total = both.groupBy("field").agg(F.sum("a").cast("double"), F.sum("b").cast("double"), F.sum(F.col("a") * F.col("b")).cast("double")).collect()
    found = {f: (close.get(f, 0.0) / max(a * b, 1), equal / max(a * b, 1)) for f, a, b, equal in total}
    return {f: found.get(f, (0.0, 0.0)) for f in fields}


def fit(outcomes: np.ndarray, n: np.ndarray, by_chance: np.ndarray, n_entries: int, n_records: int) -> tuple[np.ndarray, float]:
    """How much more often each outcome comes up in links than by chance, and the share of entries that have a link.

    ``outcomes`` has a row for each combination of outcomes and ``n`` its pairs; ``by_chance`` a row for each field
    with the chance of every outcome. Pairs that were not compared count as no links.
    """
    fields = np.arange(outcomes.shape[1])
    links = np.tile([1.0, 0.05, 0.05, 0.9], (len(fields), 1))
    share, floor = 0.5, 1 / (n_entries * n_records + 1)
    chance = np.maximum(by_chance, floor)
    chance[:, MISSING] = 1
    for _ in range(ROUNDS):
        odds = share / n_records / (1 - share) * (links / chance)[fields, outcomes].prod(axis=1)
        linked = n * odds / (1 + odds)
        # One pair of each outcome is added, so that nothing is impossible.
        seen = np.stack([np.bincount(outcomes[:, f], linked, minlength=4) for f in fields]) + [0, 1, 1, 1]
        links = seen / seen[:, DIFFERENT:].sum(axis=1, keepdims=True)
        links[:, MISSING] = 1
        share = (min(linked.sum(), n_entries) + 1) / (n_entries + 2)
    return links / chance, share


def link(entries: DataFrame, records: DataFrame, fields: Mapping[str, str], entry_id: str, record_id: str, agreeing: int, keys_from: Sequence[str]) -> DataFrame:
    """(entry_id, record_id, probability) for every entry; the last two are null where no link is more likely than not.

    ``fields`` are columns of both tables by kind, ``text`` or ``number``; texts are close if one edit apart, numbers if
    next to each other. Pairs are compared if they agree on ``agreeing`` of the columns ``keys_from``; choose them so that
    few records share that many values. Ids are unique and not null. Of equally likely records the smallest id is taken.
    """
    names = list(fields)
    a, b = entries.select(F.col(entry_id).alias("entry"), *names), records.select(F.col(record_id).alias("record"), *names)
    checkpoint_dir(entries.sparkSession)
    pairs = _candidates(a, b, fields, list(combinations(keys_from, agreeing))).checkpoint()
    counts = pairs.groupBy(*names).count().collect()  # at most four outcomes for each field
    n_entries, n_records = a.count(), max(b.count(), 1)
    outcomes = np.array([r[:-1] for r in counts], int).reshape(-1, len(names))
    likely = np.array([[1, 1 - close - equal, close, equal] for close, equal in chances(a, b, fields).values()])
    ratios, share = fit(outcomes, np.array([r[-1] for r in counts], float), likely, n_entries, n_records)
    ratio = lambda k, f: F.element_at(F.array(*[F.lit(float(x)) for x in ratios[k]]), F.col(f) + 1)
    odds = F.lit(share / n_records / (1 - share)) * reduce(mul, [ratio(k, f) for k, f in enumerate(names)])
    # An entry has one true record at most, so its records compete with each other and with having none.
    best = pairs.select("entry", "record", odds.alias("odds")).groupBy("entry").agg(
        F.max("odds").alias("top"), F.min_by("record", F.struct(-F.col("odds"), "record")).alias("record"), F.sum("odds").alias("all"))
    found = best.withColumn("probability", F.col("top") / (1 + F.col("all"))).where("probability > 0.5")
    return a.select("entry").join(found, "entry", "left").select(F.col("entry").alias(entry_id), F.col("record").alias(record_id), "probability")

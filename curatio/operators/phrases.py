"""Phrases of any length that many records share.

Lengths are searched in steps: pairs of words first, then each step up to twice the
length before. A longer phrase can only be frequent where all its parts are, so a step
reads only the stretches of a text in which every phrase of the last length is frequent.
On natural text these soon run out. Texts that are copies are counted as one text with
a weight; the work for one text grows with the square of its longest such stretch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curatio.session import checkpoint_dir


def _phrases(lo: int, hi: int) -> Column:
    """(at, phrase) for every run of ``lo`` to ``hi`` words inside the row's spans."""

    def of_length(span: Column, n: Column) -> Column:
        starts = F.sequence(span["at"], span["at"] + span["n"] - n)
        return F.transform(starts, lambda i: F.struct(i.alias("at"), F.array_join(F.slice("words", i, n), " ").alias("phrase")))

    def within(span: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(lo), F.least(F.lit(hi), span["n"])), lambda n: of_length(span, n)))

    return F.flatten(F.transform(F.filter("spans", lambda s: s["n"] >= lo), within))


def _counted(texts: DataFrame, lo: int, hi: int) -> DataFrame:
    """(phrase, n_marked, n_other): how many records of each kind hold each phrase."""
    found = texts.select("record", "n_marked", "n_other", F.explode(F.array_distinct(_phrases(lo, hi)["phrase"])).alias("phrase"))
    # Only records with several texts can meet a phrase again in another row.
    once = found.where("record is null").unionByName(found.where("record is not null").distinct())
    return once.groupBy("phrase").agg(F.sum("n_marked").alias("n_marked"), F.sum("n_other").alias("n_other"))


def _narrowed(texts: DataFrame, frequent: DataFrame, length: int) -> DataFrame:
    """``texts`` with the spans in which every phrase of ``length`` words is in ``frequent``, if they have room for a longer one."""
    at = texts.select("text", F.explode(_phrases(length, length)).alias("p")).select("text", "p.at", "p.phrase")
    # A phrase is frequent in a fixed share of all marked records, so there are at most
    # ``one_in`` times as many of them as a record has words on average, whatever the number of records.
    at = at.join(F.broadcast(frequent.select("phrase")), "phrase", "left_semi")
    run = F.col("at") - F.row_number().over(Window.partitionBy("text").orderBy("at"))
    spans = (
        at.select("text", "at", run.alias("run")).groupBy("text", "run")
        .agg(F.min("at").alias("at"), (F.count(F.lit(1)).cast("int") + (length - 1)).alias("n")).where(F.col("n") > length)
        .groupBy("text").agg(F.collect_list(F.struct("at", "n")).alias("spans"))
    )
    return texts.drop("spans").join(spans, "text")


def frequent_phrases(texts: DataFrame, id_col: str, words_col: str, marked_col: str, n_marked: int, one_in: int = 100, least: int = 3) -> DataFrame:
    """(phrase, n_marked, n_other) for phrases of two or more words in at least one of every ``one_in`` marked records, and in ``least``.

    ``texts`` has one row per text: its record's id, its words in order, and whether the
    record is marked; ``n_marked`` is the number of all marked records. A record counts once
    however many of its texts hold the phrase. A phrase inside a longer one with the same
    ``n_marked`` is left out. Rows with a null in any of the three columns are ignored.
    """
    checkpoint_dir(texts.sparkSession)
    rows = texts.select(F.col(id_col).alias("record"), F.col(marked_col).alias("marked"), F.col(words_col).alias("words"))
    rows = rows.dropna().where(F.size("words") > 1).distinct()
    several = rows.groupBy("record").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("record", F.col("record").alias("_several"))
    rows = (
        rows.join(several, "record", "left").groupBy(F.col("_several").alias("record"), "words")
        .agg(F.count_if("marked").alias("n_marked"), F.count_if(~F.col("marked")).alias("n_other"))
        .select("*", F.monotonically_increasing_id().alias("text"), F.array(F.struct(F.lit(1).alias("at"), F.size("words").alias("n"))).alias("spans"))
        .checkpoint()
    )
    floor = max(least, -(-n_marked // one_in))
    levels, lo, hi = [], 2, 2
    while True:
        found = _counted(rows, lo, hi).where(F.col("n_marked") >= floor).withColumn("n_words", F.size(F.split("phrase", " "))).checkpoint()
        levels.append(found)
        longest = found.where(F.col("n_words") == hi)
        if longest.isEmpty():
            break
        rows = _narrowed(rows, longest, hi).checkpoint()
        lo, hi = hi + 1, 2 * hi
    every = reduce(DataFrame.unionByName, levels)
    inner = every.where("n_words > 2").select(
        F.explode(F.expr("array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words))")).alias("phrase"), "n_marked")
    return every.join(inner, ["phrase", "n_marked"], "left_anti").select("phrase", "n_marked", "n_other")

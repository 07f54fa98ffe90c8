"""Weigh yes-or-no verdicts by how reliable each rater proves to be.

A latent-class model fitted by expectation maximisation (Dawid and Skene, Applied Statistics
1979): the probability that an item is truly a yes follows from its verdicts and the raters'
error rates, and the error rates follow from these probabilities.

Items that the same raters judged in the same way always have the same probability, so the
rounds run over distinct sets of verdicts with their number of items. Every round is two
aggregations and a join by rater; nothing is held by the driver, however many raters there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.session import checkpoint_dir

#: Rounds between two checkpoints, which keep the plan short.
_STRIDE = 5


def _rates(sets: DataFrame) -> DataFrame:
    """Each rater's chance of a yes to a true yes and to a true no; for the null rater, the share of true yeses."""
    votes = sets.select("group", "p", "items", F.inline("votes"))
    true, false, said = F.col("items") * F.col("p"), F.col("items") * (1 - F.col("p")), F.col("yes").cast("int")
    sums = votes.groupBy("group", "rater").agg(
        F.sum(true * said).alias("hits"), F.sum(true).alias("true"), F.sum(false * said).alias("wrong"), F.sum(false).alias("false"))
    prior = (F.col("true") + 1) / (F.col("true") + F.col("false") + 2)
    return sums.select(
        "group", "rater", F.when(F.col("rater").isNull(), prior).otherwise((F.col("hits") + 1) / (F.col("true") + 2)).alias("hit"),
        F.when(F.col("rater").isNull(), 1 - prior).otherwise((F.col("wrong") + 1) / (F.col("false") + 2)).alias("false_yes"))


def weigh(verdicts: DataFrame, rounds: int = 50) -> tuple[DataFrame, DataFrame]:
    """(group, item, n_raters, p_yes) for each judged item, and (group, rater, hit_rate, false_yes_rate) of the last round.

    ``verdicts`` has one row (group, item, rater, yes) for each verdict, without nulls or repeats. Groups are
    independent. An item starts with the share of its raters who said yes. All rates count one more yes and one
    more no than there are, so none is 0 or 1.
    """
    checkpoint_dir(verdicts.sparkSession)
    votes = F.array_sort(F.collect_list(F.struct("rater", "yes"))).alias("votes")
    items = verdicts.groupBy("group", "item").agg(votes).withColumn("set", F.sha2(F.to_json(F.struct("group", "votes")), 256)).checkpoint()
    # The null rater says yes to every item; its rate is the share of true yeses.
    everyone = F.struct(F.lit(None).cast(verdicts.schema["rater"].dataType).alias("rater"), F.lit(True).alias("yes"))
    sets = items.groupBy("group", "set").agg(F.first("votes").alias("votes"), F.count(F.lit(1)).alias("items")).select(
        "group", "set", "items", F.array_append("votes", everyone).alias("votes"),
        (F.size(F.filter("votes", lambda v: v["yes"])) / F.size("votes")).alias("p")).checkpoint()
    votes = sets.select("group", "set", "items", F.inline("votes")).alias("v")

    def judged(rates: DataFrame) -> DataFrame:
        said = F.when(F.col("yes"), F.col("hit") / F.col("false_yes")).otherwise((1 - F.col("hit")) / (1 - F.col("false_yes")))
        met = votes.join(rates.alias("r"), (F.col("v.group") == F.col("r.group")) & F.col("v.rater").eqNullSafe(F.col("r.rater")))
        return met.groupBy("v.group", "set").agg(
            F.first("items").alias("items"), F.collect_list(F.struct("v.rater", "yes")).alias("votes"), (1 / (1 + F.exp(-F.sum(F.log(said))))).alias("p"))

    rates = _rates(sets)
    for done in range(1, rounds):
        rates = _rates(judged(rates))  # each round reads the last one once, so the plan grows by a fixed piece
        if done % _STRIDE == 0:
            rates = rates.checkpoint()
    rates = rates.checkpoint()
    sets = judged(rates)
    found = items.join(sets.select("set", "p"), "set").select("group", "item", F.size("votes").cast("long").alias("n_raters"), F.col("p").alias("p_yes"))
    return found, rates.where("rater is not null").select("group", "rater", F.col("hit").alias("hit_rate"), F.col("false_yes").alias("false_yes_rate"))

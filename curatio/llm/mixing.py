"""Mix sources to target weights along a training curriculum.

Each source has a weight that drifts linearly over training. Integrated over the
whole run it gives the words the source must supply; integrated up to time t it
gives the demand so far. Every document stands at a fixed offset in its source's
supply, and inverting the cumulative demand at that offset gives the document's
position in training. A source that must supply more than it has is read again
from its start. Sorting by position yields the training order.

Offsets come from sums per (source, bucket) and a running sum within each
bucket, so a source holding most of the corpus is still spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curatio.llm.columns import restored, whole_row

#: Groups that each source's documents are dealt into for the running sums.
BUCKETS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], drifts: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Words each source must supply: (source, source_size, target, drift).

    ``sizes`` has one row (source, source_size) per source. Sources in code-point
    order, null last, take ``weights`` and ``drifts`` in turn. The targets add up to
    ``share`` of all words, but none exceeds ``repeats`` times its source; what such a
    source cannot supply is shared among the others by weight.
    """
    in_turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    nth = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), (in_turn % len(values) + 1).cast("int"))
    known = sizes.select("source", "source_size", nth(weights).alias("weight"), nth(drifts).alias("drift")).withColumn(
        "most", F.col("source_size") * float(repeats)
    )
    # Sources run dry in the order of most / weight; the level is what a unit of weight gets.
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levelled = known.withColumn("level", level).withColumn("dry", F.col("most") <= F.col("level") * F.col("weight"))
    shared = F.max(F.when(~F.col("dry"), F.col("level"))).over(everything)
    target = F.when(F.col("dry"), F.col("most")).otherwise(F.least("most", F.col("weight") * shared))
    return levelled.select("source", "source_size", target.alias("target"), "drift")


def _time_of(share_done: Column, drift: Column) -> Column:
    """Time at which ``share_done`` of a demand with weight 1 + drift * (2t - 1) is reached."""
    start = 1 - drift
    root = start + F.sqrt(start * start + 4 * drift * share_done)
    return F.when(root > 0, 2 * share_done / root).otherwise(F.lit(0.0))


def mix(
    docs: DataFrame,
    size: Column | str,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    drifts: Sequence[float] = (0.5, -0.5, 0.0),
    share: float = 1.5,
    repeats: int = 2,
) -> DataFrame:
    """Plan the mix: every document with the words it supplies and when.

    Adds source_size and target (its source's words, available and wanted), taken
    (words the mix takes from the document, repeats counted) and positions (training
    times in [0, 1), one per copy, empty if the document is left out). Documents are
    taken whole: the one that straddles a source's target is taken if more than half
    of it is wanted. ``drifts`` lie in [-1, 1]: above 0 a source grows over training.

    Null ids and sources are values like any other. A null size counts as 0. A source
    without words supplies nothing. Repeated rows are separate documents. An empty
    table gives an empty plan.
    """
    columns = docs.columns
    order = F.xxhash64(F.col(id_col))
    sized = docs.select(
        whole_row(docs).alias("doc"),
        F.col(source_col).alias("source"),
        F.coalesce(F.col(size) if isinstance(size, str) else size, F.lit(0)).cast("long").alias("size"),
        order.alias("order"),
        F.pmod(order, F.lit(BUCKETS)).alias("bucket"),
    )
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, drifts, share, repeats)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    plan = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("plan_source"), F.col("bucket").alias("plan_bucket"), "start", "source_size", "target", "drift"
    )
    within = Window.partitionBy("source", "bucket").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sized.withColumn("until", F.sum("size").over(within))
        .join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("bucket") == F.col("plan_bucket")))
        .withColumn("offset", F.col("start") + F.col("until") - F.col("size"))
    )
    passes = F.ceil((F.col("target") - F.col("offset") - F.col("size") / 2) / F.col("source_size"))
    copies = F.when(F.col("source_size") > 0, F.greatest(F.lit(0), F.least(F.lit(repeats), passes))).otherwise(F.lit(0)).cast("int")
    times = F.transform(
        F.sequence(F.lit(0), F.col("copies") - 1),
        lambda n: _time_of(F.least(F.lit(1.0), (n * F.col("source_size") + F.col("offset")) / F.col("target")), F.col("drift")),
    )
    planned = placed.withColumn("copies", copies).withColumn(
        "positions", F.when(F.col("copies") > 0, times).otherwise(F.array().cast("array<double>"))
    )
    return restored(planned, "doc", columns, "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "positions")


def in_training_order(plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per copy that the plan of :func:`mix` takes, sorted by training position."""
    return plan.withColumn("position", F.explode("positions")).drop("positions").orderBy("position", id_col)

"""Deal documents to shards on a consistent-hash ring with bounded loads.

Every shard owns virtual nodes on a ring of cells, and a document belongs to the
first virtual node clockwise of its key's hash. No shard may hold more than its
room. The documents that a full shard cannot keep continue clockwise to the next
cells whose shard has room left. The rooms add up to the number of documents and
differ by one at most, so shard sizes do too, and only overflowing documents leave
their home shard.

The ring has a fixed number of cells. All decisions are made on the counts per
cell, a table of at most that many rows; documents are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curatio.llm.columns import restored, whole_row
from curatio.session import checkpoint_dir

#: Cells of the ring, and virtual nodes of each shard on it.
CELLS = 1 << 14
VIRTUAL_NODES = 64


def ring(spark: SparkSession, shards: int) -> DataFrame:
    """(cell, home): the shard whose virtual node comes first clockwise from each cell."""
    nodes = spark.range(shards * VIRTUAL_NODES).select(
        F.pmod(F.xxhash64(F.lit("virtual node"), F.col("id")), F.lit(CELLS)).alias("cell"), F.floor(F.col("id") / VIRTUAL_NODES).cast("int").alias("shard")
    ).groupBy("cell").agg(F.min("shard").alias("shard"))
    # The next node clockwise is the last one met when the cells are walked backwards.
    backwards = Window.orderBy(F.desc("cell"))
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.min(F.when(F.col("shard").isNotNull(), F.struct("cell", "shard"))).over(whole)["shard"]
    return spark.range(CELLS).select(F.col("id").alias("cell")).join(nodes, "cell", "left").select(
        "cell", F.coalesce(F.last("shard", ignorenulls=True).over(backwards), first).alias("home")
    )


def _part(total, upto, size, of):
    """Whole part of ``total`` that falls to the last ``size`` of ``upto`` out of ``of`` equal units."""
    floor = lambda x: F.floor(total.cast("decimal(20,0)") * x / of).cast("long")
    return F.when(of > 0, floor(upto) - floor(upto - size)).otherwise(F.lit(0))


def stretches(counts: DataFrame, shards: int) -> DataFrame:
    """Which documents of each cell go to which shard: (cell, from_rank, to_rank, shard, base).

    ``counts`` has (cell, n). The documents of a cell ranked from_rank up to, but
    without, to_rank go to ``shard`` and take its slots from ``base`` on.
    """
    checkpoint_dir(counts.sparkSession)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own, own_upto = Window.partitionBy("home"), Window.partitionBy("home").orderBy("cell")
    cells = (
        ring(counts.sparkSession, shards).join(counts, "cell", "left").fillna(0, ["n"])
        .withColumn("all", F.sum("n").over(whole))
        .withColumn("room", F.floor(F.col("all") / shards) + (F.col("home") < F.col("all") % shards).cast("int"))
        .withColumn("demand", F.sum("n").over(own)).withColumn("upto", F.sum("n").over(own_upto))
        .withColumn("nth", F.row_number().over(own_upto)).withColumn("of", F.count("*").over(own))
        .withColumn("kept", F.when(F.col("demand") <= F.col("room"), F.col("n")).otherwise(
            _part(F.col("room"), F.col("upto"), F.col("n"), F.col("demand"))))
        .withColumn("over", F.col("n") - F.col("kept"))
        .withColumn("free", _part(F.greatest(F.col("room") - F.col("demand"), F.lit(0)), F.col("nth"), F.lit(1), F.col("of")))
    )
    # Start the walk where no overflow is under way: behind the lowest running balance.
    balance = cells.withColumn("balance", F.sum(F.col("over") - F.col("free")).over(Window.orderBy("cell")))
    walk = balance.withColumn("start", F.min(F.struct("balance", "cell")).over(whole)["cell"]).withColumn(
        "step", F.pmod(F.col("cell") - F.col("start") - 1, F.lit(CELLS)))
    upto = Window.orderBy("step")
    walk = walk.withColumn("over_at", F.sum("over").over(upto) - F.col("over")).withColumn("free_at", F.sum("free").over(upto) - F.col("free"))
    walk = walk.checkpoint()
    # The k-th overflowing document takes the k-th free place; both lists cut the count line into stretches.
    leaving = walk.where("over > 0").select(F.col("over_at").alias("at"), F.struct("cell", "kept", "over_at").alias("leaves"), F.lit(None).cast("int").alias("takes"))
    places = walk.where("free > 0").select(F.col("free_at").alias("at"), F.lit(None).cast("struct<cell:bigint,kept:bigint,over_at:bigint>").alias("leaves"), F.col("home").alias("takes"))
    line = Window.orderBy("at")
    cuts = leaving.unionByName(places).groupBy("at").agg(F.max("leaves").alias("leaves"), F.max("takes").alias("takes")).select(
        "at", F.last("leaves", ignorenulls=True).over(line).alias("leaves"), F.last("takes", ignorenulls=True).over(line).alias("takes"),
        F.lead("at").over(line).alias("end"),
    ).crossJoin(F.broadcast(walk.agg(F.sum("over").alias("total"))))
    first = F.col("leaves.kept") + F.col("at") - F.col("leaves.over_at")
    moved = cuts.select(
        F.col("leaves.cell").alias("cell"), first.alias("from_rank"),
        (first + F.coalesce("end", "total") - F.col("at")).alias("to_rank"), F.col("takes").alias("shard"))
    stay = walk.where("kept > 0").select("cell", F.lit(0).cast("long").alias("from_rank"), F.col("kept").alias("to_rank"), F.col("home").alias("shard"))
    length = F.col("to_rank") - F.col("from_rank")
    return stay.unionByName(moved).withColumn(
        "base", F.sum(length).over(Window.partitionBy("shard").orderBy("cell", "from_rank")) - length)


def shard(docs: DataFrame, shards: int, *, id_col: str = "doc_id", order: tuple[Column, Column] | None = None) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (gapless from 0 within the shard) to every row.

    Shard sizes differ by one row at most. Null ids share one place on the ring and
    overflow from there like others. Repeated rows are dealt separately. With fewer
    rows than shards some shards stay empty; an empty table stays empty.

    With ``order`` the slots of each shard follow it: a chunk of the table and a place in
    the chunk, which together name a row. Rows are numbered chunk by chunk, so no task
    has to sort a whole shard. Without it slots follow the ring.
    """
    columns = docs.columns
    placed = [] if order is None else [order[0].alias("chunk"), order[1].alias("place")]
    key = F.xxhash64(F.lit("document"), F.col(id_col))
    cell = F.pmod(key, F.lit(CELLS))
    counts = docs.select(cell.alias("cell")).groupBy("cell").agg(F.count("*").alias("n"))
    carried = placed or [whole_row(docs).alias("doc")]
    ranked = docs.select(*carried, cell.alias("cell"), key.alias("key")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("cell").orderBy("key", *(["chunk", "place"] if placed else []))) - 1)
    plan = F.broadcast(stretches(counts, shards).withColumnRenamed("cell", "plan_cell"))
    dealt = ranked.join(plan, (F.col("cell") == F.col("plan_cell")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
    if not placed:
        return restored(dealt, "doc", columns, "shard", (F.col("base") + F.col("rank") - F.col("from_rank")).alias("slot"))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "chunk").agg(F.count("*").alias("n")).select(
        "shard", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    nth = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("place")) - 1
    slots = dealt.select("shard", "chunk", "place", nth.alias("nth")).join(starts, ["shard", "chunk"]).select(
        "chunk", "place", "shard", (F.col("start") + F.col("nth")).alias("slot"))
    return restored(docs.select(whole_row(docs).alias("doc"), *placed).join(slots, ["chunk", "place"]), "doc", columns, "shard", "slot")

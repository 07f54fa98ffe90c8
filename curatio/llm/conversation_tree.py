"""The tree of shared openings of conversations.

Every distinct sequence of first turns is a node. Identical conversations are collapsed into
one weighted sequence first, so a conversation that was copied a million times costs as much
as a single one. Sequences that are no opening of another one are the leaves.

Turns travel as 128-bit digests of everything said so far. A node that sums over its
subtree would need a row for every pair of node and ancestor; instead each node is counted by
the one sequence that it is named after, which adds up its own nodes from the deepest on
and hands the sum to its openings.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curatio.session import checkpoint_dir

#: The node of the empty sequence.
ROOT = bytes(16)


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def _openings(turns: pd.Series) -> pd.Series:
    """A digest of every opening, the empty one first."""

    def one(digests: list[bytes]) -> list[bytes]:
        found = [ROOT]
        for digest in digests:
            found.append(hashlib.blake2b(found[-1] + digest, digest_size=16).digest())
        return found

    return turns.map(one)


def prefix_tree(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes, and the node at which each conversation ends.

    ``conversations`` has one row for each ``conv_id`` with its ``turns``, an array of role and text;
    other columns are ignored. A null array is a conversation without turns, a null role or text is
    empty, and rows without conv_id are left out. Of several rows with one conv_id the first by turns
    counts. Without any conversation there is no node, not even a root.

    Nodes: ``node``; ``depth``, its number of turns; ``conv_id``, the smallest one that begins with it;
    ``parent_conv_id``, that of the node above (null for the root); ``n_convs``, conversations that begin
    with it; ``n_children``, ``n_leaves`` and ``saved_bytes``, summed over its subtree: bytes of the last
    text, once for each conversation but the first. Ends: ``conv_id`` and ``node``.
    """
    checkpoint_dir(conversations.sparkSession)
    parts = lambda t: [F.coalesce(t[c], F.lit("")) for c in ("role", "text")]
    said = F.transform(F.coalesce("turns", F.array()), lambda t: F.unhex(F.sha2(F.concat_ws(":", F.length(parts(t)[0]), *parts(t)), 256)))
    sizes = F.transform(F.coalesce("turns", F.array()), lambda t: F.octet_length(parts(t)[1]).cast("long"))
    read = conversations.where("conv_id is not null").select("conv_id", F.struct(said.alias("said"), sizes.alias("sizes")).alias("c"))
    read = read.groupBy("conv_id").agg(F.min("c").alias("c")).select("conv_id", _openings("c.said").alias("openings"), "c.sizes")
    read = read.withColumn("node", F.element_at("openings", -1)).checkpoint()

    # Identical conversations become one sequence, named after the smallest of them.
    same = read.groupBy("node").agg(F.min("conv_id").alias("sequence"), F.count(F.lit(1)).alias("weight"))
    sequences = same.join(read.select(F.col("conv_id").alias("sequence"), "openings", "sizes"), "sequence")
    proper = sequences.select(F.explode(F.slice("openings", 1, F.size("openings") - 1)).alias("node")).distinct()
    leaves = sequences.join(proper, "node", "left_anti").select("sequence", F.lit(1).alias("leaf"))
    steps = sequences.join(leaves, "sequence", "left").select(
        "sequence", "weight", F.coalesce("leaf", F.lit(0)).alias("leaf"), "sizes", F.posexplode("openings").alias("depth", "node")).select(
        "sequence", "weight", "leaf", "depth", "node", F.coalesce(F.get("sizes", F.col("depth") - 1), F.lit(0)).alias("size"))

    # Written, so that the join below gets its own exchange of the steps: that can be split where an opening is very common.
    named = steps.groupBy("node").agg(F.min("sequence").alias("conv_id"), F.sum("weight").alias("n_convs")).checkpoint()
    upwards = Window.partitionBy("sequence").orderBy(F.desc("depth"))
    own = F.col("conv_id") == F.col("sequence")
    steps = steps.join(named, "node").withColumn("own", own.cast("long")).select(
        "node", "depth", "conv_id", "n_convs", "leaf",
        F.lead("conv_id").over(upwards).alias("parent_conv_id"),
        F.coalesce(F.lag("own").over(upwards), F.lit(0)).alias("children"),
        F.sum(F.col("own") * (F.col("n_convs") - 1) * F.col("size")).over(upwards.rowsBetween(Window.unboundedPreceding, 0)).alias("saved"))
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").cast("long").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"),
        F.min("n_convs").alias("n_convs"), F.sum("children").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))
    return nodes, read.select("conv_id", "node")

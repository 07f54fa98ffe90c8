"""Approximate nearest neighbours from a neighbour graph built by NN-descent.

A first graph links vectors that fall on the same side of a few random planes. Each
round then joins every vector's neighbours with one another, as neighbours of
neighbours are likely neighbours, and keeps the nearest. A query walks the finished
graph greedily: it looks at the neighbours of the best vectors found so far until
none of them is new.

Equal vectors form one node, so a vector repeated in most rows does not fill the
graph; its rows come back at the end. Vectors travel with one byte per component. The
final order rests on double-precision distances between the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curatio.session import checkpoint_dir

#: Links per node, first groupings and their usual size, rounds of NN-descent, and links a neighbour may suggest at once.
LINKS, FIRST, GROUP, ROUNDS, SUGGEST = 24, 6, 100, 4, 5
#: Best nodes that a query keeps in view, the most steps it takes, and the nodes compared exactly at its end.
VIEW, STEPS, EXACT = 360, 12, 50


def _packed(vectors: Column) -> Column:
    """A scale as float32, then the components as signed bytes."""

    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        out = []
        for v in vectors:
            scale = np.abs(v).max() / 127
            out.append(np.float32(scale).tobytes() + np.rint(v / scale).astype(np.int8).tobytes())
        return pd.Series(out)

    return pack(vectors)


def _unpacked(packed: pa.Array) -> np.ndarray:
    raw = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(len(packed), -1)
    return raw[:, 4:].view(np.int8).astype(np.float32) * np.ascontiguousarray(raw[:, :4]).view(np.float32)


def _top(rows: DataFrame, key: str, keep: int, *order: str | Column) -> DataFrame:
    return rows.withColumn("_n", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("_n") <= keep).drop("_n")


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) without null, zero and non-finite vectors and those of an unusual length."""
    v = F.col(vector_col).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    good = rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(fine).select(F.col(id_col).alias("id"), v.alias("vector"))
    usual = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.where(F.size("vector") == (usual["size"] if usual else 0))


def _suggestions(keep: int):
    """From each group of nodes the nearest pairs that improve on a node's worst link."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["members"]
            members, bounds = groups.flatten(), np.concatenate(([0], np.cumsum(groups.value_lengths().to_numpy())))
            ids, worst = members.field("id").to_numpy(), members.field("worst").to_numpy()
            points = _unpacked(members.field("packed"))
            a, b, d = [], [], []
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                # A neighbour in both directions comes twice.
                own = start + np.unique(ids[start:end], return_index=True)[1]
                x, n = points[own], len(own)
                if n < 2:
                    continue
                square = (x * x).sum(1)
                far = np.maximum(square[:, None] + square[None, :] - 2 * (x @ x.T), 0)
                np.fill_diagonal(far, np.inf)
                near = np.argpartition(far, min(keep, n - 1) - 1, axis=1)[:, :keep]
                dist = np.take_along_axis(far, near, 1)
                row, col = np.nonzero(dist < worst[own, None])
                a.append(ids[own[row]])
                b.append(ids[own[near[row, col]]])
                d.append(dist[row, col])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b, d)], ["a", "b", "d"])

    return rows


def _improved(links: DataFrame | None, groups: DataFrame, keep: int) -> DataFrame:
    """The nearest LINKS links per node out of ``links`` and what the groups (key, id, packed, worst) suggest."""
    members = groups.groupBy("key").agg(F.collect_list(F.struct("id", "packed", "worst")).alias("members")).select("members")
    found = members.mapInArrow(_suggestions(keep), "a long, b long, d float")
    every = links.unionByName(found) if links else found
    # Dealt by node once, for both the grouping and the ranking.
    return _top(every.repartition("a").groupBy("a", "b").agg(F.min("d").alias("d")), "a", LINKS, "d", "b").checkpoint()


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """(a, b, d): up to LINKS near neighbours b of every node a, with squared distances d.

    ``nodes`` has the columns id and packed, each vector once.
    """
    count = nodes.count()
    bits = max(0, int(np.log2(max(1, count / GROUP))))

    @F.pandas_udf("array<long>")
    def sides(packed: pd.Series) -> pd.Series:
        x = _unpacked(pa.array(packed, pa.binary()))
        planes = np.random.default_rng(5).standard_normal((x.shape[1], FIRST * max(1, bits)))
        above = (x @ planes > 0).reshape(len(x), FIRST, -1)[:, :, :bits]
        return pd.Series(list(above @ (1 << np.arange(bits)) + (np.arange(FIRST) << bits)))

    placed = nodes.select("id", "packed", F.explode(sides("packed")).alias("cell"))
    # A crowded cell is dealt into groups of the usual size.
    crowd = placed.groupBy("cell").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    groups = placed.join(crowd, "cell").select(
        F.struct("cell", F.pmod(F.xxhash64("id", "cell"), F.col("parts")).alias("part")).alias("key"), "id", "packed", F.lit(float("inf")).cast("float").alias("worst"))
    links = _improved(None, groups, LINKS)
    for _ in range(ROUNDS):
        back = _top(links, "b", LINKS, "d", "a")
        around = links.select(F.col("a").alias("key"), F.col("b").alias("id")).union(back.select("b", "a"))
        worst = links.groupBy(F.col("a").alias("id")).agg(F.max("d").alias("most"), F.count("*").alias("n"))
        known = nodes.join(worst, "id", "left").select("id", "packed", F.when(F.col("n") >= LINKS, F.col("most")).otherwise(float("inf")).cast("float").alias("worst"))
        links = _improved(links, around.join(known, "id"), SUGGEST)
    return links


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Squared distances from each query to the nodes listed beside it."""
    for batch in batches:
        lists = batch["near"]
        near, owner = lists.flatten(), np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
        apart = _unpacked(near.field("packed")) - _unpacked(batch["asked"])[owner]
        yield pa.RecordBatch.from_arrays(
            [batch["query"].take(pa.array(owner)), batch["asked"].take(pa.array(owner)), near.field("id"), pa.array((apart * apart).sum(1))],
            ["query", "asked", "node", "d"])


def walk(graph: DataFrame, nodes: DataFrame, starts: DataFrame) -> DataFrame:
    """(query, node, d): the nearest nodes that a greedy walk from each query's own node finds.

    ``starts`` has one column query, ids of nodes.
    """
    packed = nodes.select(F.col("id").alias("b"), "packed")
    lists = graph.join(packed, "b").groupBy(F.col("a").alias("node")).agg(F.collect_list(F.struct(F.col("b").alias("id"), "packed")).alias("near")).checkpoint()
    asked = nodes.select(F.col("id").alias("query"), F.col("packed").alias("asked"))
    view = starts.join(asked, "query").select(
        "query", "asked", F.col("query").alias("node"), F.lit(0.0).cast("float").alias("d"), F.lit(False).alias("seen")).checkpoint()
    for _ in range(STEPS):
        fresh = view.where(~F.col("seen")).select("query", "asked", "node").join(lists, "node").select("query", "asked", "near")
        found = fresh.mapInArrow(_distances, "query long, asked binary, node long, d float").withColumn("seen", F.lit(False))
        every = view.withColumn("seen", F.lit(True)).unionByName(found).repartition("query")
        view = _top(every.groupBy("query", "asked", "node").agg(F.min("d").alias("d"), F.max("seen").alias("seen")), "query", VIEW, "d", "node").checkpoint()
        if view.where(~F.col("seen")).isEmpty():
            break
    return view.select("query", "node", "d")


def nearest(rows: DataFrame, queries: Column, *, id_col: str, vector_col: str, k: int = 10) -> DataFrame:
    """The k nearest other rows of every row for which ``queries`` holds.

    Returns query_id, rank (from 1), the neighbour's id under ``id_col`` and score, the
    Euclidean distance. Ties go to the smaller id. Ids are whole numbers. Rows with a
    null id, and vectors that are null, zero, not finite throughout or of another length
    than most, take no part. With k rows or fewer a query gets all others. Repeated rows
    count once.
    """
    checkpoint_dir(rows.sparkSession)
    marked = rows.select(F.col(id_col).cast("long").alias("_id"), F.col(vector_col).alias("_vector"), queries.alias("_asks"))
    asks = marked.where("_asks").select(F.col("_id").alias("id")).distinct()
    usable = usable_vectors(marked, "_id", "_vector").groupBy("id").agg(F.min("vector").alias("vector"))
    owners = usable.groupBy("vector").agg(F.min("id").alias("node"))
    nodes = owners.select(F.col("node").alias("id"), "vector", _packed(F.col("vector")).alias("packed")).checkpoint()
    members = usable.join(nodes.select(F.col("id").alias("node"), "vector"), "vector").select("id", "node").checkpoint()
    asking = members.join(asks, "id").select(F.col("id").alias("query_id"), F.col("node").alias("query")).checkpoint()
    packed = nodes.select("id", "packed")
    near = _top(walk(neighbour_graph(packed), packed, asking.select("query").distinct()), "query", EXACT, "d", "node")
    # A node stands for its smallest k + 1 rows, one of which may be the query itself.
    few = _top(members, "node", k + 1, "id")
    from_, to = nodes.select(F.col("id").alias("query"), F.col("vector").alias("x")), nodes.select(F.col("id").alias("node"), F.col("vector").alias("y"))
    score = F.sqrt(F.aggregate(F.zip_with("x", "y", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    rows_of = lambda ends: ends.select("query", "node", score.alias("score")).join(few, "node").select("query", "id", "score")
    answers = rows_of(near.join(from_, "query").join(to, "node")).checkpoint()
    # A vector far from all others may have no links. Queries that found too little are compared with every vector.
    full = answers.groupBy("query").count().where(F.col("count") >= min(k + 1, members.count()))
    short = asking.select("query").distinct().join(full, "query", "left_anti")
    if not short.isEmpty():
        everywhere = short.join(from_, "query").crossJoin(to).withColumn("d", score)
        answers = answers.join(short, "query", "left_anti").unionByName(rows_of(_top(everywhere, "query", k + 1, "d", "node")))
    best = _top(answers, "query", k + 1, "score", "id")
    each = asking.join(best, "query").where(F.col("query_id") != F.col("id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")

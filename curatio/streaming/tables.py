"""Keyed tables that streaming queries update batch by batch, exactly once.

A table is a folder of versions, one per micro-batch: ``v=<batch id>``. A
version is complete when Spark's ``_SUCCESS`` marker is present. Batch ``b``
always builds on the latest complete version before ``b``, so a batch replayed
after a failure rewrites the same version with the same content: together
with the query's checkpoint, no row is lost or applied twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder rather than a file; raises if there is neither."""
    fs, p, _ = _fs(spark, path)
    return fs.getFileStatus(p).isDirectory()


def versions(spark: SparkSession, path: str) -> list[int]:
    """Complete versions of the table at ``path``, ascending."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def version_path(path: str, version: int) -> str:
    return os.path.join(path, f"v={version}")


def read_latest(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The latest complete version (optionally the latest before ``before``), or an empty table."""
    vs = [v for v in versions(spark, path) if before is None or v < before]
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(path, vs[-1]))


def upsert(
    batch: DataFrame,
    batch_id: int,
    path: str,
    schema: str,
    keys: Sequence[str],
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write version ``batch_id``: the previous version with ``batch``'s keys replaced.

    With ``merge``, the previous rows of the touched keys and the batch rows are
    first combined by ``merge`` (which must return one row per key).
    """
    spark = batch.sparkSession
    prev = read_latest(spark, path, schema, before=batch_id)
    cols = prev.columns
    incoming = batch.select(*cols)
    if merge is not None:
        touched = prev.join(incoming.select(*keys).distinct(), list(keys), "left_semi")
        incoming = merge(touched.unionByName(incoming)).select(*cols)
    kept = prev.join(incoming.select(*keys).distinct(), list(keys), "left_anti")
    kept.unionByName(incoming).write.mode("overwrite").parquet(version_path(path, batch_id))


def run_available(query_builder, checkpoint: str):
    """Start a streaming write that processes everything available now, and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q

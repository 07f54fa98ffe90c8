"""Delete byte passages that already stand earlier in the corpus.

A byte goes if a string of ``length`` bytes that covers it also starts earlier. Every
such string is represented by its anchor, the short string in it whose hash is
smallest; equal strings have equal anchors at equal places. Consecutive strings that
share an anchor travel as one stretch, so a document sends about one row for 40 bytes.

1. Stretches meet by anchor. Of equal ones, the first in corpus order stays and the
   others are copies whole. Anchors that occur once are dropped there.
2. First stretches that share an anchor but differ, as at the edge of a copied
   passage, meet again with their bytes and are compared string by string.

Both comparisons sort their rows, so a passage that most documents share spills to
disk instead of filling a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curatio.llm.columns import restored, text_key, whole_row
from curatio.session import new_run_dir

#: Bytes in an anchor, and bytes of text that are hashed at a time.
ANCHOR = 20
CHUNK = 1 << 20


class _Hasher:
    """Polynomial hashes of any substring of a chunk, modulo 2**64 over random byte values."""

    def __init__(self, seed: int, size: int):
        chance = np.random.default_rng(seed)
        self.values = chance.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + chance.integers(0, 2, 256, dtype=np.uint64)
        base = int(chance.integers(1 << 61, 1 << 62)) * 8 + 5
        powers = lambda x: np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(size, x % (1 << 64), np.uint64))))
        self.up, self.down = powers(base), powers(pow(base, -1, 1 << 64))

    def load(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]


def _chunks(texts: list[bytes | None], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts as pieces (text number, offset, bytes) in groups of at most CHUNK bytes; long texts overlap by length - 1."""
    group, size = [], 0
    for number, text in enumerate(texts):
        for at in range(0, max(1, len(text or b"") - length + 1), CHUNK - length + 1):
            piece = (text or b"")[at : at + CHUNK]
            if len(piece) < length:
                continue
            if size + len(piece) > CHUNK:
                yield group
                group, size = [], 0
            group.append((number, at, piece))
            size += len(piece)
    if group:
        yield group


def _joined(pieces: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The pieces' bytes in one array, and where each piece starts."""
    starts = np.cumsum([0, *(len(p[2]) for p in pieces)])
    return np.frombuffer(b"".join(p[2] for p in pieces), np.uint8), starts


def stretches(pieces: list[tuple[int, int, bytes]], length: int, hasher: _Hasher) -> tuple[np.ndarray, ...]:
    """Per stretch: text number, first string's offset, number of strings, hash of the anchor and of all its bytes."""
    data, starts = _joined(pieces)
    hasher.load(data)
    at = np.arange(len(data) - ANCHOR + 1)
    anchors = hasher(at, at + ANCHOR)
    # Ordered by hash, then place: the smallest value in a string names its leftmost smallest anchor.
    low = anchors * np.uint64(0x9E3779B97F4A7C15)
    low ^= low >> np.uint64(31)
    low = (low & ~np.uint64(CHUNK - 1)) | at.astype(np.uint64)
    width, reach = length - ANCHOR + 1, 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    if width > reach:
        low = np.minimum(low[: len(low) - (width - reach)], low[width - reach :])
    inside = np.ones(len(low), bool)
    for end in starts[1:-1]:
        inside[end - length + 1 : end] = False
    first = np.flatnonzero(inside)
    anchor = (low[first] & np.uint64(CHUNK - 1)).astype(np.int64)
    cuts = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(first) != 1)) + 1
    begin = first[np.concatenate(([0], cuts))]
    last = first[np.concatenate((cuts - 1, [len(first) - 1]))]
    piece = np.searchsorted(starts, begin, "right") - 1
    offset = begin - starts[piece] + np.array([p[1] for p in pieces])[piece]
    return np.array([p[0] for p in pieces])[piece], offset, last - begin + 1, anchors[anchor[np.concatenate(([0], cuts))]], hasher(begin, last + length)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _stretch_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher(1, CHUNK)
        for batch in batches:
            for pieces in _chunks(batch["data"].to_pylist(), length):
                text, offset, count, anchor, whole = stretches(pieces, length, hasher)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(text)), pa.array(offset), pa.array(count.astype(np.int32)), _signed(anchor), _signed(whole)],
                    ["id", "at", "n", "anchor", "whole"])

    return rows


def _open_rows(length: int):
    """The bytes of the stretches listed beside each text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["open"]
            owner, spans = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy()), lists.flatten()
            at, n, texts = spans.field("at").to_numpy(), spans.field("n").to_numpy(), batch["data"].to_pylist()
            data = [texts[o][a : a + m + length - 1] for o, a, m in zip(owner, at, n, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(owner)), spans.field("at"), spans.field("n"), spans.field("anchor"), pa.array(data, pa.binary())],
                ["id", "at", "n", "anchor", "data"])

    return rows


def _later_strings(stretches: DataFrame, length: int) -> DataFrame:
    """(id, at, n): runs of strings in ``stretches`` (id, at, n, anchor, data) that stand in an earlier one with the same anchor."""
    string = F.substring("data", F.col("i") + 1, F.lit(length))
    # Dealt by anchor once: equal strings have equal anchors, and the strings of a stretch stay together.
    strings = stretches.repartition("anchor").select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i")).select(
        "id", "at", "anchor", "i", F.xxhash64(string).alias("a"), F.xxhash64(F.lit(1), string).alias("b"))
    place = F.rank().over(Window.partitionBy("a", "b", "anchor").orderBy("id", F.col("at") + F.col("i")))
    later = strings.withColumn("place", place).where("place > 1")
    runs = later.groupBy("anchor", "id", "at").agg(F.sort_array(F.collect_set("i")).alias("all"))
    begin = F.filter("all", lambda x, i: (i == 0) | (F.get("all", i - 1) != x - 1))
    end = F.filter("all", lambda x, i: F.coalesce(F.get("all", i + 1), F.lit(-1)) != x + 1)
    run = F.explode(F.arrays_zip(begin.alias("begin"), end.alias("end"))).alias("run")
    return runs.select("id", "at", run).select("id", (F.col("at") + F.col("run.begin")).alias("at"), (F.col("run.end") - F.col("run.begin") + 1).alias("n"))


def repeated_strings(texts: DataFrame, length: int) -> DataFrame:
    """(id, at, n): from offset ``at`` on, n consecutive strings of ``length`` bytes stand earlier too.

    ``texts`` has the columns id and data, the text's bytes, and may have more.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    found = texts.select("id", "data").mapInArrow(_stretch_rows(length), f"id {id_type}, at long, n int, anchor long, whole long")
    alike = Window.partitionBy("anchor")
    placed = found.repartition("anchor").withColumn("place", F.rank().over(Window.partitionBy("anchor", "whole").orderBy("id", "at")))
    shared = placed.withColumn("several", F.min("whole").over(alike) != F.max("whole").over(alike)).where("place > 1 or several")
    path = new_run_dir(texts.sparkSession, "passages")
    shared.select("id", "at", "n", F.when(F.col("place") == 1, F.col("anchor")).alias("anchor")).write.parquet(path)
    shared = texts.sparkSession.read.parquet(path)
    copies = shared.where("anchor is null").select("id", "at", "n")
    open_ = shared.where("anchor is not null").groupBy(F.col("id").alias("open_id")).agg(F.collect_set(F.struct("at", "n", "anchor")).alias("open"))
    # All columns go along, so that Spark can use the shuffled texts again where the caller joins them by id.
    stretches = texts.join(open_, F.col("id").eqNullSafe(F.col("open_id"))).mapInArrow(
        _open_rows(length), f"id {id_type}, at long, n int, anchor long, data binary")
    return copies.unionByName(_later_strings(stretches, length))


def remove_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Delete every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a row with a smaller id, or further left in the same text. Strings
    never cross texts and are judged on the input, not on what is left. The text column
    is replaced by kept, the remaining UTF-8 bytes; n_bytes, n_removed and n_spans (the
    maximal runs deleted) are added.

    A null text counts as empty. Shorter texts stay whole. Null ids come first. Of rows that share
    an id, null or not, those with the same text count as one, and others follow each other in a fixed order.
    """
    columns = [c for c in docs.columns if c.lower() != text_col.lower()]
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rest = whole_row(docs.select(*[F.col(f"`{c}`") for c in columns]))
    texts = docs.select(text_key(id_col, text_col).alias("id"), data.alias("data"), rest.alias("doc"))
    found = repeated_strings(texts, length)
    spans = found.groupBy(F.col("id").alias("found_id")).agg(F.collect_list(F.struct("at", "n")).alias("found"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, found, strict=True):
            if spans is None or not len(spans):
                rows.append((bytes(text), 0, 0))
                continue
            edges = np.zeros(len(text) + 1, np.int64)
            begin = np.minimum([s["at"] for s in spans], len(text))
            end = np.minimum([s["at"] + s["n"] + length - 1 for s in spans], len(text))
            np.add.at(edges, begin, 1)
            np.add.at(edges, end, -1)
            gone = np.cumsum(edges[:-1]) > 0
            rows.append((np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), int(gone[:1].sum() + (np.diff(gone.astype(np.int8)) == 1).sum())))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    joined = texts.join(spans, F.col("id").eqNullSafe(F.col("found_id")), "left")
    done = joined.select("doc", F.octet_length("data").cast("long").alias("n_bytes"), cut("data", "found").alias("cut"))
    return restored(done, "doc", columns, "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept")

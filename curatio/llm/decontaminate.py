"""Find benchmark passages in a corpus by Wu-Manber multi-pattern search over words.

A benchmark item is cut into windows of consecutive words, the patterns. For every
pair of adjacent words, the shift table holds how far the search may jump when it
sees that pair at the end of a possible match: the distance from the pair's last
place in any pattern to that pattern's end, or nearly a whole window for a pair that
no pattern holds. Only where the jump is zero does a bucket of patterns with that
ending exist, and its patterns are compared word by word.

Patterns go to the tasks in blocks of bounded size. Each block takes one pass over all
documents and adds its spans to those found before; between two passes the documents
are written to the shared checkpoint folder. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.llm.columns import restored, whole_row
from curatio.session import checkpoint_dir

#: Bytes of benchmark text whose patterns a task holds at a time.
BLOCK_BYTES = 4 << 20

#: Bytes that belong to words (digits, letters, all of non-ASCII) stay, A to Z are lower-cased, others part words.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of digits, letters and non-ASCII characters. Null has none."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() if text else []


class PatternTable:
    """Patterns of one length: their shift table, and buckets of places by ending."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list[tuple[list[bytes], int, str | None]]] = {}

    def add(self, seq: list[bytes], start: int, item: str | None) -> None:
        """Add the pattern that starts at word ``start`` of an item."""
        for end in range(self.block, self.length + 1):
            pair = tuple(seq[start + end - self.block : start + end])
            self.shift[pair] = min(self.shift.get(pair, self.length), self.length - end)
        self.ending.setdefault(pair, []).append((seq, start, item))

    def search(self, text: list[bytes], spans: list[tuple[int, int]], items: set[str]) -> None:
        """Add the (first word, end) of every occurrence to ``spans`` and its items to ``items``."""
        length, block, shift = self.length, self.block, self.shift.get
        jump, end, last = length - block + 1, length, len(text)
        while end <= last:
            pair = tuple(text[end - block : end])
            step = shift(pair, jump)
            if not step:
                here, step = text[end - length : end], 1
                for seq, start, item in self.ending[pair]:
                    if seq[start : start + length] == here:
                        spans.append((end - length, end))
                        if item is not None:
                            items.add(item)
            end += step


def pattern_tables(items: list[tuple[str | None, str]], window: int) -> list[PatternTable]:
    """One table per pattern length. An item of fewer words than ``window``, but not none, is one pattern."""
    tables: dict[int, PatternTable] = {}
    for item, text in items:
        seq = words(text)
        length = min(window, len(seq))
        for start in range(len(seq) - length + 1 if seq else 0):
            tables.setdefault(length, PatternTable(length)).add(seq, start, item)
    return list(tables.values())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark in blocks of about BLOCK_BYTES, each small enough for one task's memory."""
    items = benchmark.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // BLOCK_BYTES))
    for part in range(parts):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toLocalIterator()]


_FOUND = "n_words long, spans array<struct<first: int, end: int>>, items array<string>"


def _search(tables):
    """A column function that adds the block's spans and items to those found so far."""

    @F.pandas_udf(_FOUND)
    def search(texts: pd.Series, found: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, spans, items in zip(texts, found["spans"], found["items"], strict=True):
            seq = words(text)
            here, ids = [(s["first"], s["end"]) for s in spans], set(items)
            for table in tables.value:
                table.search(seq, here, ids)
            rows.append((len(seq), [{"first": a, "end": b} for a, b in merged(here)], sorted(ids)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 13
) -> DataFrame:
    """Add how much of each document the benchmark's passages cover.

    n_words counts the document's words, n_hit those inside any occurrence of a
    window, items lists the ids of the items with occurring windows, sorted as
    strings. contaminated is true if at least one word in twenty is hit.

    A null or empty text has no words and is clean. Items without words match nothing;
    an item without an id covers words but is not listed. Repeated rows are judged
    separately, and an empty benchmark leaves every document clean.
    """
    context, columns = docs.sparkSession.sparkContext, docs.columns
    nothing = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<first: int, end: int>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    searched = docs.select(whole_row(docs).alias("doc"), nothing.alias("found"))
    checkpoint_dir(docs.sparkSession)
    for n, block in enumerate(_blocks(benchmark, item_col, item_text_col)):
        if n:
            searched = searched.checkpoint()
        search = _search(context.broadcast(pattern_tables(block, window)))
        searched = searched.select("doc", search(F.col("doc").getField(text_col), "found").alias("found"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    counted = searched.select("doc", "found.n_words", hit.alias("n_hit"), "found.items")
    return restored(counted, "doc", columns, "n_words", "n_hit", "items", ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))

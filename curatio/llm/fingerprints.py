"""Group near-copies of documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in few bits also have similar bit counts in every
segment: the Manhattan distance between their vectors of segment counts never
exceeds the number of differing bits. The vectors are points of a small grid, so the
range join puts every fingerprint into its own grid cell and the cells around it.
Fingerprints that share a cell are compared exactly. Links are followed to groups by
connected components over distinct fingerprints; copies never form pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.llm.columns import restored, whole_row
from curatio.operators.graph import connected_components
from curatio.session import checkpoint_dir

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Shingles whose bits are counted at a time.
_CHUNK = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of the text's word shingles; 0 without words.

    A to Z are lower-cased; words are parted by white space. A bit is set if it is set
    in more than half of the shingles' hashes, repeats included.
    """
    parts = text.encode("utf-8", "surrogatepass").translate(_LOWER).split() if text else []
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(w) + 1 for w in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(parts))
    digest = xxhash.xxh64_intdigest
    counts, total = np.zeros(64, np.int64), len(parts) - width + 1
    for at in range(0, total, _CHUNK):
        spans = zip(starts[at : min(at + _CHUNK, total)].tolist(), ends[at + width - 1 : at + width - 1 + _CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return hashed(text)


def segment_counts(fp: Column) -> Column:
    """Set bits in each of the 16 four-bit segments, packed four bits each into one integer."""
    bits = [F.shiftrightunsigned(fp, n).bitwiseAND(F.lit(0x1111111111111111)) for n in range(4)]
    return bits[0] + bits[1] + bits[2] + bits[3]


def _around(cell: Column) -> Column:
    """The cell and its grid neighbours: one segment holds one bit more or less."""
    steps = []
    for n in range(0, 64, 4):
        count = F.shiftrightunsigned(cell, n).bitwiseAND(F.lit(15))
        put = lambda new: cell.bitwiseXOR(F.shiftleft(count.bitwiseXOR(new), n))
        steps += [F.when(count < 4, put(count + 1)), F.when(count > 0, put(count - 1))]
    return F.array_compact(F.array(cell, *steps))


def close_pairs(fps: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): all pairs of distinct fingerprints, a < b, that differ in at most ``max_bits`` bits.

    ``fps`` has one column fp without repeats.
    """
    cells = fps.withColumn("cell", F.array(segment_counts(F.col("fp"))))
    # Points at most max_bits apart share a cell within half that distance of both.
    for _ in range((max_bits + 1) // 2):
        cells = cells.withColumn("cell", F.array_distinct(F.flatten(F.transform("cell", _around))))
    cells = cells.select("fp", F.explode("cell").alias("cell"))
    a, b = cells.withColumnRenamed("fp", "a"), cells.withColumnRenamed("fp", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return a.join(b, "cell").where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def _linked_groups(fps: DataFrame, max_bits: int) -> DataFrame:
    """``fps``, one row per fingerprint fp, with its group: the smallest fingerprint reachable over links."""
    links = close_pairs(fps.select("fp"), max_bits).checkpoint()
    linked = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    groups = connected_components(linked, links).withColumnsRenamed({"node": "fp", "component": "group"})
    return fps.join(groups.hint("merge"), "fp", "left").withColumn("group", F.coalesce("group", "fp"))


def near_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: its id, fingerprint and component_id, the smallest id reachable over links.

    Null and empty texts have fingerprint 0 and are linked like any others. Repeated
    rows give repeated results. Rows with a null id get a group but never name one; a
    group of such rows alone has a null component_id.
    """
    checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(id_col), fingerprint(F.col(text_col), shingle).alias("fingerprint")).checkpoint()
    firsts = marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(id_col).alias("first"))
    grouped = _linked_groups(firsts, max_bits)
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    labels = grouped.join(smallest.hint("merge"), "group").select("fp", "component_id")
    return marked.join(labels.hint("merge"), F.col("fingerprint") == F.col("fp")).drop("fp")


def keep_one_per_group(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The document with the smallest id of each group of near-copies, with all its columns.

    Ids may be null or repeated: groups are made of texts, and exactly one row of each
    stays. Null ids come last; among equal ids a hash of the text decides.
    """
    checkpoint_dir(docs.sparkSession)
    columns, own_id, text = docs.columns, F.col(id_col), F.col(text_col)
    # Two hashes of id and text name a row; rows that agree in both are copies, of which any may stay.
    names = [F.xxhash64(F.lit(n), own_id.isNull(), own_id, text.isNull(), text).alias(c) for n, c in ((1, "a"), (2, "b"))]
    marked = docs.select(own_id.alias("id"), *names, fingerprint(text, shingle).alias("fp"))
    firsts = marked.groupBy("fp").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "a", "b")).alias("first")).checkpoint()
    kept = _linked_groups(firsts, max_bits).groupBy("group").agg(F.min("first").alias("first")).select("first.a", "first.b")
    rows = docs.select(whole_row(docs).alias("doc"), *names).join(kept, ["a", "b"], "left_semi").dropDuplicates(["a", "b"])
    return restored(rows, "doc", columns)

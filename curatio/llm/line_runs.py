"""Delete runs of lines that already stand earlier in the corpus.

The lines of a document are a sequence of line ids. Prefix doubling names every
run of 2, 4, ... lines that starts at a line: the name of a run of 2n lines is made
of the names of its two halves, which is what gives a suffix its rank among all
suffixes at that depth. Once runs reach the wanted length, suffixes with equal names
are the intervals whose longest common prefix is at least that long. In each interval
the first run in corpus order stays and the others are copies. Copies that overlap
or touch join into maximal repeated runs. A long line is a run by itself.

Only names travel, each 128 bits wide, so a run shared by most documents is reduced
to its first place before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.llm.columns import restored, text_key, whole_row, word_count


def _name(*parts: Column) -> Column:
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b"))


def _double(names: Column, length: int) -> Column:
    """Names of runs of twice ``length`` lines from the names of runs of ``length`` lines."""
    runs = F.greatest(F.size(names) - length, F.lit(0))
    return F.zip_with(F.slice(names, 1, runs), F.slice(names, length + 1, runs), lambda x, y: _name(x["a"], x["b"], y["a"], y["b"]))


def copied_lines(docs: DataFrame, *, id_col: str, text_col: str, doublings: int, long_line: int) -> DataFrame:
    """(id, copied): for each distinct pair of id and text the lines, from 0, in copied runs of 2 ** doublings lines or of one line over ``long_line`` words."""
    lines = F.split(F.col(text_col), "\n")
    # Words are counted only in lines with room for that many.
    is_long = lambda line: (F.length(line) > 2 * long_line) & (word_count(line) > long_line)
    names = F.transform(lines, lambda line: _name(F.trim(line)))
    alone = F.filter(F.transform(lines, lambda line, i: F.when(is_long(line), F.struct(
        i.alias("line"), F.lit(1).alias("length"), _name(F.trim(line)).alias("name")))), lambda run: run.isNotNull())
    runs = docs.select(text_key(id_col, text_col).alias("id"), names.alias("names"), alone.alias("alone"))
    for n in range(doublings):
        runs = runs.select("id", _double(F.col("names"), 1 << n).alias("names"), "alone")
    together = F.transform("names", lambda name, i: F.struct(i.alias("line"), F.lit(1 << doublings).alias("length"), name.alias("name")))
    places = runs.select("id", F.explode(F.concat(together, "alone")).alias("run")).select(
        "id", "run.line", "run.length", "run.name.a", "run.name.b")
    firsts = places.groupBy("a", "b").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = places.join(firsts, ["a", "b"]).where(~F.struct("id", "line").eqNullSafe(F.col("first")))
    covered = F.flatten(F.collect_set(F.sequence("line", F.col("line") + F.col("length") - 1)))
    return copies.groupBy("id").agg(F.array_sort(F.array_distinct(covered)).alias("copied"))


def remove_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", doublings: int = 1, long_line: int = 50) -> DataFrame:
    """Delete every line covered by a run of 2 ** doublings lines, or of one line over ``long_line`` words, that also stands earlier.

    Earlier means in a row with a smaller id, or further up in the same text. Lines are
    compared without outer blanks. Runs are judged on the input, not on what is left.
    The text column keeps the other lines; n_lines, n_removed and removed_runs (the
    maximal runs deleted, as first line from 0 and length) are added.

    A null text stays null and has no lines; an empty text is one empty line. Texts
    with fewer lines than a run lose only long lines. Null ids come first. Of rows that share an
    id, null or not, those with the same text count as one, and others follow each other in a fixed order.
    """
    columns = docs.columns
    found = copied_lines(docs, id_col=id_col, text_col=text_col, doublings=doublings, long_line=long_line)
    joined = docs.select(whole_row(docs).alias("doc"), text_key(id_col, text_col).alias("own_id")).join(found, F.col("own_id") == F.col("id"), "left")
    # Neighbouring lines make one stretch, from the first to the last of them.
    copied = F.coalesce("copied", F.array().cast("array<int>"))
    opens = F.filter(copied, lambda x, i: (i == 0) | (x - F.get(copied, i - 1) > 1))
    closes = F.filter(copied, lambda x, i: (i == F.size(copied) - 1) | (F.get(copied, i + 1) - x > 1))
    spans = F.zip_with(opens, closes, lambda a, b: F.struct(a.alias("line"), (b - a + 1).alias("length")))
    lines = F.split(F.col("doc").getField(text_col), "\n")
    spanned = joined.select("doc", lines.alias("lines"), spans.alias("removed_runs"))
    # What stays is the gaps between the deleted runs.
    edges = F.concat(F.array(F.struct(F.lit(0).alias("line"), F.lit(0).alias("length"))), F.col("removed_runs"))
    after = lambda i: F.coalesce(F.get(F.col("removed_runs"), i)["line"], F.size("lines"))
    gaps = F.transform(edges, lambda run, i: F.slice(F.col("lines"), run["line"] + run["length"] + 1, after(i) - run["line"] - run["length"]))
    removed = F.aggregate("removed_runs", F.lit(0), lambda n, run: n + run["length"])
    text = F.when(F.size("removed_runs") == 0, F.col("doc").getField(text_col)).otherwise(F.array_join(F.flatten(gaps), "\n"))
    return restored(
        spanned, "doc", columns, text.alias(text_col), F.greatest(F.size("lines"), F.lit(0)).alias("n_lines"),
        removed.alias("n_removed"), "removed_runs")

"""Search exports in tagged text form, the one that carries abstracts.

Each value is a line: a tag padded to four characters, a hyphen and a space, then the
value. Lines indented by six spaces continue it. An empty line ends a record, so
records are what the scan splits files at, and one large file feeds many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.functions.text import blank_to_null, strip_ws

#: Tags of the values that a record keeps at most once.
TAGS = {"PMID": "pmid", "TI": "title", "DP": "publication_year", "AID": "doi", "AB": "abstract"}
AUTHOR_TAG = "AU"
RECORD_END = "\n\n"
CONTINUED = "\n      "


def one_line(text: str | Column) -> Column:
    """Text with each run of white space as one space and none outside; null if nothing is left."""
    return blank_to_null(strip_ws(F.regexp_replace(text, r"\s+", " ")))


def read_tagged_exports(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the files below ``path``, in one folder ``search=<name>`` per search.

    A missing tag gives null, no author an empty list. If a tag that belongs once to a
    record is repeated, its first value counts.
    """
    records = spark.read.schema("value string, search string").option("lineSep", RECORD_END).text(path)
    lines = F.split(F.replace("value", F.lit(CONTINUED), F.lit(" ")), "\n")
    tagged = records.where(strip_ws("value") != "").select("search", lines.alias("lines"))

    def values(tag: str) -> Column:
        start = f"{tag:<4}- "
        return F.transform(F.filter("lines", lambda x: x.startswith(start)), lambda x: one_line(F.substr(x, F.lit(len(start) + 1))))

    found = {ours: F.get(values(tag), F.lit(0)) for tag, ours in TAGS.items()}
    found["doi"] = F.regexp_replace(found["doi"], r" \[doi\]\z", "")
    return tagged.select(
        found["pmid"].alias("pmid"), found["title"].alias("title"), values(AUTHOR_TAG).alias("authors"),
        *[found[c].alias(c) for c in ("publication_year", "doi", "abstract")], "search")

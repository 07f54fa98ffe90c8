"""Find the search record of each entry of a printed bibliography.

Printed entries carry no identifier, and a name, number or year may be missing or mistyped.
They are linked by what they say about authors, journal, year, volume and page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.functions.text import blank_to_null
from curatio.operators import linkage
from curatio.plans.literature import author_list, year_value

#: What a printed entry says, and how it is compared.
FIELDS = {"family_1": "text", "family_2": "text", "journal": "text", "year": "number", "volume": "text", "first_page": "text"}
#: Entry and record are compared if three of these agree. Few papers share even the least telling three: journal, year and volume.
KEYS = ["family_1", "journal", "year", "volume", "first_page"]


def family_name(name: Column) -> Column:
    """The letters before a name's last space, or of the whole name if it has none; null without any."""
    return blank_to_null(F.regexp_replace(F.regexp_replace(name, r" [^ ]*\z", ""), r"\P{L}", ""))


def citation_fields(hits: DataFrame) -> DataFrame:
    """One row per paper with the fields of a printed entry, null where the record lacks one."""
    row = hits.groupBy("pmid").agg(*[F.min(blank_to_null(c)).alias(c) for c in ("authors", "journal", "publication_year", "citation")])
    authors = F.array_distinct(author_list("authors"))
    part = lambda pattern: blank_to_null(F.regexp_extract("citation", pattern, 1))
    return row.select(
        "pmid", *[family_name(F.get(authors, F.lit(i))).alias(f"family_{i + 1}") for i in range(2)],
        "journal", year_value("publication_year").alias("year"),
        part(r"([0-9]+)\(").alias("volume"), part(r"\):([0-9]+)").alias("first_page"))


def link_entries(entries: DataFrame, records: DataFrame) -> DataFrame:
    """(entry, pmid, probability) for every printed entry; pmid and probability are null without a likely record.

    ``entries`` has a column entry and the FIELDS, ``records`` a column pmid and the FIELDS.
    """
    return linkage.link(entries, records, FIELDS, "entry", "pmid", 3, KEYS)

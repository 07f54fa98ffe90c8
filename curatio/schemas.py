"""Explicit schemas of the curation and literature tables.

Every reader passes one of these, so a column that changes type upstream
fails loudly instead of being inferred differently.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The five cells that place a measurement in the printed review, outermost first.
POSITION = ["part", "page", "col_lr", "table_from_top", "entry_nr"]
# A printed table is the first four of them.
TABLE_KEY = POSITION[:4]
# The double-valued measurement columns.
MEASURES = ["k_eq", "k_prime", "temperature", "ionic_strength", "p_h", "p_mg"]

SHEET = _schema(
    ("src_row", L), ("id", S), ("reference", S), ("ec", S), ("description", S),
    ("k_eq", D), ("k_prime", D), ("temperature", D), ("ionic_strength", D), ("p_h", D), ("p_mg", D),
    ("part", S), ("page", S), ("col_lr", S), ("table_from_top", S), ("entry_nr", S), ("curator", S),
)

BASELINE = _schema(
    ("id", S), ("url", S), ("reference", S), ("method", S), ("eval", S), ("ec", S),
    ("enzyme_name", S), ("reaction", S), ("description", S),
    ("k_eq", D), ("k_prime", D), ("temperature", D), ("ionic_strength", D), ("p_h", D), ("p_mg", D),
)

MANUAL_CODES = _schema(
    ("part", I), ("page", I), ("col_lr", I), ("table_from_top", I),
    ("table_code", S), ("reference", S), ("description", S),
)

COMMENTS = _schema(
    ("part", I), ("page", I), ("col_lr", I), ("table_from_top", I),
    ("reference", S), ("manually_spellchecked", S), ("comment", S),
)

CROSSWALK = _schema(("reference_code", S), ("pmid", S), ("doi", S))

HITS = _schema(
    ("pmid", S), ("title", S), ("authors", S), ("citation", S), ("first_author", S), ("journal", S),
    ("publication_year", S), ("create_date", S), ("pmcid", S), ("nihms_id", S), ("doi", S),
    ("abstract", S), ("search", S), ("exported_at", TS),
)

RATINGS = _schema(
    ("pmid", S), ("stage", S), ("rater", S), ("verdict", S), ("rated_at", TS), ("loaded_at", TS),
)

TERMS = _schema(("term", S), ("added_by", S), ("added_at", TS))

EXEMPTIONS = _schema(("kind", S), ("id", S), ("part", I), ("page", I), ("col_lr", I), ("checked_by", S))

TABLES: dict[str, T.StructType] = {
    "sheet": SHEET,
    "baseline": BASELINE,
    "manual_codes": MANUAL_CODES,
    "comments": COMMENTS,
    "crosswalk": CROSSWALK,
    "hits": HITS,
    "ratings": RATINGS,
    "terms": TERMS,
    "exemptions": EXEMPTIONS,
}

# Column headers of a bibliographic search export, in file order, with our column names.
EXPORT_HEADERS = [
    ("PMID", "pmid"), ("Title", "title"), ("Authors", "authors"), ("Citation", "citation"),
    ("First Author", "first_author"), ("Journal/Book", "journal"),
    ("Publication Year", "publication_year"), ("Create Date", "create_date"),
    ("PMCID", "pmcid"), ("NIHMS ID", "nihms_id"), ("DOI", "doi"),
]

# Headers of the curators' files that differ from our column names.
SHEET_HEADERS = {
    "col l/r": "col_lr", "table from top": "table_from_top", "entry nr": "entry_nr", "EC": "ec",
    "K": "k_eq", "K_prime": "k_prime", "manually spellchecked": "manually_spellchecked",
}

# Sheets of the curators' workbooks, by the table they hold.
WORKBOOK_SHEETS = {"sheet": "actual data", "manual_codes": "manually mapped table codes", "comments": "table comments"}

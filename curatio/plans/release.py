"""What leaves the curation: the open data set, and sources to add to the bibliography."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio import schemas
from curatio.functions.text import blank_to_null, strip_ws
from curatio.operators import joins
from curatio.plans import catalog, crosswalk, duck, literature, sheet
from curatio.session import new_run_dir
from curatio.sources.tables import read_table, write_table

RELEASE_COLUMNS = [
    "src_row", *schemas.POSITION, "id", "reference", "ec", "description", *schemas.MEASURES,
    "method", "eval", "enzyme_name", "reaction", "table_code", "comment", "pmid", "doi",
]


# --- DataFrame steps -------------------------------------------------------------


def only_values(lookup: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the only distinct value of each column that isn't blank; null if there is none or more than one."""
    filled = {c: blank_to_null(c) for c in columns}
    return lookup.groupBy(*keys).agg(*[F.when(F.min(v) == F.max(v), F.min(v)).alias(c) for c, v in filled.items()])


def open_dataset(clean_sheet: DataFrame, baseline: DataFrame, manual_codes: DataFrame, comments: DataFrame, citations: DataFrame) -> DataFrame:
    """One row per clean sheet row with everything known about its measurement, printed table and source."""
    tables = catalog.catalog(catalog.enriched(clean_sheet, baseline), manual_codes).where("code_origin = 'baseline'")
    coded = tables.select(*sheet.KEY, F.col("table_code").alias("_baseline_code"))
    by_hand = only_values(manual_codes, sheet.KEY, ["table_code"])
    sources = only_values(citations.withColumnRenamed("reference_code", "reference"), ["reference"], ["pmid", "doi"])
    rows = joins.enrich(clean_sheet, baseline, ["id"], ["method", "eval", "enzyme_name", "reaction"])
    rows = rows.join(coded, sheet.KEY, "left").join(by_hand, sheet.KEY, "left").join(
        only_values(comments, sheet.KEY, ["comment"]), sheet.KEY, "left")
    rows = joins.enrich(rows, sources, ["reference"], ["pmid", "doi"])
    return rows.withColumn("table_code", F.coalesce("_baseline_code", "table_code")).select(*RELEASE_COLUMNS)


def _author_prefix(name: Column) -> Column:
    """First three letters of a family name, the text before the name's last space, in upper case."""
    family = F.regexp_replace(name, r" [^ ]*\z", "")
    return F.upper(F.substring(F.regexp_replace(family, r"\P{L}", ""), 1, 3))


def citation_code(year: Column, authors: Column) -> Column:
    """Two year digits, first author, '/' and second author; null if a part that is needed is missing."""
    first, second = (_author_prefix(F.get(F.array_distinct(authors), F.lit(i))) for i in (0, 1))
    code = F.concat(F.lpad((year % 100).cast("string"), 2, "0"), first, F.coalesce(F.concat(F.lit("/"), second), F.lit("")))
    return F.when((first != "") & F.coalesce(second != "", F.lit(True)), code)


def proposed_citations(hits: DataFrame, screening: DataFrame, citations: DataFrame) -> DataFrame:
    """Codes for accepted papers that the bibliography lacks, and whether a source or another paper has the same one."""
    accepted = screening.where("status = 'accepted'").select("pmid")
    new = accepted.join(crosswalk.hits_overlap(hits, citations).select("pmid").distinct(), "pmid", "left_anti")
    code = citation_code(literature.year_value("publication_year"), literature.author_list("authors"))
    listed = hits.join(new, "pmid", "left_semi").select("pmid", code.alias("code")).distinct()
    papers = listed.where("code is not null").groupBy("code").agg(F.count(F.lit(1)).alias("_papers"))
    known = citations.select(F.col("reference_code").alias("code"), F.lit(True).alias("_known")).where("code is not null").distinct()
    return listed.join(papers, "code", "left").join(known, "code", "left").select(
        "pmid", "code", F.when(F.col("code").isNotNull(), (F.col("_papers") > 1) | F.col("_known").isNotNull()).alias("taken"))


def citation_years(citations: DataFrame, hits: DataFrame) -> DataFrame:
    """Year of each citation code beside the publication year of the search records that share its PMID or DOI."""
    records = hits.select(
        "pmid", literature.year_value("publication_year").alias("published_year"), strip_ws("pmid").alias("_pmid"), crosswalk.normalized_doi().alias("_doi")
    ).distinct()
    codes = citations.where("reference_code is not null").select(
        "reference_code", blank_to_null(strip_ws("pmid")).alias("_pmid"), crosswalk.normalized_doi().alias("_doi")).distinct()
    shown = ["reference_code", "pmid", "published_year"]
    pairs = codes.drop("_doi").join(records, "_pmid").select(*shown).unionByName(codes.drop("_pmid").join(records, "_doi").select(*shown)).distinct()
    year = crosswalk.code_year("reference_code")
    return pairs.select("reference_code", "pmid", year.alias("code_year"), "published_year", (year == F.col("published_year")).alias("agrees"))


# --- jobs ------------------------------------------------------------------------


def open_dataset_release(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the open data set as a Parquet table and return it, read back."""
    out_dir = out_dir or new_run_dir(spark, "open_dataset_release")
    raw, *others = (read_table(spark, data_dir, t) for t in ("sheet", "baseline", "manual_codes", "comments", "crosswalk"))
    return spark.read.parquet(write_table(open_dataset(sheet.clean(raw), *others), os.path.join(out_dir, "open_dataset")))


def new_source_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted papers that the bibliography lacks, each with proposed citation codes."""
    hits, ratings, citations = (read_table(spark, data_dir, t) for t in ("hits", "ratings", "crosswalk"))
    return proposed_citations(hits, literature.screened(hits, literature.latest(ratings)), citations)


def citation_year_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation codes whose year can be compared with a search record's."""
    return citation_years(read_table(spark, data_dir, "crosswalk"), read_table(spark, data_dir, "hits"))


# --- reference SQL (DuckDB) --------------------------------------------------------


def _only(value: str) -> str:
    v = f"(CASE WHEN {duck.trim_ws(value)} <> '' THEN {value} END)"
    return f"CASE WHEN count(DISTINCT {v}) = 1 THEN min({v}) END"


_KEY = ", ".join(sheet.KEY)
OPEN_DATASET_RELEASE_SQL = f"""
WITH m AS (SELECT {_KEY}, {_only('table_code')} AS code FROM manual_codes GROUP BY ALL),
k AS (SELECT {_KEY}, {_only('comment')} AS comment FROM comments GROUP BY ALL),
x AS (SELECT reference_code AS reference, {_only('pmid')} AS pmid, {_only('doi')} AS doi FROM crosswalk GROUP BY reference_code),
t AS (SELECT {_KEY}, table_code AS code FROM ({catalog.TABLE_CATALOG_SQL}) WHERE code_origin = 'baseline')
SELECT s.src_row, {', '.join(f's.{c}' for c in schemas.POSITION)}, s.id, s.reference, s.ec, s.description,
       {', '.join(f's.{c}' for c in schemas.MEASURES)}, b.method, b.eval, b.enzyme_name, b.reaction,
       coalesce(t.code, m.code) AS table_code, k.comment, x.pmid, x.doi
FROM ({sheet.CLEAN_SHEET_SQL}) s LEFT JOIN baseline b ON b.id = s.id
LEFT JOIN t USING ({_KEY}) LEFT JOIN m USING ({_KEY}) LEFT JOIN k USING ({_KEY}) LEFT JOIN x ON x.reference = s.reference
"""

_PREFIX = "upper(substr(regexp_replace(regexp_replace({}, ' [^ ]*\\z', ''), '\\P{{L}}', '', 'g'), 1, 3))"
NEW_SOURCE_CITATIONS_SQL = f"""
WITH h AS (SELECT pmid, {literature._YEAR} AS y, {literature._AUTHORS} AS names FROM hits
           WHERE pmid IN (SELECT pmid FROM ({literature.LITERATURE_SCREENING_SQL}) WHERE status = 'accepted')
             AND pmid NOT IN (SELECT pmid FROM ({crosswalk.CROSSWALK_HITS_OVERLAP_SQL}))),
n AS (SELECT pmid, y, names[1] AS a, list_filter(names, lambda x: x <> names[1])[1] AS b FROM h),
p AS (SELECT pmid, y, {_PREFIX.format('a')} AS a, {_PREFIX.format('b')} AS b FROM n),
c AS (SELECT DISTINCT pmid, CASE WHEN a <> '' AND (b IS NULL OR b <> '')
        THEN right(CAST(10000 + y AS VARCHAR), 2) || a || coalesce('/' || b, '') END AS code FROM p)
SELECT pmid, code, CASE WHEN code IS NOT NULL THEN
         EXISTS (SELECT 1 FROM crosswalk w WHERE w.reference_code = c.code)
         OR EXISTS (SELECT 1 FROM c o WHERE o.code = c.code AND o.pmid <> c.pmid) END AS taken
FROM c
"""

CITATION_YEAR_CONSISTENCY_SQL = f"""
WITH h AS (SELECT DISTINCT pmid, {literature._YEAR} AS y, {duck.trim_ws('pmid')} AS hp, {crosswalk._NDOI} AS hd FROM hits),
w AS (SELECT reference_code AS code, nullif({duck.trim_ws('pmid')}, '') AS cp, {crosswalk._NDOI} AS cd,
             CASE WHEN regexp_matches(reference_code, '^[0-9][0-9]\\p{{L}}') THEN CAST(left(reference_code, 2) AS INTEGER) END AS yy
      FROM crosswalk WHERE reference_code IS NOT NULL),
p AS (SELECT DISTINCT code AS reference_code, pmid, yy + CASE WHEN yy >= 30 THEN 1900 ELSE 2000 END AS code_year, y AS published_year
      FROM h JOIN w ON hp = cp OR hd = cd)
SELECT *, code_year = published_year AS agrees FROM p
"""

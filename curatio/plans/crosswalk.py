"""Audit and use of the citation crosswalk (citation code, PMID, DOI).

Identifiers should be unique where present. Citation codes of the review are
decoded into a year and author prefixes and resolved to PMIDs and DOIs; the
crosswalk also tells which search results are already part of the curated
bibliography, and which identifiers belong to one publication.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.functions.text import ascii_lower, blank_to_null, strip_ws
from curatio.operators import graph, groups, slips
from curatio.operators.rules import enforce
from curatio.plans import duck
from curatio.session import new_run_dir
from curatio.sources.tables import read_table, write_table

IDENTIFIERS = ["reference_code", "pmid", "doi"]
# A citation code: two year digits, author letters, optionally '/' and more author letters, then anything.
CODE_PATTERN = r"(?s)^([0-9]{2})(\p{L}+)(?:/(\p{L}+))?(.*)$"
# Two-digit years from this value up are in the 1900s, below it in the 2000s.
CENTURY_PIVOT = 30


def normalized_doi(c: str = "doi"):
    """A DOI trimmed and with ASCII letters lower-cased; null when that leaves nothing."""
    return blank_to_null(ascii_lower(strip_ws(c)))


# --- DataFrame steps -------------------------------------------------------------


def identifier_repeats(crosswalk: DataFrame) -> DataFrame:
    return groups.unique_each(crosswalk, IDENTIFIERS)


def doi_duplicate_rows(crosswalk: DataFrame) -> DataFrame:
    return groups.duplicate_rows(crosswalk, ["doi"]).select(*IDENTIFIERS, "n")


def doi_repeats_any_case(crosswalk: DataFrame) -> DataFrame:
    return (
        crosswalk.select("doi", normalized_doi().alias("doi_norm"))
        .where(F.col("doi_norm").isNotNull())
        .groupBy("doi_norm")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("doi").alias("n_spellings"))
        .where(F.col("n_rows") > 1)
    )


def code_year(code: str, pivot: int = CENTURY_PIVOT):
    """The year that a citation code starts with; null if the code doesn't parse."""
    yy = F.when(F.col(code).rlike(CODE_PATTERN), F.regexp_extract(code, CODE_PATTERN, 1)).cast("int")
    return F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000)


def decoded_codes(baseline: DataFrame, crosswalk: DataFrame, pivot: int = CENTURY_PIVOT) -> DataFrame:
    codes = baseline.select("reference").where(F.col("reference").isNotNull()).distinct()
    parses = F.col("reference").rlike(CODE_PATTERN)

    def part(i: int):
        return F.when(parses, F.regexp_extract("reference", CODE_PATTERN, i))

    second = part(3)
    decoded = codes.select(
        "reference",
        code_year("reference", pivot).alias("year"),
        part(2).alias("first_prefix"),
        F.when(second != "", second).alias("second_prefix"),
        part(4).alias("suffix"),
    )
    matches = crosswalk.where(F.col("reference_code").isNotNull()).groupBy(F.col("reference_code").alias("reference")).agg(
        F.count(F.lit(1)).alias("n_matches"), F.min("pmid").alias("_pmid"), F.min("doi").alias("_doi")
    )
    single = F.col("n_matches") == 1
    return decoded.join(matches, "reference", "left").select(
        "reference", "year", "first_prefix", "second_prefix", "suffix",
        F.coalesce("n_matches", F.lit(0)).alias("n_matches"),
        F.when(single, F.col("_pmid")).alias("pmid"),
        F.when(single, F.col("_doi")).alias("doi"),
    )


def unresolved(sheet: DataFrame, crosswalk: DataFrame) -> DataFrame:
    used = sheet.where(F.col("reference").isNotNull()).groupBy("reference").agg(F.count(F.lit(1)).alias("n_rows"))
    known = crosswalk.where(F.col("reference_code").isNotNull()).select(F.col("reference_code").alias("reference")).distinct()
    return used.join(known, "reference", "left_anti")


def typing_slips(sheet: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Citation codes, and DOIs in any case, that one inserted, deleted or replaced character makes equal, with their rows."""
    codes = sheet.select("reference").union(crosswalk.select("reference_code")).toDF("value").select(F.lit("reference_code").alias("kind"), "value")
    dois = crosswalk.select(F.lit("doi").alias("kind"), normalized_doi().alias("value"))
    values = codes.union(dois).where(F.col("value").isNotNull()).groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n"))
    pairs = slips.one_edit_apart(values.select("kind", "value"), "kind", "value")
    a, b = (values.select("kind", F.col("value").alias(f"value_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    return pairs.join(a, ["kind", "value_a"]).join(b, ["kind", "value_b"]).select("kind", "value_a", "value_b", "n_a", "n_b")


def hits_overlap(hits: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Search results already in the bibliography: (pmid, reference_code, matched_on) per pair of rows."""
    h = hits.select(
        F.col("pmid"), strip_ws("pmid").alias("_hp"), normalized_doi().alias("_hd")
    ).distinct()
    c = crosswalk.select(
        F.col("reference_code"), blank_to_null(strip_ws("pmid")).alias("_cp"), normalized_doi().alias("_cd")
    ).distinct()
    by_pmid = h.join(c, h["_hp"] == c["_cp"]).select(
        "pmid", "reference_code",
        F.when(F.col("_hd").eqNullSafe(F.col("_cd")) & F.col("_hd").isNotNull(), "both").otherwise("pmid").alias("matched_on"),
    )
    by_doi = h.join(c, h["_hd"] == c["_cd"]).where(~F.col("_hp").eqNullSafe(F.col("_cp")) | F.col("_hp").isNull()).select(
        "pmid", "reference_code", F.lit("doi").alias("matched_on")
    )
    return by_pmid.unionByName(by_doi).distinct()


def clusters(crosswalk: DataFrame) -> DataFrame:
    """Publications as connected components of identifiers linked by crosswalk rows."""
    def node(kind: str, value):
        return F.when(value.isNotNull(), F.concat(F.lit(f"{kind}:"), value))

    rows = crosswalk.select(
        node("reference_code", F.col("reference_code")).alias("n1"),
        node("pmid", F.col("pmid")).alias("n2"),
        node("doi", normalized_doi()).alias("n3"),
    )
    nodes = rows.select(F.explode(F.array("n1", "n2", "n3")).alias("node")).where(F.col("node").isNotNull()).distinct()
    pairs = [("n1", "n2"), ("n2", "n3"), ("n1", "n3")]
    edges = None
    for x, y in pairs:
        e = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(F.col(x).alias("a"), F.col(y).alias("b"))
        edges = e if edges is None else edges.unionByName(e)
    labels = graph.connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.substring_index("node", ":", 1).alias("id_type"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("id_value"),
        F.col("component").alias("cluster"),
        "cluster_size",
    )


# --- jobs ------------------------------------------------------------------------


def crosswalk_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fail_on_error: bool = False
) -> DataFrame:
    """Write all rows sharing a DOI and return the repeated identifiers; optionally fail when any exists."""
    out_dir = out_dir or new_run_dir(spark, "crosswalk_audit")
    cw = read_table(spark, data_dir, "crosswalk")
    write_table(doi_duplicate_rows(cw), os.path.join(out_dir, "doi_duplicate_rows"))
    out = identifier_repeats(cw)
    if fail_on_error:
        enforce(out.withColumn("severity", F.lit("error")))
    return out


def crosswalk_doi_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return doi_duplicate_rows(read_table(spark, data_dir, "crosswalk"))


def crosswalk_doi_repeats_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return doi_repeats_any_case(read_table(spark, data_dir, "crosswalk"))


def identifier_typing_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    return typing_slips(read_table(spark, data_dir, "sheet"), read_table(spark, data_dir, "crosswalk"))


def decoded_citation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_codes(read_table(spark, data_dir, "baseline"), read_table(spark, data_dir, "crosswalk"))


def unresolved_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return unresolved(read_table(spark, data_dir, "sheet"), read_table(spark, data_dir, "crosswalk"))


def crosswalk_hits_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return hits_overlap(read_table(spark, data_dir, "hits"), read_table(spark, data_dir, "crosswalk"))


def publication_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters(read_table(spark, data_dir, "crosswalk"))


# --- reference SQL (DuckDB) --------------------------------------------------------

CROSSWALK_AUDIT_SQL = """
SELECT column_name, value, count(*) AS n FROM (
  SELECT 'reference_code' AS column_name, reference_code AS value FROM crosswalk
  UNION ALL SELECT 'pmid', pmid FROM crosswalk
  UNION ALL SELECT 'doi', doi FROM crosswalk
) WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CROSSWALK_DOI_DUPLICATE_ROWS_SQL = """
SELECT reference_code, pmid, doi, n FROM (
  SELECT *, count(*) OVER (PARTITION BY doi) AS n FROM crosswalk WHERE doi IS NOT NULL
) WHERE n > 1
"""

_NDOI = f"nullif({duck.ascii_lower(duck.trim_ws('doi'))}, '')"

CROSSWALK_DOI_REPEATS_ANY_CASE_SQL = f"""
SELECT doi_norm, count(*) AS n_rows, count(DISTINCT doi) AS n_spellings
FROM (SELECT doi, {_NDOI} AS doi_norm FROM crosswalk) WHERE doi_norm IS NOT NULL
GROUP BY doi_norm HAVING count(*) > 1
"""

# Texts one edit apart agree before and after the place where they differ.
_WITHOUT = "left(a.value, p::BIGINT - 1) || right(a.value, length(a.value) - p::BIGINT)"
IDENTIFIER_TYPING_SLIPS_SQL = f"""
WITH v AS (
  SELECT kind, value, count(*) AS n FROM (
    SELECT 'reference_code' AS kind, reference AS value FROM sheet
    UNION ALL SELECT 'reference_code', reference_code FROM crosswalk
    UNION ALL SELECT 'doi', {_NDOI} FROM crosswalk)
  WHERE value IS NOT NULL GROUP BY ALL),
cut AS (SELECT kind, value, p, {_WITHOUT} AS rest FROM v a, unnest(range(1, length(value) + 1)) AS u(p)),
pairs AS (
  SELECT a.kind, a.value AS x, b.value AS y FROM cut a JOIN cut b ON a.kind = b.kind AND a.p = b.p AND a.rest = b.rest AND a.value < b.value
    AND length(a.value) = length(b.value)
  UNION SELECT a.kind, least(a.value, b.value), greatest(a.value, b.value) FROM cut a JOIN v b ON a.kind = b.kind AND a.rest = b.value)
SELECT p.kind, x AS value_a, y AS value_b, a.n AS n_a, b.n AS n_b
FROM pairs p JOIN v a ON a.kind = p.kind AND a.value = x JOIN v b ON b.kind = p.kind AND b.value = y
"""

DECODED_CITATION_CODES_SQL = """
WITH r AS (SELECT DISTINCT reference FROM baseline WHERE reference IS NOT NULL),
p AS (
  SELECT reference, regexp_full_match(reference, '(?s)([0-9]{2})(\\p{L}+)(?:/(\\p{L}+))?(.*)') AS ok,
         regexp_extract(reference, '(?s)^([0-9]{2})(\\p{L}+)(?:/(\\p{L}+))?(.*)$', ['yy', 'a', 'b', 's']) AS g
  FROM r
),
m AS (SELECT reference_code, count(*) AS n, min(pmid) AS pmid, min(doi) AS doi FROM crosswalk
      WHERE reference_code IS NOT NULL GROUP BY reference_code)
SELECT p.reference,
       CASE WHEN ok THEN CASE WHEN CAST(g.yy AS INTEGER) >= 30 THEN 1900 ELSE 2000 END + CAST(g.yy AS INTEGER) END AS year,
       CASE WHEN ok THEN g.a END AS first_prefix,
       CASE WHEN ok AND g.b <> '' THEN g.b END AS second_prefix,
       CASE WHEN ok THEN g.s END AS suffix,
       coalesce(m.n, 0) AS n_matches,
       CASE WHEN m.n = 1 THEN m.pmid END AS pmid,
       CASE WHEN m.n = 1 THEN m.doi END AS doi
FROM p LEFT JOIN m ON p.reference = m.reference_code
"""

UNRESOLVED_REFERENCES_SQL = """
SELECT reference, count(*) AS n_rows FROM sheet
WHERE reference IS NOT NULL AND reference NOT IN (SELECT reference_code FROM crosswalk WHERE reference_code IS NOT NULL)
GROUP BY reference
"""

CROSSWALK_HITS_OVERLAP_SQL = f"""
WITH h AS (SELECT DISTINCT pmid, {duck.trim_ws('pmid')} AS hp, {_NDOI} AS hd FROM hits),
c AS (SELECT DISTINCT reference_code, nullif({duck.trim_ws('pmid')}, '') AS cp, {_NDOI} AS cd FROM crosswalk)
SELECT DISTINCT h.pmid, c.reference_code,
       CASE WHEN h.hp = c.cp AND h.hd = c.cd THEN 'both' WHEN h.hp = c.cp THEN 'pmid' ELSE 'doi' END AS matched_on
FROM h JOIN c ON h.hp = c.cp OR h.hd = c.cd
"""

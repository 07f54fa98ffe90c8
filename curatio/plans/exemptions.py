"""Who and what the rules touch: stale exemptions, and violations per curator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.plans import sheet
from curatio.session import new_run_dir
from curatio.sources.tables import read_table, write_table

PAGE_COLUMN = ["part", "page", "col_lr"]


def stale_exemptions(exemptions: DataFrame, clean_sheet: DataFrame, baseline: DataFrame) -> DataFrame:
    """Distinct exemptions that name no baseline measurement, or no page column of the clean sheet."""
    listed = exemptions.select("kind", "id", *PAGE_COLUMN).distinct()
    reentry, page_column = F.col("kind") == "reentry", F.col("kind") == "page_column"
    ids = baseline.select("id")
    columns = clean_sheet.select(*PAGE_COLUMN).distinct()
    gone = listed.where(reentry).join(ids, "id", "left_anti").select(*listed.columns)
    empty = listed.where(page_column).join(columns, PAGE_COLUMN, "left_anti").select(*listed.columns)
    return listed.where(~F.coalesce(reentry | page_column, F.lit(False))).unionByName(gone).unionByName(empty)


def violations_per_curator(raw: DataFrame, clean_sheet: DataFrame, exempt: DataFrame) -> DataFrame:
    """Violations of each rule per curator; one of a group counts once for every curator with rows in the group."""
    by_row = {
        "marked_without_id": sheet.marked_without_id(raw),
        "partial_position": sheet.partial(raw),
        "reference_space": sheet.reference_spaces(raw),
        "uncastable": sheet.uncastable_cells(raw),
        "column_side": sheet.column_side(clean_sheet),
    }
    by_group = {
        "repeated_id": (sheet.repeated_ids(clean_sheet), ["id"]),
        "table_attribute": (sheet.attribute_conflicts(clean_sheet), sheet.KEY),
        "entry_numbering": (sheet.entry_numbering(clean_sheet), sheet.KEY),
        "table_numbering": (sheet.table_numbering(clean_sheet, exempt), PAGE_COLUMN),
    }
    touched = None
    for rule, rows in by_row.items():
        part = rows.select(F.lit(rule).alias("rule"), "src_row")
        touched = part if touched is None else touched.unionByName(part)
    found = touched.join(raw.select("src_row", "curator"), "src_row").select("rule", "curator")
    for rule, (groups, keys) in by_group.items():
        curators = clean_sheet.select(*keys, "curator").distinct()
        found = found.unionByName(groups.select(*keys).join(curators, list(keys)).select(F.lit(rule).alias("rule"), "curator"))
    return found.groupBy("rule", "curator").agg(F.count(F.lit(1)).alias("n_violations"))


def excused_keys(exemptions: DataFrame, raw: DataFrame) -> DataFrame:
    """(rule, key) of everything the exemptions excuse, each once.

    Kind 'reentry' excuses re-entries of a baseline id, 'page_column' the table numbering of
    a page column, 'part' the missing pages of a part, and 'reference' marked rows without id
    whose citation code is the exemption's id. A null names nothing.
    """
    def of(kind: str, rule: str, *cells: str) -> DataFrame:
        return exemptions.where(F.col("kind") == kind).dropna(subset=list(cells)).select(F.lit(rule).alias("rule"), F.concat_ws("|", *cells).alias("key"))

    codes = exemptions.where("kind = 'reference'").select(F.col("id").alias("reference"))
    # One publication may hold a large share of the sheet, so only the rows that break the rule are compared.
    rows = sheet.marked_without_id(raw).join(codes, "reference", "left_semi").select(F.lit("marked_without_id").alias("rule"), F.col("src_row").cast("string").alias("key"))
    listed = of("reentry", "reentry", "id").unionByName(of("page_column", "table_numbering", *PAGE_COLUMN)).unionByName(of("part", "missing_page", "part"))
    return listed.unionByName(rows).distinct()


def marked(violations: DataFrame, keys: DataFrame) -> DataFrame:
    """``violations`` with ``excused``: whether ``keys`` holds the rule together with what the violation is about."""
    about = {"marked_without_id": "cast(src_row as string)", "table_numbering": "group_key", "missing_page": "substring_index(group_key, '|', 1)"}
    if "id" in violations.columns:
        about = {"reentry": "id"}
    elif "src_row" not in violations.columns:
        about = {}
    # Each rule is compared with its own keys. Rules without keys skip the join, where they would all meet in one task.
    out = violations.where(~F.col("rule").isin(*about)).withColumn("excused", F.lit(False)) if about else violations.withColumn("excused", F.lit(False))
    for rule, cell in about.items():
        listed = keys.where(F.col("rule") == rule).select("key", F.lit(True).alias("_listed"))
        found = violations.where(F.col("rule") == rule).withColumn("key", F.expr(cell)).join(listed, "key", "left")
        out = out.unionByName(found.select(*violations.columns, F.col("_listed").isNotNull().alias("excused")))
    return out


# --- jobs ------------------------------------------------------------------------


def exception_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exemptions, hand-kept or built in, that no longer excuse anything."""
    built_in = sheet.exempt_page_columns(spark).select(F.lit("page_column").alias("kind"), F.lit(None).cast("string").alias("id"), *PAGE_COLUMN)
    listed = read_table(spark, data_dir, "exemptions").select("kind", "id", *PAGE_COLUMN).unionByName(built_in)
    return stale_exemptions(listed, sheet.clean(read_table(spark, data_dir, "sheet")), read_table(spark, data_dir, "baseline"))


def rule_summary_per_curator(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Violations of each sheet rule per curator; the clean sheet is written once for all rules."""
    out_dir = out_dir or new_run_dir(spark, "rule_summary_per_curator")
    raw = read_table(spark, data_dir, "sheet")
    clean = spark.read.parquet(write_table(sheet.clean(raw), os.path.join(out_dir, "clean_sheet")))
    return violations_per_curator(raw, clean, sheet.exempt_page_columns(spark))


# --- reference SQL (DuckDB) --------------------------------------------------------

EXCEPTION_LIST_AUDIT_SQL = f"""
WITH l AS (SELECT kind, id, part, page, col_lr FROM exemptions
           UNION SELECT * FROM (VALUES {', '.join(f"('page_column', NULL, {a}, {b}, {c})" for a, b, c in sheet.EXEMPT_PAGE_COLUMNS)}))
SELECT * FROM l
WHERE NOT (kind = 'reentry' AND EXISTS (SELECT 1 FROM baseline b WHERE b.id = l.id))
  AND NOT (kind = 'page_column' AND EXISTS (
    SELECT 1 FROM ({sheet.CLEAN_SHEET_SQL}) s WHERE s.part = l.part AND s.page = l.page AND s.col_lr = l.col_lr))
"""

RULE_SUMMARY_PER_CURATOR_SQL = f"""
WITH v AS (SELECT row_number() OVER () AS no, * FROM ({sheet.SHEET_AUDIT_SQL}) WHERE rule <> 'missing_page'),
c AS (SELECT *, concat_ws('|', part, page, col_lr) AS side, concat_ws('|', part, page, col_lr, table_from_top) AS tab
      FROM ({sheet.CLEAN_SHEET_SQL})),
o AS (
  SELECT v.no, rule, s.curator FROM v JOIN sheet s ON s.src_row = v.src_row
  UNION SELECT no, rule, curator FROM v JOIN c ON rule = 'repeated_id' AND group_key = id
  UNION SELECT no, rule, curator FROM v JOIN c ON rule = 'table_numbering' AND group_key = side
  UNION SELECT no, rule, curator FROM v JOIN c ON rule = 'entry_numbering' AND group_key = tab
  UNION SELECT no, rule, curator FROM v JOIN c ON rule = 'table_attribute' AND regexp_replace(group_key, '[|][a-z]+$', '') = tab)
SELECT rule, curator, count(*) AS n_violations FROM o GROUP BY rule, curator
"""

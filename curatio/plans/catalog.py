"""Catalog of printed tables and the two worklists of what still needs attention.

Each clean sheet row takes its table code from the baseline by id or, failing
that, from the hand-kept codes sheet by printed table. The catalog keeps one row
per printed table; the worklists list tables still without a code, or without a
recorded comment, and are exported as CSV for curators.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio import schemas
from curatio.functions.text import all_present, is_blank
from curatio.operators import groups, joins
from curatio.operators.rules import ERROR, has_errors
from curatio.plans import duck
from curatio.plans.reconcile import BASELINE_TABLE_CONFLICTS_SQL, findings, table_conflicts, with_table_code
from curatio.plans.sheet import CLEAN_SHEET_SQL, audit, clean, exempt_page_columns
from curatio.session import new_run_dir
from curatio.sources.csv import write_worklist
from curatio.sources.tables import read_table, write_table

KEY = schemas.TABLE_KEY
LOOKUP = ["url", "method", "eval", "enzyme_name", "reaction", "table_code"]
CATALOG_COLUMNS = [*KEY, "src_row", "reference", "ec", "description", "curator", "table_code", "code_origin", "comment"]
CODE_WORKLIST = [*KEY, "table_code", "description", "reference", "curator"]
COMMENT_WORKLIST = [*KEY, "reference", "manually_spellchecked", "comment"]


# --- DataFrame steps -------------------------------------------------------------


def enriched(clean_sheet: DataFrame, baseline: DataFrame) -> DataFrame:
    """Clean rows with the baseline's link, method, evaluation, enzyme, reaction and table code."""
    lookup = with_table_code(baseline).where(F.col("id").isNotNull())
    out = joins.enrich(clean_sheet, lookup, ["id"], LOOKUP)
    return out.select("src_row", *schemas.POSITION, "id", "reference", "ec", "description", "curator", *LOOKUP)


def filled_codes(enriched_sheet: DataFrame, manual_codes: DataFrame) -> DataFrame:
    """Each row's code: the baseline's, else one row per matching hand-kept code."""
    coded = enriched_sheet.where(F.col("table_code").isNotNull()).select(
        "src_row", *KEY, "table_code", F.lit("baseline").alias("code_origin")
    )
    manual = manual_codes.where(all_present(KEY)).select(*KEY, F.col("table_code").alias("_m"), F.lit("manual").alias("_o"))
    rest = enriched_sheet.where(F.col("table_code").isNull()).select("src_row", *KEY)
    paired = rest.join(manual, KEY, "left").select("src_row", *KEY, F.col("_m").alias("table_code"), F.col("_o").alias("code_origin"))
    return coded.unionByName(paired)


def manual_per_table(manual_codes: DataFrame) -> DataFrame:
    """One row per printed table of the hand-kept sheet; a table listed twice keeps its smallest code."""
    return manual_codes.where(all_present(KEY)).groupBy(*KEY).agg(
        F.min("table_code").alias("_manual_code"), F.count(F.lit(1)).alias("_manual_rows")
    )


def catalog(enriched_sheet: DataFrame, manual_codes: DataFrame) -> DataFrame:
    """One row per printed table, preferring the first row that has a baseline code."""
    first = groups.keep_first(
        enriched_sheet,
        KEY,
        [F.col("table_code").isNull(), F.col("src_row")],
        ["src_row", "reference", "ec", "description", "curator", "table_code"],
    )
    with_manual = first.join(manual_per_table(manual_codes), KEY, "left")
    from_baseline = F.col("table_code").isNotNull()
    return with_manual.select(
        *KEY, "src_row", "reference", "ec", "description", "curator",
        F.when(from_baseline, F.col("table_code")).otherwise(F.col("_manual_code")).alias("table_code"),
        F.when(from_baseline, F.lit("baseline")).when(F.col("_manual_rows").isNotNull(), F.lit("manual")).alias("code_origin"),
        F.lit("").alias("comment"),
    )


def catalog_gates(baseline: DataFrame, manual_codes: DataFrame) -> DataFrame:
    """Violations that make the catalog unreliable, as (rule, severity, group_key)."""
    from curatio.operators.rules import key_text

    a = table_conflicts(baseline).select(
        F.lit("baseline_table_attribute").alias("rule"), F.lit(ERROR).alias("severity"),
        key_text(["table_code", "column_name"]).alias("group_key"),
    )
    b = groups.unique_key(manual_codes, KEY).select(
        F.lit("manual_code_key").alias("rule"), F.lit(ERROR).alias("severity"), key_text(KEY).alias("group_key")
    )
    return a.unionByName(b)


def missing_codes(catalog_df: DataFrame, manual_codes: DataFrame) -> DataFrame:
    uncoded = catalog_df.where(F.col("table_code").isNull())
    return joins.not_covered(uncoded, manual_codes, KEY).select(*CODE_WORKLIST)


def missing_comments(catalog_df: DataFrame, comments: DataFrame) -> DataFrame:
    return joins.not_covered(catalog_df, comments, KEY).select(
        *KEY, "reference", F.lit("").alias("manually_spellchecked"), F.lit("").alias("comment")
    )


def blank_codes(catalog_df: DataFrame, manual_codes: DataFrame) -> DataFrame:
    per_table = manual_codes.where(all_present(KEY)).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_manual_rows"), F.count_if(~is_blank("table_code")).alias("_usable")
    )
    candidates = catalog_df.where(F.coalesce(F.col("code_origin") != "baseline", F.lit(True))).select(*KEY)
    return candidates.join(per_table, KEY).where(F.col("_usable") == 0).select(*KEY, "n_manual_rows")


def code_conflicts(enriched_sheet: DataFrame) -> DataFrame:
    codes = enriched_sheet.where(F.col("table_code").isNotNull()).select(*KEY, "table_code").distinct()
    return (
        codes.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n_codes"), F.sort_array(F.collect_list("table_code")).alias("codes"))
        .where(F.col("n_codes") > 1)
    )


def shared_codes(enriched_sheet: DataFrame) -> DataFrame:
    tables = enriched_sheet.where(F.col("table_code").isNotNull()).select("table_code", *KEY).distinct()
    return tables.groupBy("table_code").agg(F.count(F.lit(1)).alias("n_tables")).where(F.col("n_tables") > 1)


def progress_by_reference(catalog_df: DataFrame, manual_codes: DataFrame, comments: DataFrame) -> DataFrame:
    manual_keys = manual_codes.where(all_present(KEY)).select(*KEY).distinct().withColumn("_has_manual", F.lit(True))
    comment_keys = comments.where(all_present(KEY)).select(*KEY).distinct().withColumn("_has_comment", F.lit(True))
    flagged = catalog_df.join(manual_keys, KEY, "left").join(comment_keys, KEY, "left")
    return flagged.groupBy("reference").agg(
        F.count(F.lit(1)).alias("n_tables"),
        F.count_if(F.col("table_code").isNotNull()).alias("n_coded"),
        F.count_if(F.col("table_code").isNull() & F.col("_has_manual").isNull()).alias("n_missing_code"),
        F.count_if(F.col("_has_comment").isNull()).alias("n_missing_comment"),
    )


# --- jobs ------------------------------------------------------------------------


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched(clean(read_table(spark, data_dir, "sheet")), read_table(spark, data_dir, "baseline"))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(_enriched(spark, data_dir), read_table(spark, data_dir, "manual_codes"))


def enriched_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)


def filled_table_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filled_codes(_enriched(spark, data_dir), read_table(spark, data_dir, "manual_codes"))


def table_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the baseline codes and the hand-kept codes, then write the catalog and the checks."""
    out_dir = out_dir or new_run_dir(spark, "table_catalog")
    gates = catalog_gates(read_table(spark, data_dir, "baseline"), read_table(spark, data_dir, "manual_codes"))
    write_table(gates, os.path.join(out_dir, "violations"))
    return spark.read.parquet(write_table(_catalog(spark, data_dir), os.path.join(out_dir, "catalog")))


def missing_codes_worklist(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The code worklist in printed order, exported as one CSV only when no error-severity rule fires.

    The catalog's own rules are checked first; the sheet, baseline and comment rules
    only run while nothing has failed.
    """
    out_dir = out_dir or new_run_dir(spark, "missing_codes_worklist")
    raw, baseline, manual, comments = (read_table(spark, data_dir, t) for t in ("sheet", "baseline", "manual_codes", "comments"))
    gates = spark.read.parquet(write_table(catalog_gates(baseline, manual), os.path.join(out_dir, "violations")))
    worklist = missing_codes(_catalog(spark, data_dir), manual).orderBy(*KEY)
    passed = (
        not has_errors(gates)
        and comment_repeats(comments).isEmpty()
        and not has_errors(findings(raw, baseline))
        and not has_errors(audit(raw, exempt_page_columns(spark))[0])
    )
    if passed:
        write_worklist(worklist, os.path.join(out_dir, "missing_table_codes"), KEY)
    return worklist


def missing_comments_worklist(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The comment worklist in printed order, exported as one CSV, with the comments sheet's repeated tables beside it."""
    out_dir = out_dir or new_run_dir(spark, "missing_comments_worklist")
    comments = read_table(spark, data_dir, "comments")
    write_table(comment_repeats(comments), os.path.join(out_dir, "comment_key_repeats"))
    worklist = missing_comments(_catalog(spark, data_dir), comments).orderBy(*KEY)
    write_worklist(worklist, os.path.join(out_dir, "missing_table_comments"), KEY)
    return worklist


def manual_code_repeats(manual_codes: DataFrame) -> DataFrame:
    return groups.unique_key(manual_codes, KEY)


def comment_repeats(comments: DataFrame) -> DataFrame:
    return groups.unique_key(comments, KEY)


def manual_code_key_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return manual_code_repeats(read_table(spark, data_dir, "manual_codes"))


def comment_key_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return comment_repeats(read_table(spark, data_dir, "comments"))


def table_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_conflicts(_enriched(spark, data_dir))


def shared_table_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_codes(_enriched(spark, data_dir))


def blank_manual_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return blank_codes(_catalog(spark, data_dir), read_table(spark, data_dir, "manual_codes"))


def catalog_by_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress_by_reference(
        _catalog(spark, data_dir), read_table(spark, data_dir, "manual_codes"), read_table(spark, data_dir, "comments")
    )


# --- reference SQL (DuckDB) --------------------------------------------------------

_K = ", ".join(KEY)
_KEY_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in KEY)


def _on(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} = {b}.{c}" for c in KEY)


ENRICHED_SHEET_SQL = f"""
WITH c AS ({CLEAN_SHEET_SQL}),
b AS (SELECT id, url, method, eval, enzyme_name, reaction,
             CASE WHEN url IS NULL THEN NULL ELSE string_split(url, '&T1=')[-1] END AS table_code FROM baseline)
SELECT c.src_row, c.part, c.page, c.col_lr, c.table_from_top, c.entry_nr, c.id, c.reference, c.ec, c.description, c.curator,
       b.url, b.method, b.eval, b.enzyme_name, b.reaction, b.table_code
FROM c LEFT JOIN b ON c.id = b.id
"""

FILLED_TABLE_CODES_SQL = f"""
WITH e AS ({ENRICHED_SHEET_SQL})
SELECT src_row, {_K}, table_code, 'baseline' AS code_origin FROM e WHERE table_code IS NOT NULL
UNION ALL
SELECT e.src_row, e.part, e.page, e.col_lr, e.table_from_top, m.table_code,
       CASE WHEN m.part IS NOT NULL THEN 'manual' END
FROM (SELECT * FROM e WHERE table_code IS NULL) e
LEFT JOIN (SELECT * FROM manual_codes WHERE {_KEY_PRESENT}) m ON {_on('e', 'm')}
"""

TABLE_CATALOG_SQL = f"""
WITH e AS ({ENRICHED_SHEET_SQL}),
f AS (
  SELECT *, row_number() OVER (PARTITION BY {_K} ORDER BY table_code IS NULL, src_row) AS rn FROM e
),
m AS (SELECT {_K}, min(table_code) AS code, count(*) AS n FROM manual_codes WHERE {_KEY_PRESENT} GROUP BY ALL)
SELECT f.part, f.page, f.col_lr, f.table_from_top, f.src_row, f.reference, f.ec, f.description, f.curator,
       CASE WHEN f.table_code IS NOT NULL THEN f.table_code ELSE m.code END AS table_code,
       CASE WHEN f.table_code IS NOT NULL THEN 'baseline' WHEN m.n IS NOT NULL THEN 'manual' END AS code_origin,
       '' AS comment
FROM f LEFT JOIN m ON {_on('f', 'm')}
WHERE f.rn = 1
"""

MISSING_CODES_WORKLIST_SQL = f"""
SELECT {_K}, table_code, description, reference, curator FROM ({TABLE_CATALOG_SQL}) c
WHERE table_code IS NULL
  AND NOT EXISTS (SELECT 1 FROM manual_codes m WHERE {_on('c', 'm')})
"""

MISSING_COMMENTS_WORKLIST_SQL = f"""
SELECT {_K}, reference, '' AS manually_spellchecked, '' AS comment FROM ({TABLE_CATALOG_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM comments m WHERE {_on('c', 'm')})
"""

MANUAL_CODE_KEY_REPEATS_SQL = f"SELECT {_K}, count(*) AS n FROM manual_codes GROUP BY ALL HAVING count(*) > 1"

COMMENT_KEY_REPEATS_SQL = f"SELECT {_K}, count(*) AS n FROM comments GROUP BY ALL HAVING count(*) > 1"

TABLE_CODE_CONFLICTS_SQL = f"""
SELECT {_K}, count(DISTINCT table_code) AS n_codes, list_sort(list(DISTINCT table_code)) AS codes
FROM ({ENRICHED_SHEET_SQL}) WHERE table_code IS NOT NULL GROUP BY ALL HAVING count(DISTINCT table_code) > 1
"""

SHARED_TABLE_CODES_SQL = f"""
SELECT table_code, count(*) AS n_tables FROM (SELECT DISTINCT table_code, {_K} FROM ({ENRICHED_SHEET_SQL}) WHERE table_code IS NOT NULL)
GROUP BY table_code HAVING count(*) > 1
"""

BLANK_MANUAL_CODES_SQL = f"""
WITH c AS ({TABLE_CATALOG_SQL}),
m AS (SELECT {_K}, count(*) AS n_manual_rows,
             count(*) FILTER (WHERE table_code IS NOT NULL AND {duck.trim_ws('table_code')} <> '') AS usable
      FROM manual_codes WHERE {_KEY_PRESENT} GROUP BY ALL)
SELECT c.part, c.page, c.col_lr, c.table_from_top, m.n_manual_rows
FROM c JOIN m ON {_on('c', 'm')}
WHERE coalesce(c.code_origin <> 'baseline', TRUE) AND m.usable = 0
"""

CATALOG_BY_REFERENCE_SQL = f"""
WITH c AS ({TABLE_CATALOG_SQL}),
k AS (SELECT c.*,
        EXISTS (SELECT 1 FROM manual_codes m WHERE {_on('c', 'm')}) AS has_manual,
        EXISTS (SELECT 1 FROM comments m WHERE {_on('c', 'm')}) AS has_comment
      FROM c)
SELECT reference, count(*) AS n_tables, count(table_code) AS n_coded,
       count(*) FILTER (WHERE table_code IS NULL AND NOT has_manual) AS n_missing_code,
       count(*) FILTER (WHERE NOT has_comment) AS n_missing_comment
FROM k GROUP BY reference
"""

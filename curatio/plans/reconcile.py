"""Reconciliation of the curators' sheet with the frozen baseline.

Works on the raw sheet: marked, copied and unannotated rows all count. Findings
are deleted baseline ids, ids that break a one-to-one join, changed cells of the
columns curators must not edit, and rows typed in again without their id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio import schemas
from curatio.functions.text import last_token
from curatio.operators import dependencies, groups, joins, rows, slips
from curatio.operators.rules import ERROR, WARN, enforce
from curatio.plans import duck
from curatio.plans.sheet import CLEAN_SHEET_SQL, clean
from curatio.session import new_run_dir
from curatio.sources.tables import read_table, write_table

# Columns curators must leave as the baseline has them.
COMPARED_TEXT = ["reference", "ec", "description"]
COMPARED_VALUES = ["k_eq", "temperature", "ionic_strength", "p_h", "p_mg", "k_prime"]
COMPARED = COMPARED_TEXT + COMPARED_VALUES
# Conditions that identify a measurement typed in again (the result k_eq is not compared).
REENTRY_MATCH = ["reference", "temperature", "ionic_strength", "p_h", "p_mg", "k_prime"]
# Attributes that belong to a whole baseline table.
TABLE_ATTRIBUTES = ["reference", "method", "eval", "ec", "enzyme_name", "reaction", "description"]
# The link parameter whose value is a baseline table code.
CODE_DELIMITER = "&T1="


def _measures_as_null(df: DataFrame) -> DataFrame:
    return rows.nan_as_null(df, [c for c in schemas.MEASURES if c in df.columns])


# --- DataFrame steps -------------------------------------------------------------


def deleted_ids(sheet: DataFrame, baseline: DataFrame) -> DataFrame:
    return joins.deleted_keys(baseline, sheet, "id")


def cardinality(sheet: DataFrame, baseline: DataFrame) -> DataFrame:
    return joins.cardinality_violations(sheet.select("id"), baseline.select("id"), "id", ("sheet", "baseline")).select(
        "side", "id", "n"
    )


def changed_cells(sheet: DataFrame, baseline: DataFrame) -> DataFrame:
    out = joins.changed_values(
        _measures_as_null(baseline), _measures_as_null(sheet), "id", COMPARED_TEXT, COMPARED_VALUES, "src_row"
    )
    return out.select(
        "id", "src_row", "column_name",
        F.col("old_text").alias("baseline_text"), F.col("new_text").alias("sheet_text"),
        F.col("old_value").alias("baseline_value"), F.col("new_value").alias("sheet_value"),
    )


def changed_by_column(changed: DataFrame) -> DataFrame:
    spark = changed.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(COMPARED)], "column_name string, _pos int")
    counts = changed.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_cells"), F.count_distinct("id").alias("n_ids")
    )
    # The nine compared column names are a fixed list, so they are broadcast.
    return (
        counts.join(F.broadcast(names), "column_name", "right")
        .select("column_name", F.coalesce("n_cells", F.lit(0)).alias("n_cells"), F.coalesce("n_ids", F.lit(0)).alias("n_ids"))
    )


def reentries(sheet: DataFrame, baseline: DataFrame, exceptions: DataFrame | None = None) -> DataFrame:
    out = joins.suspected_reentries(
        _measures_as_null(sheet), _measures_as_null(baseline), REENTRY_MATCH, "id", "id", ["src_row"], exceptions
    )
    return out.select("src_row", F.col("old_id").alias("id"))


def near_reentries(sheet: DataFrame, baseline: DataFrame) -> DataFrame:
    """Sheet rows without id that repeat all conditions of a baseline measurement but one: (src_row, id, column_name)."""
    new = _measures_as_null(sheet).where(F.col("id").isNull())
    return slips.one_column_apart(new, _measures_as_null(baseline), REENTRY_MATCH, "src_row", "id")


def findings(sheet: DataFrame, baseline: DataFrame, exceptions: DataFrame | None = None) -> DataFrame:
    """All reconciliation findings as (rule, severity, id, src_row, column_name)."""
    null_long, null_text = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    parts = [
        deleted_ids(sheet, baseline).select(F.lit("deleted_id").alias("rule"), F.lit(ERROR).alias("severity"), "id",
                                            null_long.alias("src_row"), null_text.alias("column_name")),
        cardinality(sheet, baseline).select(F.lit("join_cardinality"), F.lit(ERROR), "id", null_long, null_text),
        changed_cells(sheet, baseline).select(F.lit("changed_value"), F.lit(ERROR), "id", "src_row", "column_name"),
        reentries(sheet, baseline, exceptions).select(F.lit("reentry"), F.lit(WARN), "id", "src_row", null_text),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def table_codes(baseline: DataFrame) -> DataFrame:
    return baseline.select("id", last_token("url", CODE_DELIMITER).alias("table_code"))


def with_table_code(baseline: DataFrame) -> DataFrame:
    return baseline.withColumn("table_code", last_token("url", CODE_DELIMITER))


def table_conflicts(baseline: DataFrame) -> DataFrame:
    return groups.constant_within(with_table_code(baseline), ["table_code"], TABLE_ATTRIBUTES)


def coverage(sheet: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per baseline table code: rows, rows annotated in the clean sheet, rows deleted from the sheet."""
    held = (
        sheet.where(F.col("id").isNotNull()).select("id", F.lit(False).alias("_clean"))
        .unionByName(clean(sheet).where(F.col("id").isNotNull()).select("id", F.lit(True).alias("_clean")))
        .groupBy("id").agg(F.max("_clean").alias("_annotated"))
    )
    coded = with_table_code(baseline).where(F.col("table_code").isNotNull()).select("id", "table_code")
    return (
        coded.join(held, "id", "left")
        .groupBy("table_code")
        .agg(
            F.count(F.lit(1)).alias("n_ids"),
            F.count_if(F.coalesce("_annotated", F.lit(False))).alias("n_annotated"),
            F.count_if(F.col("_annotated").isNull()).alias("n_deleted"),
        )
    )


# --- jobs ------------------------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sheet"), read_table(spark, data_dir, "baseline")


def deleted_baseline_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return deleted_ids(*_inputs(spark, data_dir))


def join_cardinality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cardinality(*_inputs(spark, data_dir))


def changed_baseline_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return changed_cells(*_inputs(spark, data_dir))


def changed_cells_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return changed_by_column(changed_cells(*_inputs(spark, data_dir)))


def suspected_reentries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reentries(*_inputs(spark, data_dir))


def near_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which attributes of baseline measurements fix which others, with at most one row in a hundred against it."""
    return dependencies.near_dependencies(with_table_code(read_table(spark, data_dir, "baseline")), ["table_code", *TABLE_ATTRIBUTES])


def mistyped_reentries(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_reentries(*_inputs(spark, data_dir))


def baseline_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fail_on_error: bool = False
) -> DataFrame:
    """Write every finding as a table; optionally fail when an error-severity finding exists."""
    out_dir = out_dir or new_run_dir(spark, "baseline_reconciliation")
    path = write_table(findings(*_inputs(spark, data_dir)), os.path.join(out_dir, "findings"))
    found = spark.read.parquet(path)
    if fail_on_error:
        enforce(found)
    return found


def baseline_table_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_codes(read_table(spark, data_dir, "baseline"))


def baseline_table_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_conflicts(read_table(spark, data_dir, "baseline"))


def baseline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage(*_inputs(spark, data_dir))


# --- reference SQL (DuckDB) --------------------------------------------------------

_B = f"SELECT id, {', '.join(COMPARED_TEXT)}, {', '.join(duck.nan_null(c) + ' AS ' + c for c in COMPARED_VALUES)} FROM baseline"
_S = f"SELECT src_row, id, {', '.join(COMPARED_TEXT)}, {', '.join(duck.nan_null(c) + ' AS ' + c for c in COMPARED_VALUES)} FROM sheet"

DELETED_BASELINE_IDS_SQL = """
SELECT DISTINCT id FROM baseline WHERE id NOT IN (SELECT id FROM sheet WHERE id IS NOT NULL)
"""

JOIN_CARDINALITY_VIOLATIONS_SQL = """
SELECT 'sheet' AS side, id, count(*) AS n FROM sheet WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'baseline', id, count(*) FROM baseline WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

CHANGED_BASELINE_VALUES_SQL = f"""
WITH b AS ({_B}), s AS ({_S} WHERE id IS NOT NULL),
p AS (
  SELECT b.id, s.src_row, {', '.join(f'b.{c} AS b_{c}, s.{c} AS s_{c}' for c in COMPARED)}
  FROM b LEFT JOIN s ON b.id = s.id
)
{' UNION ALL '.join(
    f"SELECT id, src_row, '{c}' AS column_name, b_{c} AS baseline_text, s_{c} AS sheet_text, "
    f"CAST(NULL AS DOUBLE) AS baseline_value, CAST(NULL AS DOUBLE) AS sheet_value FROM p WHERE b_{c} IS DISTINCT FROM s_{c}"
    for c in COMPARED_TEXT
)}
UNION ALL
{' UNION ALL '.join(
    f"SELECT id, src_row, '{c}', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), b_{c}, s_{c} FROM p WHERE b_{c} IS DISTINCT FROM s_{c}"
    for c in COMPARED_VALUES
)}
"""

CHANGED_CELLS_BY_COLUMN_SQL = f"""
WITH c AS ({CHANGED_BASELINE_VALUES_SQL}),
n AS (SELECT * FROM (VALUES {', '.join(f"('{c}')" for c in COMPARED)}) t(column_name))
SELECT n.column_name, count(c.id) AS n_cells, count(DISTINCT c.id) AS n_ids
FROM n LEFT JOIN c ON n.column_name = c.column_name GROUP BY n.column_name
"""

SUSPECTED_REENTRIES_SQL = f"""
WITH b AS ({_B}), s AS ({_S})
SELECT s.src_row, b.id FROM s JOIN b
ON {' AND '.join(f's.{c} IS NOT DISTINCT FROM b.{c}' for c in REENTRY_MATCH)}
WHERE s.id IS NULL OR b.id IS NULL
"""

_SAME = [f"(s.{c} IS NOT DISTINCT FROM b.{c})::INT" for c in REENTRY_MATCH]
MISTYPED_REENTRIES_SQL = f"""
WITH b AS ({_B}), s AS ({_S})
SELECT s.src_row, b.id, CASE {' '.join(f"WHEN {same} = 0 THEN '{c}'" for c, same in zip(REENTRY_MATCH, _SAME, strict=True))} END AS column_name
FROM s JOIN b ON {' + '.join(_SAME)} = {len(_SAME) - 1} WHERE s.id IS NULL
"""

BASELINE_RECONCILIATION_SQL = f"""
SELECT 'deleted_id' AS rule, 'error' AS severity, id, CAST(NULL AS BIGINT) AS src_row, CAST(NULL AS VARCHAR) AS column_name
FROM ({DELETED_BASELINE_IDS_SQL})
UNION ALL SELECT 'join_cardinality', 'error', id, NULL, NULL FROM ({JOIN_CARDINALITY_VIOLATIONS_SQL})
UNION ALL SELECT 'changed_value', 'error', id, src_row, column_name FROM ({CHANGED_BASELINE_VALUES_SQL})
UNION ALL SELECT 'reentry', 'warn', id, src_row, NULL FROM ({SUSPECTED_REENTRIES_SQL})
"""

_CODE = "(CASE WHEN url IS NULL THEN NULL ELSE string_split(url, '&T1=')[-1] END)"

BASELINE_TABLE_CODES_SQL = f"SELECT id, {_CODE} AS table_code FROM baseline"

BASELINE_TABLE_CONFLICTS_SQL = f"""
WITH b AS (SELECT *, {_CODE} AS table_code FROM baseline),
cells AS ({' UNION ALL '.join(f"SELECT table_code, '{a}' AS column_name, {a} AS value FROM b" for a in TABLE_ATTRIBUTES)})
SELECT table_code, column_name, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values
FROM cells WHERE table_code IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1
"""

BASELINE_COVERAGE_SQL = f"""
WITH b AS (SELECT id, {_CODE} AS table_code FROM baseline),
c AS (SELECT DISTINCT id FROM ({CLEAN_SHEET_SQL}) WHERE id IS NOT NULL),
r AS (SELECT DISTINCT id FROM sheet WHERE id IS NOT NULL)
SELECT table_code, count(*) AS n_ids,
       count(*) FILTER (WHERE id IN (SELECT id FROM c)) AS n_annotated,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM r)) AS n_deleted
FROM b WHERE table_code IS NOT NULL GROUP BY table_code
"""

"""Audit of the curators' sheet: cleaning, row rules and table-level checks.

Each check sees a particular version of the sheet. Row rules see the raw sheet
or the sheet without rows marked for removal; table-level checks see the clean
sheet, whose five position cells are integers. Every check returns the rows or
groups that break it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio import schemas
from curatio.functions.text import all_present, nan_to_null
from curatio.operators import groups, renumber, rows, sequences
from curatio.operators.rules import ERROR, WARN, Rule, key_text, run_rules
from curatio.plans import duck
from curatio.session import new_run_dir
from curatio.sources.tables import read_table, write_table

POS = schemas.POSITION
KEY = schemas.TABLE_KEY
# Entry cells that mark a row for removal.
MARKERS = ("duplicate", "error")
# How the page column letter is written as a number.
SIDES = {"l": "1", "r": "2"}
# Page columns (part, page, col_lr) whose table numbering is known to have a gap in the printed review.
EXEMPT_PAGE_COLUMNS = [(6, 948, 2), (6, 949, 1)]
CLEAN_COLUMNS = [f.name for f in schemas.SHEET.fields]


# --- DataFrame steps -------------------------------------------------------------


def recoded(sheet: DataFrame) -> DataFrame:
    return rows.recode(sheet, "col_lr", SIDES)


def unmarked(sheet: DataFrame) -> DataFrame:
    """The sheet without rows marked duplicate or error."""
    return rows.drop_marked(sheet, "entry_nr", MARKERS)


def clean(sheet: DataFrame) -> DataFrame:
    """Annotated measurements with integer positions; NaN doubles become null."""
    out = rows.cast_ints(rows.drop_incomplete(unmarked(recoded(sheet)), POS), POS)
    return rows.nan_as_null(out, schemas.MEASURES).select(*CLEAN_COLUMNS)


def completeness(sheet: DataFrame) -> DataFrame:
    return rows.count_incomplete(sheet, POS)


def marked_without_id(sheet: DataFrame) -> DataFrame:
    marked = F.col("entry_nr").isin(*MARKERS)
    return rows.required_when(sheet, marked, "id").select("src_row", "reference", "entry_nr")


def partial(sheet: DataFrame) -> DataFrame:
    return rows.all_or_none(unmarked(sheet), POS).select("src_row", F.col("n_null").cast("int"))


def reference_spaces(sheet: DataFrame) -> DataFrame:
    return rows.forbid_pattern(unmarked(sheet), "reference", " ").select("src_row", "reference")


def uncastable_cells(sheet: DataFrame) -> DataFrame:
    ready = rows.drop_incomplete(unmarked(recoded(sheet)), POS)
    return rows.uncastable(ready, POS, "src_row")


def column_side(clean_sheet: DataFrame) -> DataFrame:
    return rows.allowed_values(clean_sheet, "col_lr", [1, 2]).select("src_row", "part", "page", "col_lr")


def repeated_ids(clean_sheet: DataFrame) -> DataFrame:
    return groups.unique_key(*groups.dealt_by_key("id", clean_sheet), ["id"])


def attribute_conflicts(clean_sheet: DataFrame) -> DataFrame:
    return groups.constant_within(clean_sheet, KEY, ["reference", "ec", "description"])


def entry_numbering(clean_sheet: DataFrame) -> DataFrame:
    return groups.exact_sequence(clean_sheet, KEY, "entry_nr").select(
        *KEY, "lo", "hi", "n", "n_distinct"
    )


def exempt_page_columns(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(EXEMPT_PAGE_COLUMNS, "part int, page int, col_lr int")


def table_numbering(clean_sheet: DataFrame, exempt: DataFrame | None = None) -> DataFrame:
    out = groups.dense_sequence(clean_sheet, ["part", "page", "col_lr"], "table_from_top")
    if exempt is not None:
        out = out.join(exempt, ["part", "page", "col_lr"], "left_anti")
    return out.select("part", "page", "col_lr", "lo", "hi", "n_distinct")


def page_gaps(clean_sheet: DataFrame) -> DataFrame:
    return sequences.missing_values(clean_sheet, ["part"], "page")


def page_gap_ranges(clean_sheet: DataFrame) -> DataFrame:
    return sequences.missing_ranges(clean_sheet, ["part"], "page").select(
        "part", "gap_start", "gap_end", F.least("n_values", F.lit(2**31 - 1)).cast("int").alias("n_pages")
    )


def copied_rows(sheet: DataFrame) -> DataFrame:
    return groups.copies(rows.nan_as_null(sheet, schemas.MEASURES), "src_row")


def added(clean_sheet: DataFrame) -> DataFrame:
    return clean_sheet.where(F.col("id").isNull()).select("src_row", *POS, "reference", "curator")


def curator_shares(sheet: DataFrame) -> DataFrame:
    return sheet.groupBy("curator").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(all_present(POS)).alias("n_annotated"),
        F.count_if(F.coalesce(F.col("entry_nr").isin(*MARKERS), F.lit(False))).alias("n_marked"),
    )


def profile(sheet: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: rows, exact nulls (NaN as null), approximate distinct non-null values.

    One pass with one global aggregate; distinct counts use HyperLogLog++ and
    are made exact where a column holds zero or one distinct value, using its
    min and max.
    """
    dtypes = dict(sheet.dtypes)
    aggs, names = [], []
    for c in sheet.columns:
        v = nan_to_null(c) if dtypes[c] == "double" else F.col(c)
        names.append(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__null"),
            F.approx_count_distinct(v, rsd).alias(f"{c}__approx"),
            F.min(v).cast("string").alias(f"{c}__min"),
            F.max(v).cast("string").alias(f"{c}__max"),
        ]
    wide = sheet.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__null").alias("n_null"),
            F.when(F.col(f"{c}__min").isNull(), F.lit(0).cast("long"))
            .when(F.col(f"{c}__min") == F.col(f"{c}__max"), F.lit(1).cast("long"))
            .otherwise(F.greatest(F.col(f"{c}__approx"), F.lit(2).cast("long")))
            .alias("approx_distinct"),
        )
        for c in names
    ])
    return wide.select("n_rows", F.explode(cells).alias("c")).select(
        "c.column_name", "n_rows", "c.n_null", "c.approx_distinct"
    )


def condition_quantiles(sheet: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of temperature and pH per EC class (text before the first '.')."""
    ec_class = F.regexp_replace(F.substring_index(F.col("ec"), ".", 1), r"^\s+|\s+$", "")
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = []
    for c in ("temperature", "p_h"):
        v = nan_to_null(c)
        q = F.percentile_approx(v, probs, accuracy)
        aggs += [F.count(v).alias(f"n_{c}"), q.alias(f"_{c}_q")]
    g = sheet.groupBy(ec_class.alias("ec_class")).agg(*aggs)
    out = [F.col("ec_class")]
    for c in ("temperature", "p_h"):
        out.append(F.col(f"n_{c}"))
        for i, name in enumerate(("q25", "q50", "q75")):
            out.append(F.element_at(F.col(f"_{c}_q"), i + 1).cast("double").alias(f"{c}_{name}"))
    return g.select(*out)


def audit(sheet: DataFrame, exempt: DataFrame | None = None, clean_sheet: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All sheet rules stacked as (rule, severity, src_row, group_key, detail), and the clean sheet.

    ``clean_sheet``, when given, is the already written clean form of ``sheet``; the
    table-level rules then read it instead of cleaning the raw sheet once per rule.
    """
    cs = clean(sheet) if clean_sheet is None else clean_sheet

    def row(detail):
        return lambda df: [F.col("src_row"), F.lit(""), detail]

    def grp(keys, detail):
        return lambda df: [F.lit(None), key_text(keys), detail]

    rules = [
        Rule("marked_without_id", ERROR, lambda: marked_without_id(sheet), row(F.concat(F.lit("entry_nr="), F.col("entry_nr")))),
        Rule("partial_position", ERROR, lambda: partial(sheet), row(F.concat(F.lit("n_null="), F.col("n_null").cast("string")))),
        Rule("reference_space", ERROR, lambda: reference_spaces(sheet), row(F.concat(F.lit("reference="), F.col("reference")))),
        Rule("uncastable", ERROR, lambda: uncastable_cells(sheet),
             row(F.concat(F.col("column_name"), F.lit("="), F.col("value")))),
        Rule("repeated_id", ERROR, lambda: repeated_ids(cs), grp(["id"], F.concat(F.lit("n="), F.col("n").cast("string")))),
        Rule("table_attribute", ERROR, lambda: attribute_conflicts(cs),
             grp([*KEY, "column_name"], F.concat(F.lit("n_values="), F.col("n_values").cast("string")))),
        Rule("entry_numbering", ERROR, lambda: entry_numbering(cs),
             grp(KEY, F.concat_ws(",", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in ("lo", "hi", "n", "n_distinct")]))),
        Rule("table_numbering", ERROR, lambda: table_numbering(cs, exempt),
             grp(["part", "page", "col_lr"], F.concat_ws(",", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in ("lo", "hi", "n_distinct")]))),
        Rule("column_side", ERROR, lambda: column_side(cs), row(F.concat(F.lit("col_lr="), F.col("col_lr").cast("string")))),
        Rule("missing_page", WARN, lambda: page_gaps(cs), grp(["part", "page"], F.lit("no sheet row"))),
    ]
    layout = [("src_row", "bigint"), ("group_key", "string"), ("detail", "string")]
    return run_rules(rules, layout), cs


# --- jobs ------------------------------------------------------------------------


def _sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet")


def clean_sheet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean sheet as a Parquet table and return it, read back."""
    out_dir = out_dir or new_run_dir(spark, "clean_sheet")
    path = write_table(clean(_sheet(spark, data_dir)), os.path.join(out_dir, "clean_sheet"))
    return spark.read.parquet(path)


def sheet_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None, fail_on_error: bool = False) -> DataFrame:
    """Write the clean sheet and all violations; optionally fail when an error-severity rule fired."""
    from curatio.operators.rules import enforce

    out_dir = out_dir or new_run_dir(spark, "sheet_audit")
    sheet = _sheet(spark, data_dir)
    # The clean sheet is written once and read back, so the six table-level rules share
    # one cleaning pass and a lost task recomputes from the written table.
    cs = spark.read.parquet(write_table(clean(sheet), os.path.join(out_dir, "clean_sheet")))
    violations, _ = audit(sheet, exempt_page_columns(spark), clean_sheet=cs)
    found = spark.read.parquet(write_table(violations, os.path.join(out_dir, "violations")))
    if fail_on_error:
        enforce(found)
    return found


def position_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return completeness(_sheet(spark, data_dir))


def marked_rows_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return marked_without_id(_sheet(spark, data_dir))


def partial_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return partial(_sheet(spark, data_dir))


def references_with_space(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference_spaces(_sheet(spark, data_dir))


def uncastable_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return uncastable_cells(_sheet(spark, data_dir))


def invalid_column_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_side(clean(_sheet(spark, data_dir)))


def repeated_sheet_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_ids(clean(_sheet(spark, data_dir)))


def table_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribute_conflicts(clean(_sheet(spark, data_dir)))


def entry_numbering_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return entry_numbering(clean(_sheet(spark, data_dir)))


def entry_number_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest changed, removed or added rows that number each wrongly numbered printed table 1, 2, 3 and so on."""
    rows = clean(_sheet(spark, data_dir))
    wrong = entry_numbering(rows).select(*KEY)
    return renumber.renumber(rows.select(*KEY, "src_row", "entry_nr").join(wrong, KEY, "left_semi"), KEY, "src_row", "entry_nr")


def table_numbering_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_numbering(clean(_sheet(spark, data_dir)), exempt_page_columns(spark))


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_gaps(clean(_sheet(spark, data_dir)))


def missing_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_gap_ranges(clean(_sheet(spark, data_dir)))


def copied_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return copied_rows(_sheet(spark, data_dir))


def added_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return added(clean(_sheet(spark, data_dir)))


def curator_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return curator_shares(_sheet(spark, data_dir))


def approx_sheet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(_sheet(spark, data_dir))


def approx_condition_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return condition_quantiles(_sheet(spark, data_dir))


# --- reference SQL (DuckDB, tables as views under their names) --------------------

_UNMARKED = "(entry_nr IS NULL OR entry_nr NOT IN ('duplicate', 'error'))"
_TYPED = ", ".join(
    f"{duck.to_int(duck.recoded_col_lr() if c == 'col_lr' else c)} AS {c}" for c in POS
)
_MEASURES = ", ".join(f"{duck.nan_null(c)} AS {c}" for c in schemas.MEASURES)

CLEAN_SHEET_SQL = f"""
SELECT src_row, id, reference, ec, description, k_eq, k_prime, temperature, ionic_strength, p_h, p_mg,
       part, page, col_lr, table_from_top, entry_nr, curator
FROM (
  SELECT src_row, id, reference, ec, description, {_MEASURES}, {_TYPED}, curator
  FROM sheet
  WHERE {_UNMARKED} AND part IS NOT NULL AND page IS NOT NULL AND col_lr IS NOT NULL
    AND table_from_top IS NOT NULL AND entry_nr IS NOT NULL
    AND {' AND '.join(duck.converts(duck.recoded_col_lr() if c == 'col_lr' else c) for c in POS)}
)
"""

POSITION_COMPLETENESS_SQL = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in POS)}) AS n_incomplete
FROM sheet
"""

MARKED_ROWS_WITHOUT_ID_SQL = """
SELECT src_row, reference, entry_nr FROM sheet
WHERE entry_nr IN ('duplicate', 'error') AND id IS NULL
"""

_NNULL = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in POS)
PARTIAL_POSITIONS_SQL = f"""
SELECT src_row, n_null FROM (SELECT src_row, {_NNULL} AS n_null FROM sheet WHERE {_UNMARKED})
WHERE n_null BETWEEN 1 AND 4
"""

REFERENCES_WITH_SPACE_SQL = f"""
SELECT src_row, reference FROM sheet WHERE {_UNMARKED} AND strpos(reference, ' ') > 0
"""

UNCASTABLE_POSITIONS_SQL = f"""
WITH ready AS (
  SELECT src_row, part, page, {duck.recoded_col_lr()} AS col_lr, table_from_top, entry_nr FROM sheet
  WHERE {_UNMARKED} AND {' AND '.join(f'{c} IS NOT NULL' for c in POS)}
), cells AS (
  {' UNION ALL '.join(f"SELECT src_row, '{c}' AS column_name, {c} AS value FROM ready" for c in POS)}
)
SELECT src_row, column_name, value FROM cells WHERE NOT {duck.converts('value')}
"""

INVALID_COLUMN_SIDE_SQL = f"""
SELECT src_row, part, page, col_lr FROM ({CLEAN_SHEET_SQL}) WHERE col_lr NOT IN (1, 2)
"""

REPEATED_SHEET_IDS_SQL = f"""
SELECT id, count(*) AS n FROM ({CLEAN_SHEET_SQL}) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

TABLE_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH c AS ({CLEAN_SHEET_SQL}),
cells AS (
  {' UNION ALL '.join(f"SELECT part, page, col_lr, table_from_top, '{a}' AS column_name, {a} AS value FROM c" for a in ('reference', 'ec', 'description'))}
)
SELECT part, page, col_lr, table_from_top, column_name, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values
FROM cells GROUP BY ALL HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1
"""

ENTRY_NUMBERING_VIOLATIONS_SQL = f"""
SELECT part, page, col_lr, table_from_top, min(entry_nr) AS lo, max(entry_nr) AS hi, count(*) AS n,
       count(DISTINCT entry_nr) AS n_distinct
FROM ({CLEAN_SHEET_SQL}) GROUP BY ALL
HAVING NOT (min(entry_nr) = 1 AND max(entry_nr) = count(*) AND count(*) = count(DISTINCT entry_nr))
"""

TABLE_NUMBERING_VIOLATIONS_SQL = f"""
SELECT part, page, col_lr, min(table_from_top) AS lo, max(table_from_top) AS hi,
       count(DISTINCT table_from_top) AS n_distinct
FROM ({CLEAN_SHEET_SQL})
WHERE (part, page, col_lr) NOT IN ({', '.join(f'({a}, {b}, {c})' for a, b, c in EXEMPT_PAGE_COLUMNS)})
GROUP BY ALL
HAVING NOT (min(table_from_top) = 1 AND max(table_from_top) = count(DISTINCT table_from_top))
"""

MISSING_PAGES_SQL = f"""
WITH c AS ({CLEAN_SHEET_SQL}),
b AS (SELECT part, min(page) AS lo, max(page) AS hi FROM c GROUP BY part),
p AS (SELECT part, unnest(range(lo + 1, hi)) AS page FROM b)
SELECT part, CAST(page AS INTEGER) AS page FROM p
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.part = p.part AND c.page = p.page)
"""

MISSING_PAGE_RANGES_SQL = f"""
WITH d AS (SELECT DISTINCT part, page FROM ({CLEAN_SHEET_SQL})),
s AS (SELECT part, page, lag(page) OVER (PARTITION BY part ORDER BY page) AS prev FROM d)
SELECT part, prev + 1 AS gap_start, page - 1 AS gap_end, page - prev - 1 AS n_pages FROM s WHERE page - prev > 1
"""

_ALL_BUT_ROW = [f.name for f in schemas.SHEET.fields if f.name != "src_row"]
COPIED_SHEET_ROWS_SQL = f"""
WITH s AS (
  SELECT src_row, {', '.join(duck.nan_null(c) + ' AS ' + c if c in schemas.MEASURES else c for c in _ALL_BUT_ROW)} FROM sheet
), g AS (
  SELECT src_row,
         min(src_row) OVER (PARTITION BY {', '.join(_ALL_BUT_ROW)}) AS first_src_row,
         count(*) OVER (PARTITION BY {', '.join(_ALL_BUT_ROW)}) AS n
  FROM s
)
SELECT src_row, first_src_row, n FROM g WHERE n > 1 AND src_row <> first_src_row
"""

ADDED_ROWS_SQL = f"""
SELECT src_row, part, page, col_lr, table_from_top, entry_nr, reference, curator
FROM ({CLEAN_SHEET_SQL}) WHERE id IS NULL
"""

CURATOR_PROGRESS_SQL = f"""
SELECT curator, count(*) AS n_rows,
       count(*) FILTER (WHERE {' AND '.join(f'{c} IS NOT NULL' for c in POS)}) AS n_annotated,
       count(*) FILTER (WHERE entry_nr IN ('duplicate', 'error')) AS n_marked
FROM sheet GROUP BY curator
"""


def _detail(pairs: list[str]) -> str:
    return " || ',' || ".join(f"'{c}=' || CAST({c} AS VARCHAR)" for c in pairs)


def _gk(cols: list[str]) -> str:
    return " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols)


SHEET_AUDIT_SQL = f"""
SELECT 'marked_without_id' AS rule, 'error' AS severity, src_row, '' AS group_key, 'entry_nr=' || entry_nr AS detail
FROM ({MARKED_ROWS_WITHOUT_ID_SQL})
UNION ALL SELECT 'partial_position', 'error', src_row, '', 'n_null=' || CAST(n_null AS VARCHAR) FROM ({PARTIAL_POSITIONS_SQL})
UNION ALL SELECT 'reference_space', 'error', src_row, '', 'reference=' || reference FROM ({REFERENCES_WITH_SPACE_SQL})
UNION ALL SELECT 'uncastable', 'error', src_row, '', column_name || '=' || value FROM ({UNCASTABLE_POSITIONS_SQL})
UNION ALL SELECT 'repeated_id', 'error', NULL, {_gk(['id'])}, 'n=' || CAST(n AS VARCHAR) FROM ({REPEATED_SHEET_IDS_SQL})
UNION ALL SELECT 'table_attribute', 'error', NULL, {_gk([*KEY, 'column_name'])}, 'n_values=' || CAST(n_values AS VARCHAR)
  FROM ({TABLE_ATTRIBUTE_CONFLICTS_SQL})
UNION ALL SELECT 'entry_numbering', 'error', NULL, {_gk(KEY)}, {_detail(['lo', 'hi', 'n', 'n_distinct'])}
  FROM ({ENTRY_NUMBERING_VIOLATIONS_SQL})
UNION ALL SELECT 'table_numbering', 'error', NULL, {_gk(['part', 'page', 'col_lr'])}, {_detail(['lo', 'hi', 'n_distinct'])}
  FROM ({TABLE_NUMBERING_VIOLATIONS_SQL})
UNION ALL SELECT 'column_side', 'error', src_row, '', 'col_lr=' || CAST(col_lr AS VARCHAR) FROM ({INVALID_COLUMN_SIDE_SQL})
UNION ALL SELECT 'missing_page', 'warn', NULL, {_gk(['part', 'page'])}, 'no sheet row' FROM ({MISSING_PAGES_SQL})
"""

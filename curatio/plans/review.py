"""The literature review on the project's own files.

Search exports come in tagged text form, ratings and exclusion terms as workbook sheets,
and the citation crosswalk as CSV. Each is read once into a typed table; loading a file
twice changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio import schemas
from curatio.plans import crosswalk, literature
from curatio.session import new_run_dir
from curatio.sources.csv import missing_as_null, read_csv_table
from curatio.sources.tables import write_table
from curatio.sources.tagged import read_tagged_exports
from curatio.sources.workbook import read_workbook_sheet


def reviewed(hits: DataFrame, ratings: DataFrame, terms: DataFrame, bibliography: DataFrame) -> DataFrame:
    """One row per paper: its searches, its screening status, whether the bibliography has it, and how many listed terms it holds."""
    hits = hits.where("pmid is not null")
    known = crosswalk.hits_overlap(hits, bibliography).select("pmid").distinct().withColumn("_known", F.lit(True))
    terms_held = literature.term_matches(terms, hits)[1].groupBy("pmid").agg(F.count(F.lit(1)).alias("n_terms"))
    papers = literature.pooled(hits).join(literature.screened(hits, literature.latest(ratings)), "pmid")
    return papers.join(known, "pmid", "left").join(terms_held, "pmid", "left").select(
        "pmid", "searches", "status", F.col("_known").isNotNull().alias("in_bibliography"), F.coalesce("n_terms", F.lit(0)).alias("n_terms"))


def review_from_files(spark: SparkSession, exports_dir: str, workbook_dir: str, crosswalk_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read all files, write the repeated identifiers of the crosswalk and the review table, and return the latter.

    ``exports_dir`` has one folder of tagged exports per search; ``workbook_dir`` has workbooks
    with the sheets 'ratings' and 'terms'.
    """
    out_dir = out_dir or new_run_dir(spark, "review_from_files")
    read = {
        "hits": read_tagged_exports(spark, exports_dir),
        "crosswalk": read_csv_table(spark, crosswalk_dir, schemas.CROSSWALK),
        **{name: missing_as_null(read_workbook_sheet(spark, workbook_dir, name, schemas.TABLES[name])).drop("file_name", "row_number")
           for name in ("ratings", "terms")},
    }
    tables = {name: spark.read.parquet(write_table(rows, os.path.join(out_dir, "input", name))) for name, rows in read.items()}
    write_table(crosswalk.identifier_repeats(tables["crosswalk"]), os.path.join(out_dir, "crosswalk_repeats"))
    review = reviewed(tables["hits"], tables["ratings"], tables["terms"], tables["crosswalk"])
    return spark.read.parquet(write_table(review, os.path.join(out_dir, "review")))


# --- reference SQL (DuckDB); the four tables as read from their files go in by name ---

_TERM_PATTERN = literature.TERM_PATTERNS_SQL.replace("{", "{{").replace("}", "}}")
REVIEW_SQL = f"""
WITH hits AS ({{hits}}), ratings AS ({{ratings}}), terms AS ({{terms}}), crosswalk AS ({{crosswalk}}),
s AS ({literature.LITERATURE_SCREENING_SQL.replace("{", "{{").replace("}", "}}")}),
k AS (SELECT DISTINCT pmid FROM ({crosswalk.CROSSWALK_HITS_OVERLAP_SQL.replace("{", "{{").replace("}", "}}")})),
tl AS ({_TERM_PATTERN}),
n AS (SELECT a.pmid, count(DISTINCT tl.term) AS n_terms
      FROM tl JOIN (SELECT DISTINCT pmid, lower(abstract) AS abstract FROM hits) a ON regexp_matches(a.abstract, tl.pattern) GROUP BY a.pmid)
SELECT h.pmid, h.searches, s.status, h.pmid IN (SELECT pmid FROM k WHERE pmid IS NOT NULL) AS in_bibliography, coalesce(n.n_terms, 0) AS n_terms
FROM (SELECT pmid, list_sort(list(DISTINCT search)) AS searches FROM hits WHERE pmid IS NOT NULL GROUP BY pmid) h
JOIN s ON s.pmid = h.pmid LEFT JOIN n ON n.pmid = h.pmid
"""

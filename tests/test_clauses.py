"""Behaviour that a result table alone doesn't show: order, files written, arrival order, file systems, extremes.

All rows are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from curatio.plans import catalog, crosswalk
from curatio.streaming import jobs
from table_checks import data_root, rows_of

SMALL = "sf0.001"


def _ratings_in_files(spark, folder, newest_first):
    """The ratings in three files by load time, in the given order of arrival."""
    ratings = spark.read.parquet(os.path.join(data_root(), SMALL, "ratings.parquet"))
    at = F.unix_timestamp("loaded_at")
    cuts = ratings.select(at.cast("double").alias("at")).approxQuantile("at", [0.33, 0.66], 0.0)
    parts = [ratings.where(at < cuts[0]), ratings.where((at >= cuts[0]) & (at < cuts[1])), ratings.where(at >= cuts[1])]
    for part in reversed(parts) if newest_first else parts:
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, "ratings.parquet"))


def test_daily_counts_do_not_depend_on_arrival_order(spark, tmp_path):
    want = sorted(rows_of(jobs.ratings_daily_stream(spark, os.path.join(data_root(), SMALL))))
    for newest_first in (True, False):
        folder = str(tmp_path / str(newest_first))
        _ratings_in_files(spark, folder, newest_first)
        assert sorted(rows_of(jobs.ratings_daily_stream(spark, f"file://{folder}"))) == want


def test_worklists_come_sorted_and_the_comment_list_is_written(spark, data_dir, tmp_path):
    key = ["part", "page", "col_lr", "table_from_top"]
    codes = catalog.missing_codes_worklist(spark, data_dir).select(*key).collect()
    out = str(tmp_path)
    comments = catalog.missing_comments_worklist(spark, data_dir, out).select(*key).collect()
    assert codes == sorted(codes) and comments == sorted(comments)
    (part,) = [f for f in os.listdir(f"{out}/missing_table_comments") if f.endswith(".csv")]
    lines = open(f"{out}/missing_table_comments/{part}", encoding="utf-8").read().splitlines()
    assert lines[0] == "part,page,col_lr,table_from_top,reference,manually_spellchecked,comment"
    assert [tuple(map(int, x.split(",")[:4])) for x in lines[1:]] == [tuple(r) for r in comments]


def test_crosswalk_audit_writes_the_rows_sharing_a_doi(spark, data_dir, tmp_path):
    crosswalk.crosswalk_audit(spark, data_dir, str(tmp_path))
    written = spark.read.parquet(str(tmp_path / "doi_duplicate_rows"))
    assert sorted(map(str, rows_of(written))) == sorted(map(str, rows_of(crosswalk.crosswalk_doi_duplicate_rows(spark, data_dir))))

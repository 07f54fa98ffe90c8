"""Jobs whose result SQL cannot state exactly: checked against exact answers, round trips and held-out accuracy."""

from __future__ import annotations

import io
import os
import re
import tempfile
import tracemalloc
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import data_root, rows_of
from curatio.plans import crosswalk, literature, sheet
from curatio.sources.tables import read_table
from curatio.streaming import jobs
from curatio.streaming.tables import versions


def test_profile_nulls_exact_and_distincts_close(spark, data_dir):
    raw = read_table(spark, data_dir, "sheet")
    got = {r.column_name: r for r in sheet.approx_sheet_profile(spark, data_dir).collect()}
    pdf = raw.toPandas()
    assert set(got) == set(pdf.columns)
    for c in pdf.columns:
        s = pdf[c]
        assert got[c].n_rows == len(pdf)
        assert got[c].n_null == int(s.isna().sum())
        exact = s.dropna().nunique()
        assert abs(got[c].approx_distinct - exact) <= max(1, 0.05 * exact)


def test_condition_quantiles_bracket_the_data(spark, data_dir):
    raw = read_table(spark, data_dir, "sheet").toPandas()
    ec_class = raw["ec"].str.split(".").str[0].str.strip()
    got = {r.ec_class: r for r in sheet.approx_condition_quantiles(spark, data_dir).collect()}
    for key, grp in raw.groupby(ec_class, dropna=False):
        r = got[None if isinstance(key, float) else key]
        for c in ("temperature", "p_h"):
            v = np.sort(grp[c].dropna().to_numpy())
            assert getattr(r, f"n_{c}") == len(v)
            for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
                q = getattr(r, f"{c}_{name}")
                if len(v) == 0:
                    assert q is None
                    continue
                # An observed value with about p of the values below it (rank error within 1/accuracy).
                assert q in v
                below, at_most = np.mean(v < q), np.mean(v <= q)
                assert below <= p + 1e-3 and at_most >= p - 1e-3


def test_publication_clusters_equal_union_find(spark, data_dir):
    cw = read_table(spark, data_dir, "crosswalk").toPandas()
    parent: dict[str, str] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for r in cw.itertuples():
        ids = []
        if r.reference_code is not None:
            ids.append(f"reference_code:{r.reference_code}")
        if r.pmid is not None:
            ids.append(f"pmid:{r.pmid}")
        if r.doi is not None and r.doi.strip():
            ids.append(f"doi:{r.doi.strip().lower()}")
        for i in ids:
            find(i)
        for a, b in zip(ids, ids[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    want_groups: dict[str, set] = {}
    for n in parent:
        want_groups.setdefault(find(n), set()).add(n)
    got = crosswalk.publication_clusters(spark, data_dir).collect()
    got_groups: dict[str, set] = {}
    for r in got:
        got_groups.setdefault(r.cluster, set()).add(f"{r.id_type}:{r.id_value}")
    assert sorted(map(sorted, got_groups.values())) == sorted(map(sorted, want_groups.values()))
    for r in got:
        assert r.cluster_size == len(got_groups[r.cluster])


def _auc(scores, labels) -> float:
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_streaming_resume_loses_and_repeats_nothing(spark):
    source = os.path.join(data_root(), "odd")
    ratings = read_table(spark, source, "ratings")
    work = tempfile.mkdtemp(prefix="curatio-stream-")
    table = os.path.join(work, "ratings.parquet")
    first, second = ratings.randomSplit([0.5, 0.5], seed=11)
    first.repartition(3).write.mode("append").parquet(table)
    out, state = os.path.join(work, "out"), os.path.join(work, "state")
    jobs.ratings_current_stream(spark, work, out, state)
    # More files arrive; the same job resumes from its checkpoint.
    second.repartition(3).write.mode("append").parquet(table)
    again = jobs.ratings_current_stream(spark, work, out, state)
    want = literature.latest(ratings).select("pmid", "stage", "rater", "verdict", "rated_at")
    assert sorted(rows_of(again), key=str) == sorted(rows_of(want), key=str)
    # A third run with nothing new changes nothing.
    assert sorted(rows_of(jobs.ratings_current_stream(spark, work, out, state)), key=str) == sorted(rows_of(want), key=str)


@pytest.mark.parametrize(("job", "table"), [
    (jobs.ratings_daily_stream, "daily_counts"),
    (jobs.ratings_current_stream, "current_verdicts"),
    (jobs.screening_counts_stream, "status_counts"),
])
def test_streams_take_small_files_together(spark, job, table):
    work = tempfile.mkdtemp(prefix="curatio-stream-")
    for name in ("hits", "ratings"):
        read_table(spark, os.path.join(data_root(), "odd"), name).repartition(5).write.parquet(os.path.join(work, f"{name}.parquet"))
    out = os.path.join(work, "out")
    job(spark, work, out, os.path.join(work, "state"))
    assert len(versions(spark, os.path.join(out, table))) == 1


def _ods(rows: list[list[str | None]], sheet_name: str) -> bytes:
    t = "urn:oasis:names:tc:opendocument:xmlns:table:1.0"
    o = "urn:oasis:names:tc:opendocument:xmlns:office:1.0"
    x = "urn:oasis:names:tc:opendocument:xmlns:text:1.0"
    body = []
    for row in rows:
        cells = "".join(
            '<table:table-cell/>' if v is None else f'<table:table-cell office:value-type="string"><text:p>{v}</text:p></table:table-cell>'
            for v in row
        )
        body.append(f"<table:table-row>{cells}<table:table-cell table:number-columns-repeated=\"1000\"/></table:table-row>")
    body.append('<table:table-row table:number-rows-repeated="100000"><table:table-cell/></table:table-row>')
    xml = (
        f'<?xml version="1.0" encoding="UTF-8"?><office:document-content xmlns:office="{o}" xmlns:table="{t}" xmlns:text="{x}">'
        f'<office:body><office:spreadsheet><table:table table:name="other"><table:table-row><table:table-cell office:value-type="string"><text:p>no</text:p></table:table-cell></table:table-row></table:table>'
        f'<table:table table:name="{sheet_name}">{"".join(body)}</table:table></office:spreadsheet></office:body></office:document-content>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("mimetype", "application/vnd.oasis.opendocument.spreadsheet")
        z.writestr("content.xml", xml)
    return buf.getvalue()

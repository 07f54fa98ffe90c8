"""What exemptions excuse, and how a blocked run ends. All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from curatio import schemas
from curatio.plans.exemptions import excused_keys


def _tables(spark, sheet_rows, baseline_ids=()):
    def table(name, rows):
        names = [f.name for f in schemas.TABLES[name].fields]
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.TABLES[name])

    return [table("sheet", sheet_rows), table("baseline", [{"id": i, "reference": "90AAA"} for i in baseline_ids]), table("manual_codes", []), table("comments", [])], table


def _row(src_row, page, nth="1", **cells):
    return {"src_row": src_row, "id": f"i{src_row}", "reference": "90AAA", "part": "1", "page": page, "col_lr": "1", "table_from_top": nth, "entry_nr": "1", **cells}


def test_an_exempt_publication_lists_only_rows_that_break_the_rule(spark):
    rows = [_row(i, "1") for i in range(20)] + [_row(20, "1", entry_nr="error", id=None), _row(21, "1", entry_nr="error"), _row(22, "1", id=None)]
    (raw, *_), table = _tables(spark, rows)
    keys = excused_keys(table("exemptions", [{"kind": "reference", "id": "90AAA"}]), raw)
    assert [tuple(k) for k in keys.collect()] == [("marked_without_id", "20")]

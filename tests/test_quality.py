"""Row counts, previews, shard unions and the quality check."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tracelens.plans import quality, reference_sql
from tracelens.sources.tables import read_table


@pytest.mark.parametrize("which", ["root_small", "root_odd"])
def test_row_counts(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(quality.run_table_row_counts(spark, root), duck(root), reference_sql("table_row_counts"))


def test_preview_rows_come_from_the_table(spark, root_small):
    te = read_table(spark, root_small, "task_events")
    got = quality.run_table_preview(spark, root_small)
    assert got.schema == te.schema
    rows = got.collect()
    assert len(rows) == 3
    assert got.exceptAll(te).count() == 0


def test_union_keeps_duplicates_and_order(spark, root_small):
    tu = read_table(spark, root_small, "task_usage")
    cols = tu.columns
    a = tu.select(*reversed(cols))
    b = tu.select(*cols[3:], *cols[:3])
    out = quality.union_shards([a, b, a], cols)
    assert out.columns == cols
    assert out.count() == 3 * tu.count()
    assert out.exceptAll(tu.unionByName(tu).unionByName(tu)).count() == 0


@pytest.mark.parametrize("which", ["root_small", "root_odd"])
def test_quality_counts_and_stored_rows(spark, request, which, scratch):
    root = request.getfixturevalue(which)
    tables = quality.read_trace(spark, root)
    out = os.path.join(scratch, "checked")
    counts = quality.trace_quality_check(tables, out)
    assert_same(counts, duck(root), reference_sql("trace_quality_check"))
    for name, df in tables.items():
        stored = spark.read.parquet(os.path.join(out, name))
        clean = stored.filter(F.col("status") == "clean")
        # Every clean row passes, occurs once in storage, and the stored copies
        # add up to the table.
        assert clean.filter(F.size("failed_checks") > 0).count() == 0
        assert stored.agg(F.sum("copies")).first()[0] == df.count()
        # Each distinct good row is kept once, and only surplus copies go.
        assert clean.select(*df.columns).distinct().count() == clean.count()
        surplus = F.size(F.array_remove("failed_checks", "repeated_row")) == 0
        lost = stored.filter((F.col("status") == "quarantine") & surplus).select(*df.columns)
        assert lost.exceptAll(clean.select(*df.columns)).count() == 0


def test_an_empty_table_counts_as_zero(spark, root_small, scratch):
    tables = quality.read_trace(spark, root_small)
    tables["task_constraints"] = tables["task_constraints"].limit(0)
    counts = quality.trace_quality_check(tables, os.path.join(scratch, "checked")).filter("table_name = 'task_constraints'").collect()
    assert len(counts) == 5 and all(r.num_rows == 0 for r in counts)

"""The exported job log against SQL, and its text against its rows."""

from __future__ import annotations

import glob

import pytest

from tests.oracle import assert_same, duck
from tracelens.plans import export, reference_sql


@pytest.mark.parametrize("which", ["root_small", "root_medium", "root_odd"])
def test_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same(export.run_export_workload(spark, root), duck(root), reference_sql("export_workload")) > 0


def test_text_has_all_fields_in_order(spark, root_small, scratch):
    log = export.run_export_workload(spark, root_small)
    export.write_workload_log(log, f"{scratch}/swf")
    lines = [line.split() for path in sorted(glob.glob(f"{scratch}/swf/part-*")) for line in open(path)]
    rows = log.orderBy("job_number").collect()
    assert [int(fields[0]) for fields in lines] == list(range(1, len(rows) + 1))
    for fields, r in zip(lines, rows):
        assert len(fields) == 18 and set(fields[6:10] + fields[15:]) == {"-1"}
        assert [int(fields[i]) for i in (1, 2, 3, 4, 10, 11, 13, 14)] == [r.submit_seconds, r.wait_seconds, r.run_seconds, r.num_tasks, r.status, r.user_number, r.name_number, r.queue]
        assert float(fields[5]) == r.cpu_seconds

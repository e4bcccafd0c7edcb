"""The command line runs the report and the quality check into new folders."""

from __future__ import annotations

import os

from tracelens.__main__ import main
from tracelens.plans.report import REPORT_SCHEMA
from tracelens.sources.sinks import read_result_csv


def test_report_and_quality_from_the_command_line(spark, root_small, scratch):
    main(["report", "--root", root_small, "--out", os.path.join(scratch, "report")])
    saved = read_result_csv(spark, os.path.join(scratch, "report"), REPORT_SCHEMA)
    assert saved.filter("analysis = 'q2'").count() == 3
    main(["quality", "--root", root_small, "--out", os.path.join(scratch, "checked")])
    assert os.path.isdir(os.path.join(scratch, "checked", "task_events", "status=clean"))


def test_convert_from_the_command_line(spark, root_small, scratch):
    from tracelens.sources.convert import read_converted
    from tracelens.sources.csv import write_positional_csv
    from tracelens.plans.report import trace_report
    from tracelens.schemas import TABLES
    from tracelens.sources.tables import read_table

    for t in TABLES:
        write_positional_csv(read_table(spark, root_small, t), os.path.join(scratch, "raw", t))
    main(["convert", "--raw", os.path.join(scratch, "raw"), "--out", os.path.join(scratch, "trace")])
    te = read_table(spark, root_small, "task_events")
    got = read_converted(spark, os.path.join(scratch, "trace"), "task_events")
    assert got.count() == te.count()
    assert got.drop("day").exceptAll(te).count() == 0
    # The analyses read the converted folder as they read the source tables.
    main(["report", "--root", os.path.join(scratch, "trace"), "--out", os.path.join(scratch, "report")])
    saved = read_result_csv(spark, os.path.join(scratch, "report"), REPORT_SCHEMA)
    want = trace_report(*(read_table(spark, root_small, t) for t in ("machine_events", "job_events", "task_events", "task_usage")))
    assert saved.count() == want.count()
    main(["quality", "--root", os.path.join(scratch, "trace"), "--out", os.path.join(scratch, "checked")])
    assert os.path.isdir(os.path.join(scratch, "checked", "task_constraints", "status=clean"))

"""Stored states equal one pass over all events, however these are split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tracelens.plans import reference_sql, state
from tracelens.schemas import SCHEDULE, SUBMIT
from tracelens.sources.tables import read_table

KINDS = {
    "task": ("task_events", "task_state_upsert", state.merge_task_state, state.compact_task_state, state.read_task_state),
    "machine": ("machine_events", "machine_state_upsert", state.merge_machine_state, state.compact_machine_state, state.read_machine_state),
}


@pytest.mark.parametrize("kind", sorted(KINDS))
def test_any_split_replay_and_compaction(spark, root_odd, scratch, kind):
    table, sql, merge, compact, read = KINDS[kind]
    events = read_table(spark, root_odd, table)
    part = F.pmod(F.xxhash64("time"), F.lit(3))
    old, new = scratch + "/old", scratch + "/new"
    assert merge(events.limit(0), old) == 0
    merge(events.filter(part == 2), old, version=0)
    assert merge(events.filter(part == 0), old) == 1
    compact(spark, old, new)
    # The last batch comes again after the compaction, then a new one.
    merge(events.filter(part == 0), new, version=1)
    assert merge(events.filter(part == 1), new) == 2
    assert_same(read(spark, new), duck(root_odd), reference_sql(sql))


def test_a_merge_writes_only_the_tasks_it_touches(spark, scratch):
    rows = [(time, 1, task, 7, code) for task in range(50) for time, code in ((1, SUBMIT), (2, SCHEDULE))]
    events = spark.createDataFrame(rows, "time long, job_id long, task_index int, machine_id long, event_type int")
    state.merge_task_state(events, scratch)
    state.merge_task_state(events.filter("task_index = 3"), scratch)
    assert spark.read.parquet(scratch + "/rows").filter("version = 1").count() == 1
    assert {tuple(r) for r in state.read_task_state(spark, scratch).collect()} == {(1, i, 2, 1, 7, 1) for i in range(50)}

"""Task analyses against plain code over the same rows."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import pytest

from tests.conftest import data_root
from tests.oracle import duck
from tracelens.plans import reference_sql, tasks
from tracelens.schemas import DAY, SPAN_START
from tracelens.sources.tables import read_table


@pytest.mark.parametrize("which", ["root_small", "root_medium", "root_odd"])
def test_rank_correlations(spark, request, which):
    root = request.getfixturevalue(which)
    means = ", ".join(f"avg(CAST({c} AS DOUBLE)) AS {c}" for c in tasks.MEASURED)
    points = duck(root).execute(
        f"SELECT * FROM ({reference_sql('task_requests')}) JOIN (SELECT job_id, task_index, {means} FROM task_usage GROUP BY ALL) USING (job_id, task_index)"
    ).df()
    points = points.drop(columns=["job_id", "task_index"]).dropna()
    want = points.rank().corr()
    got = tasks.run_task_measure_rank_correlations(spark, root).collect()
    assert [(r.measure_a, r.measure_b) for r in got] == list(combinations(sorted(points.columns), 2))
    for r in got:
        assert r.rank_correlation == pytest.approx(want.loc[r.measure_a, r.measure_b], abs=1e-9)
        assert r.num_tasks == len(points)


def test_rank_correlations_without_tasks(spark, root_small):
    te, tu = (read_table(spark, root_small, t).limit(0) for t in ("task_events", "task_usage"))
    got = tasks.task_measure_rank_correlations(te, tu).collect()
    assert len(got) == 120 and {(r.rank_correlation, r.num_tasks) for r in got} == {(None, 0)}


@pytest.mark.parametrize("which", ["sf0.001", "odd", "sf0.1"])
def test_activity_by_day_range(spark, which):
    root = os.path.join(data_root(), which)
    rows = duck(root).execute("SELECT time, event_type = 2 AS evicted, (job_id, task_index)::VARCHAR AS task FROM task_events").df()
    rows["day"] = ((rows["time"] - SPAN_START) // DAY).clip(lower=-1)
    seen = [set(rows.loc[rows["day"] == d, "task"]) for d in range(-1, 29)]
    evicted = [set(rows.loc[(rows["day"] == d) & rows["evicted"], "task"]) for d in range(-1, 29)]
    got = tasks.run_task_activity_by_day_range(spark, root).collect()
    assert sorted((r.first_day, r.last_day) for r in got) == [(a, b) for a in range(29) for b in range(a, 29)]

    def near(found: int, exact: int, base: int) -> bool:
        return found == exact if base < 1000 else abs(found - exact) <= 0.05 * base

    for r in got:
        inside = set().union(*seen[r.first_day + 1 : r.last_day + 2])
        before = set().union(*seen[: r.first_day + 1])
        out = set().union(*evicted[r.first_day + 1 : r.last_day + 2])
        assert near(r.num_tasks, len(inside), len(inside))
        assert near(r.evicted_tasks, len(out), len(out))
        assert near(r.new_tasks, len(inside - before), len(inside | before))


def test_late_events_only_add_summaries(spark, root_small, scratch):
    te = read_table(spark, root_small, "task_events")
    whole = sorted(tasks.task_activity_by_day_range(te).collect())
    late = te.filter("time % 3 = 0")
    # Every third event arrives late, and some events arrive twice.
    for part in (te.filter("time % 3 != 0"), late, te.filter("time % 7 = 0")):
        tasks.daily_activity(part).write.mode("append").parquet(f"{scratch}/days")
    assert sorted(tasks.activity_by_day_range(spark.read.parquet(f"{scratch}/days")).collect()) == whole


def history(rows) -> str:
    order = [2, 3, 4, 5, 6, 0, 7, 1, 8]
    rows = sorted(set(rows), key=lambda r: (r[0], r[1] if r[0] == 0 else order.index(r[1])))
    return "".join(str(code) for _, code in rows)


def test_histories_equal_enumeration(spark, root_small):
    rng = random.Random(2)
    rows = [(rng.randrange(5), job, task, rng.choice([0, 1, 1, 2, 2, 3, 4, 5, 7, 8])) for job in range(20) for task in range(12) for _ in range(rng.randrange(1, 9))]
    te = spark.createDataFrame(rows + rows[:50], "time long, job_id long, task_index int, event_type int")
    courses: dict[tuple, list] = {}
    for time, job, task, code in rows:
        courses.setdefault((job, task), []).append((time, code))
    counts = Counter(
        ">".join(p) for h in map(history, courses.values()) for p in {p for n in range(1, len(h) + 1) for p in combinations(h, n)}
    )
    got = tasks.common_task_histories(te, share=0.02).collect()
    assert {r.pattern: r.num_tasks for r in got} == {p: n for p, n in counts.items() if n / len(courses) >= 0.02}
    assert all(r.share == pytest.approx(r.num_tasks / len(courses)) for r in got)
    assert max(len(r.pattern) for r in got) > 5
    assert tasks.common_task_histories(te.limit(0)).collect() == []

"""The stored usage table against SQL, and joins by task without a shuffle."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tracelens.plans import reference_sql, resources, usage
from tracelens.sources.by_task import store_by_task
from tracelens.sources.tables import read_table


@pytest.mark.parametrize("which", ["root_small", "root_medium", "root_odd"])
def test_enriched_usage(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same(usage.run_enriched_usage(spark, root), duck(root), reference_sql("enriched_usage")) > 0


def shuffles(df) -> list[str]:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.strip(" :+-*|") for line in plan.split("== Initial Plan ==")[0].splitlines() if " Exchange" in line]


@pytest.mark.parametrize("name", ["request_usage_correlation", "request_usage_correlation_raw"])
def test_correlations_join_without_a_shuffle(spark, root_medium, name):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    te, tu = (read_table(spark, root_medium, t) for t in ("task_events", "task_usage"))
    stored = getattr(resources, name)(store_by_task(te, "events_by_task"), store_by_task(tu, "usage_by_task"))
    want = getattr(resources, name)(te, tu).first()
    assert stored.first() == pytest.approx(want, rel=1e-9)
    # The only rows that move are the partial sums of the last aggregate.
    found, unstored = shuffles(stored), shuffles(getattr(resources, name)(te, tu))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(found) == 1 and "SinglePartition" in found[0]
    assert len(unstored) == 3


def test_rerun_replaces_the_table(spark, root_small, scratch):
    te = read_table(spark, root_small, "task_events")
    first = store_by_task(te, "replaced_by_task")
    rows = first.count()
    assert store_by_task(te.limit(10), "replaced_by_task").count() == 10
    assert spark.table("replaced_by_task").count() == 10 < rows
    spark.sql(f"CREATE DATABASE apart LOCATION '{scratch}'")
    spark.sql("CREATE TABLE apart.managed (job_id BIGINT, task_index INT) USING parquet")
    with pytest.raises(ValueError):
        store_by_task(te, "apart.managed")
    spark.sql("DROP DATABASE apart CASCADE")

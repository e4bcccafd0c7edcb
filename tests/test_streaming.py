"""Streams whose results are compacted half-way end like a batch job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tracelens.schemas import TASK_USAGE
from tracelens.sources.tables import read_table
from tracelens.streaming import jobs

CASES = {
    "usage_rollup": ("task_usage", "start_time", lambda df: jobs.usage_rollup(df)),
    "eviction_alerts": ("task_events", "time", lambda df: jobs.eviction_counts(df).filter("num_evictions >= 3")),
    "outage_alerts": ("machine_events", "time", lambda df: jobs.outage_alerts(df)),
}


@pytest.mark.parametrize("name", CASES)
def test_compacted_results_go_on(spark, root_odd, scratch, name):
    table, time, batch = CASES[name]
    start, read, compact = (getattr(jobs, f"{verb}_{name}") for verb in ("start", "read", "compact"))
    rows = read_table(spark, root_odd, table).coalesce(1)
    part = F.pmod(F.xxhash64(time), F.lit(4))
    for i in range(4):
        if i == 2:
            compact(spark, f"{scratch}/old", f"{scratch}/new")
            assert sorted(read(spark, f"{scratch}/new").collect()) == sorted(read(spark, f"{scratch}/old").collect())
        rows.filter(part == i).write.mode("append").parquet(f"{scratch}/arrivals")
        start(spark, f"{scratch}/arrivals", f"{scratch}/{'old' if i < 2 else 'new'}", f"{scratch}/progress")

    def plain(df):
        return sorted(tuple(round(v, 6) if isinstance(v, float) else -1 if v is None else v for v in r) for r in df.collect())

    want = batch(read_table(spark, root_odd, table))
    assert plain(read(spark, f"{scratch}/new").select(want.columns)) == plain(want)


def test_a_batch_reads_its_machines_history(spark, root_small, scratch):
    me = read_table(spark, root_small, "machine_events")
    me.write.parquet(f"{scratch}/arrivals")
    jobs.start_outage_alerts(spark, f"{scratch}/arrivals", f"{scratch}/out", f"{scratch}/progress")
    before = set(os.listdir(f"{scratch}/out/events"))
    one = me.limit(1).collect()[0].machine_id
    me.filter(F.col("machine_id") == one).write.mode("append").parquet(f"{scratch}/arrivals")
    jobs.start_outage_alerts(spark, f"{scratch}/arrivals", f"{scratch}/out", f"{scratch}/progress")
    parts = [p for p in os.listdir(f"{scratch}/out/events") if p.startswith("part=") and os.path.exists(f"{scratch}/out/events/{p}/version=2")]
    assert len(parts) == 1 and parts[0] in before


def test_dedup_saves_changes_only(spark, scratch):
    source, out = f"{scratch}/usage", f"{scratch}/dedup"
    # Made-up usage rows: job ids alone, all measures missing.
    values = [F.col("id") if f.name == "job_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in TASK_USAGE.fields]
    ids = spark.range(100).select(*values).withColumnRenamed("id", "job_id")
    ids.unionByName(ids).write.parquet(source)
    jobs.start_usage_dedup(spark, source, out + "/result", out + "/checkpoint")
    assert jobs.read_deduplicated(spark, out + "/result").count() == 100
    state = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.changelog").load(out + "/checkpoint/state")
    assert state.select("path").count() > 0

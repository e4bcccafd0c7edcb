"""Learned analyses: held-out accuracy against simple baselines."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from tracelens.plans import models
from tracelens.sources.tables import read_table


def _auc(df):
    scored = df.select(F.col("risk").alias("rawPrediction"), F.col("evicted").cast("double").alias("label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)


@pytest.mark.parametrize("which", ["root_medium", "root_odd"])
def test_eviction_risk_beats_priority_rates(spark, request, which, scratch):
    root = request.getfixturevalue(which)
    te = read_table(spark, root, "task_events")
    path = os.path.join(scratch, "model")
    got = models.eviction_risk_model(te, path)
    assert os.path.isdir(path)
    rows = got.collect()
    assert all(0.0 <= r.risk <= 1.0 for r in rows)
    examples = models.eviction_examples(te)
    assert len(rows) == examples.filter("is_test").count()
    assert _auc(got) >= _auc(models.priority_baseline(te)) - 0.01


def test_workload_clusters(spark, root_medium):
    je = read_table(spark, root_medium, "job_events")
    te = read_table(spark, root_medium, "task_events")
    got = models.workload_clusters(je, te, k=4)
    jobs = te.select("job_id").distinct().count()
    assert got.count() == jobs == got.select("job_id").distinct().count()
    clusters = {r.cluster for r in got.select("cluster").distinct().collect()}
    assert clusters <= set(range(4)) and len(clusters) >= 2
    again = models.workload_clusters(je, te, k=4)
    assert got.exceptAll(again).count() == 0


def test_hourly_load_is_exact(spark, root_small):
    tu = read_table(spark, root_small, "task_usage")
    got = {(r.machine_id, r.hour): r.load for r in models.hourly_machine_load(tu).collect()}
    want = {}
    for r in tu.dropDuplicates().collect():
        if r.cpu_usage is None or r.end_time <= r.start_time:
            continue
        for h in range((r.start_time - 600_000_000) // 3_600_000_000 - 1, (r.end_time - 600_000_000) // 3_600_000_000 + 2):
            hs = 600_000_000 + h * 3_600_000_000
            ov = min(r.end_time, hs + 3_600_000_000) - max(r.start_time, hs)
            if ov > 0:
                want[(r.machine_id, h)] = want.get((r.machine_id, h), 0.0) + float(r.cpu_usage) * ov / 3_600_000_000
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_load_forecast_beats_fleet_mean_on_held_out_hours(spark, root_medium):
    tu = read_table(spark, root_medium, "task_usage")
    feats = models.load_features(models.hourly_machine_load(tu))
    cut = feats.approxQuantile("hour", [0.8], 0.0)[0]
    train, test = feats.filter(F.col("hour") < cut), feats.filter(F.col("hour") >= cut)
    pred = models.fit_load_model(train).transform(test)
    mean = train.agg(F.avg("load")).first()[0]
    ev = RegressionEvaluator(labelCol="load", predictionCol="prediction", metricName="mae")
    model_mae = ev.evaluate(pred)
    mean_mae = ev.evaluate(test.withColumn("prediction", F.lit(mean)))
    assert model_mae <= mean_mae
    out = models.machine_load_forecast(tu)
    assert out.count() == tu.select("machine_id").distinct().count()
    assert out.filter(F.col("forecast_hour") != F.col("last_hour") + 1).count() == 0

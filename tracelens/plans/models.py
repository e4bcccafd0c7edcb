"""Learned analyses with Spark ML: eviction risk per task, workload types of
jobs, and next-hour load per machine. Features are built with DataFrame
aggregates and windows; training and scoring run as distributed ML pipelines.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions import as_double, hash_fraction_below
from tracelens.operators import first_per_key
from tracelens.schemas import EVICT, HOUR, SPAN_START
from tracelens.session import materialize
from tracelens.sources.tables import read_table

TASK = ["job_id", "task_index"]

# Eviction risk -------------------------------------------------------------

RISK_FEATURES = ["scheduling_class", "priority", "cpu_request", "memory_request", "constraint_flag"]


def eviction_examples(te: DataFrame, seed: int = 7, test_fraction: float = 0.2) -> DataFrame:
    """One row per task: features of its earliest row (time, then code),
    the label (any EVICT row) and a repeatable test/train split by task key.
    Missing values are encoded as -1, a value no feature takes."""
    first = first_per_key(
        te.select(
            *TASK,
            "time",
            "event_type",
            F.col("scheduling_class").cast("double").alias("scheduling_class"),
            F.col("priority").cast("double").alias("priority"),
            as_double("cpu_request").alias("cpu_request"),
            as_double("memory_request").alias("memory_request"),
            F.col("different_machines_constraint").cast("double").alias("constraint_flag"),
        ),
        TASK,
        [F.col("time"), F.col("event_type")],
        RISK_FEATURES,
    )
    labels = te.groupBy(*TASK).agg(F.bool_or(F.col("event_type") == EVICT).alias("evicted"))
    return (
        first.join(labels, TASK)
        .fillna(-1.0, subset=RISK_FEATURES)
        .withColumn("label", F.col("evicted").cast("double"))
        .withColumn("is_test", hash_fraction_below(seed, TASK, test_fraction))
    )


def train_eviction_model(train: DataFrame, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees over the raw features; trees split categorical
    codes and the -1 "missing" value without any encoding."""
    assembler = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxDepth=3, maxIter=20, stepSize=0.1, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def eviction_risk_model(te: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on tasks outside the test split, optionally save the model, and
    score the held-out tasks: (job_id, task_index, risk, evicted)."""
    # Training and scoring both read the examples; one stored copy in the
    # shared checkpoint folder keeps the per-task aggregation from running twice.
    examples = materialize(eviction_examples(te), "risk-examples")
    model = train_eviction_model(examples.filter(~F.col("is_test")))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(examples.filter(F.col("is_test")))
    return scored.select(*TASK, vector_to_array("probability")[1].alias("risk"), "evicted")


def priority_baseline(te: DataFrame) -> DataFrame:
    """Held-out tasks scored by the training eviction rate of their priority:
    the simple rule a learned model must beat."""
    examples = eviction_examples(te)
    rates = (
        examples.filter(~F.col("is_test"))
        .groupBy("priority")
        .agg(F.avg("label").alias("risk"))
    )
    return (
        examples.filter(F.col("is_test"))
        .join(rates, "priority", "left")
        .select(*TASK, F.coalesce(F.col("risk"), F.lit(0.0)).alias("risk"), "evicted")
    )


# Workload types --------------------------------------------------------------

CLUSTER_FEATURES = ["log_tasks", "log_duration", "mean_cpu_request", "mean_memory_request", "mean_priority"]


def job_profiles(je: DataFrame, te: DataFrame) -> DataFrame:
    """Per job: size (distinct tasks), duration (first to last event of the
    job or its tasks, in seconds) and mean requests and priority of its task
    rows, log-scaled where they span orders of magnitude."""
    tasks = te.groupBy("job_id").agg(
        F.count_distinct("task_index").alias("num_tasks"),
        F.min("time").alias("t0"),
        F.max("time").alias("t1"),
        F.avg(as_double("cpu_request")).alias("mean_cpu_request"),
        F.avg(as_double("memory_request")).alias("mean_memory_request"),
        F.avg(F.col("priority").cast("double")).alias("mean_priority"),
    )
    jobs = je.groupBy("job_id").agg(F.min("time").alias("j0"), F.max("time").alias("j1"))
    joined = tasks.join(jobs, "job_id", "left")
    duration = (F.greatest("t1", "j1") - F.least("t0", "j0")).cast("double") / F.lit(1_000_000.0)
    return joined.select(
        "job_id",
        "num_tasks",
        duration.alias("duration_seconds"),
        F.log1p(F.col("num_tasks").cast("double")).alias("log_tasks"),
        F.log1p(duration).alias("log_duration"),
        F.coalesce("mean_cpu_request", F.lit(0.0)).alias("mean_cpu_request"),
        F.coalesce("mean_memory_request", F.lit(0.0)).alias("mean_memory_request"),
        F.coalesce("mean_priority", F.lit(0.0)).alias("mean_priority"),
    )


def workload_clusters(je: DataFrame, te: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """Jobs clustered into `k` workload types by k-means (k-means|| start) on
    standardised size, duration, requests and priority.
    Output: job_id, cluster and the profile columns."""
    profiles = materialize(job_profiles(je, te), "job-profiles")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=40),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).select(
        "job_id",
        F.col("cluster").cast("int").alias("cluster"),
        "num_tasks",
        "duration_seconds",
        "mean_cpu_request",
        "mean_memory_request",
        "mean_priority",
    )


# Machine load forecast -----------------------------------------------------

LAGS = 3


def hourly_machine_load(tu: DataFrame) -> DataFrame:
    """Mean CPU load of each machine per span hour: the sum over its usage
    windows of cpu_usage times the window's overlap with the hour, divided by
    the hour. Windows are at most 300 s long, so one splits over two hours at
    most; rows identical in all columns count once."""
    rows = tu.distinct().filter(F.col("cpu_usage").isNotNull() & (F.col("end_time") > F.col("start_time")))
    h0 = F.floor((F.col("start_time") - F.lit(SPAN_START)) / F.lit(HOUR))
    parts = rows.select("machine_id", "start_time", "end_time", as_double("cpu_usage").alias("cpu"), h0.alias("h0"))
    hours = parts.select("*", F.explode(F.array(F.col("h0"), F.col("h0") + 1)).alias("hour"))
    hs = F.lit(SPAN_START) + F.col("hour") * F.lit(HOUR)
    overlap = F.least(F.col("end_time"), hs + F.lit(HOUR)) - F.greatest(F.col("start_time"), hs)
    return (
        hours.filter(overlap > 0)
        .groupBy("machine_id", "hour")
        .agg(F.sum(F.col("cpu") * overlap.cast("double")).alias("_cpu_us"))
        .select("machine_id", F.col("hour").cast("int").alias("hour"), (F.col("_cpu_us") / F.lit(float(HOUR))).alias("load"))
    )


def load_features(load: DataFrame) -> DataFrame:
    """Per (machine, hour): the loads of the previous LAGS hours (0 where the
    machine had no usage) and the hour of day. A machine's hours are at most
    the span's 696, so its window partition stays small."""
    w = Window.partitionBy("machine_id").orderBy("hour")
    out = load
    for k in range(1, LAGS + 1):
        prev = F.lag(F.struct("hour", "load"), k).over(w)
        # The k-th earlier row is the k-th earlier hour only without gaps; a
        # gap means no usage, so look the lag up by hour instead.
        out = out.withColumn(f"_p{k}", prev)
    lagged = out
    for k in range(1, LAGS + 1):
        cands = [F.when(F.col(f"_p{j}.hour") == F.col("hour") - k, F.col(f"_p{j}.load")) for j in range(1, LAGS + 1)]
        lagged = lagged.withColumn(f"lag{k}", F.coalesce(*cands, F.lit(0.0)))
    return lagged.select(
        "machine_id",
        "hour",
        "load",
        *[f"lag{k}" for k in range(1, LAGS + 1)],
        (F.col("hour") % 24).cast("double").alias("hour_of_day"),
    )


def fit_load_model(train: DataFrame) -> PipelineModel:
    cols = [f"lag{k}" for k in range(1, LAGS + 1)] + ["hour_of_day"]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="load", regParam=0.01, elasticNetParam=0.0),
        ]
    ).fit(train)


def machine_load_forecast(tu: DataFrame) -> DataFrame:
    """For every machine, the forecast CPU load of the hour after its last
    measured hour, from a linear model of the previous hours' loads and the
    hour of day trained on all machines.
    Output: machine_id, last_hour, last_load, forecast_hour, forecast_load."""
    load = materialize(hourly_machine_load(tu), "machine-load")
    model = fit_load_model(load_features(load))
    last = load.groupBy("machine_id").agg(F.max_by(F.struct("hour", "load"), "hour").alias("_l"))
    nxt = last.select("machine_id", (F.col("_l.hour") + 1).alias("hour"), F.lit(None).cast("double").alias("load"))
    history = load.unionByName(nxt)
    feats = load_features(history).join(nxt.select("machine_id", "hour"), ["machine_id", "hour"])
    pred = model.transform(feats)
    return pred.join(last, "machine_id").select(
        "machine_id",
        F.col("_l.hour").alias("last_hour"),
        F.col("_l.load").alias("last_load"),
        F.col("hour").alias("forecast_hour"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_load"),
    )


def run_eviction_risk_model(spark: SparkSession, root: str) -> DataFrame:
    from tracelens.session import scratch_dir

    return eviction_risk_model(read_table(spark, root, "task_events"), scratch_dir(spark, "eviction-model"))


def run_workload_clusters(spark: SparkSession, root: str) -> DataFrame:
    return workload_clusters(read_table(spark, root, "job_events"), read_table(spark, root, "task_events"))


def run_machine_load_forecast(spark: SparkSession, root: str) -> DataFrame:
    return machine_load_forecast(read_table(spark, root, "task_usage"))

"""Resource analyses: what tasks requested against what they used, and how
machine usage relates to evictions.

Usage rows are reduced to one row per task or machine before any join, so a
join never multiplies the largest table. Correlations use population moments
and are NULL for fewer than two points or a constant side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions import as_double, ratio
from tracelens.operators import correlations, first_per_key, sample_rows
from tracelens.operators.quantile import weighted_quantile
from tracelens.operators.stats import pearson
from tracelens.plans.machines import machine_capacity, machine_evictions
from tracelens.schemas import SPAN_START, USAGE_WINDOW
from tracelens.sources.tables import read_table

TASK = ["job_id", "task_index"]


def task_requests(te: DataFrame) -> DataFrame:
    """One CPU and memory request per task: those of its earliest row with
    both present, ties to the smaller CPU then memory request."""
    rows = te.filter(F.col("cpu_request").isNotNull() & F.col("memory_request").isNotNull()).select(
        *TASK,
        "time",
        as_double("cpu_request").alias("cpu_request"),
        as_double("memory_request").alias("memory_request"),
    )
    return first_per_key(
        rows,
        TASK,
        [F.col("time"), F.col("cpu_request"), F.col("memory_request")],
        ["cpu_request", "memory_request"],
    )


def task_consumption(tu: DataFrame) -> DataFrame:
    """Plain means of CPU and canonical memory usage per task, one vote per
    usage row; tasks where either mean is NULL are dropped."""
    return (
        tu.groupBy(*TASK)
        .agg(
            F.avg(as_double("cpu_usage")).alias("avg_cpu_usage"),
            F.avg(as_double("canonical_memory_usage")).alias("avg_memory_usage"),
        )
        .dropna(subset=["avg_cpu_usage", "avg_memory_usage"])
    )


def request_vs_usage(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Requests and mean usage of tasks present on both sides, one row each.
    Both sides hold one row per task, so the join is one-to-one."""
    return task_requests(te).join(task_consumption(tu), TASK)


def request_usage_correlation(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Pearson correlation of request with mean usage, one point per task."""
    return correlations(
        request_vs_usage(te, tu),
        {"cpu_corr": ("cpu_request", "avg_cpu_usage"), "memory_corr": ("memory_request", "avg_memory_usage")},
    )


def _moments(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Per task: row count, and mean, centred sum of squares, min and max of
    each column."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for alias, c in cols.items():
        x = as_double(c)
        aggs += [
            F.avg(x).alias(f"{alias}_mean"),
            (F.var_pop(x) * F.count(x)).alias(f"{alias}_m2"),
            F.min(x).alias(f"{alias}_min"),
            F.max(x).alias(f"{alias}_max"),
        ]
    return df.groupBy(*TASK).agg(*aggs)


def request_usage_correlation_raw(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Correlation with one point per pair of a task's event row and usage
    row, without building the pairs.

    A task with a request rows and b usage rows contributes a*b points. Over
    that product the request and the usage vary independently, so per task
    the pair sums factor: sum(x) = b*Sx, sum(x^2) = b*Sxx, sum(y) = a*Sy,
    sum(y^2) = a*Syy and sum(x*y) = Sx*Sy. The squares are taken about each
    task's own mean (Spark's central-moment aggregates), so only the spread
    between task means goes through the raw-moment difference; that loses
    about log10(1 + mean^2 / variance) digits, a fraction of one for resource
    measures. Both sides are reduced to one row per task before a one-to-one
    join and a single global aggregate. A constant side (min = max over the
    points) gives NULL.
    """
    left = te.filter(
        F.col("job_id").isNotNull()
        & F.col("task_index").isNotNull()
        & F.col("cpu_request").isNotNull()
        & F.col("memory_request").isNotNull()
    )
    right = tu.filter(
        F.col("job_id").isNotNull()
        & F.col("task_index").isNotNull()
        & F.col("cpu_usage").isNotNull()
        & F.col("canonical_memory_usage").isNotNull()
    )
    a = _moments(left, {"xc": "cpu_request", "xm": "memory_request"}).withColumnRenamed("n", "a")
    b = _moments(right, {"yc": "cpu_usage", "ym": "canonical_memory_usage"}).withColumnRenamed("n", "b")
    t = a.join(b, TASK).withColumn("w", (F.col("a") * F.col("b")).cast("double"))

    aggs = [F.sum("w").alias("N")]
    for x, y in (("xc", "yc"), ("xm", "ym")):
        mx, my = F.col(f"{x}_mean"), F.col(f"{y}_mean")
        aggs += [
            F.sum(F.col("w") * mx).alias(f"s_{x}"),
            F.sum(F.col("w") * my).alias(f"s_{y}"),
            F.sum(F.col("w") * mx * my).alias(f"sp_{x}"),
            F.sum(F.col("b") * F.col(f"{x}_m2") + F.col("w") * mx * mx).alias(f"ss_{x}"),
            F.sum(F.col("a") * F.col(f"{y}_m2") + F.col("w") * my * my).alias(f"ss_{y}"),
            (F.min(f"{x}_min") < F.max(f"{x}_max")).alias(f"var_{x}"),
            (F.min(f"{y}_min") < F.max(f"{y}_max")).alias(f"var_{y}"),
        ]
    totals = t.agg(*aggs)

    def corr(x: str, y: str) -> F.Column:
        n = F.col("N")
        sx, sy = F.col(f"s_{x}"), F.col(f"s_{y}")
        cov = F.col(f"sp_{x}") - sx * sy / n
        vx = F.col(f"ss_{x}") - sx * sx / n
        vy = F.col(f"ss_{y}") - sy * sy / n
        ok = (n >= 2) & F.col(f"var_{x}") & F.col(f"var_{y}") & (vx > 0) & (vy > 0)
        r = F.try_divide(cov, F.sqrt(vx * vy))
        return F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))

    return totals.select(corr("xc", "yc").alias("cpu_corr"), corr("xm", "ym").alias("memory_corr"))


def request_usage_sample(te: DataFrame, tu: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """A repeatable sample of :func:`request_vs_usage` tasks, keyed on
    (job_id, task_index) so that it does not depend on partitioning."""
    return sample_rows(request_vs_usage(te, tu), fraction, seed, TASK)


def machine_usage(tu: DataFrame) -> DataFrame:
    """Per machine: mean task CPU usage, peak task CPU and mean task memory
    over its usage rows (per-task rows, not the machine's summed load)."""
    return tu.groupBy("machine_id").agg(
        F.avg(as_double("cpu_usage")).alias("avg_cpu_usage"),
        F.max(as_double("maximum_cpu_usage")).alias("max_cpu_usage"),
        F.avg(as_double("canonical_memory_usage")).alias("avg_memory_usage"),
    )


_USAGE_MEASURES = {
    "avg_cpu_corr": "avg_cpu_usage",
    "max_cpu_corr": "max_cpu_usage",
    "avg_memory_corr": "avg_memory_usage",
}


def _usage_vs_evictions(te: DataFrame, tu: DataFrame, include_unevicted: bool) -> DataFrame:
    how = "left" if include_unevicted else "inner"
    joined = machine_usage(tu).join(machine_evictions(te), "machine_id", how)
    return joined.withColumn("num_evictions", F.coalesce(F.col("num_evictions"), F.lit(0)).cast("bigint"))


def usage_eviction_correlation(te: DataFrame, tu: DataFrame, include_unevicted: bool = False) -> DataFrame:
    """Correlation of each per-machine usage measure with its eviction count,
    NULL measures read as 0. By default only machines with evictions are
    points; `include_unevicted` adds the others with a count of 0. Usage and
    evictions are not aligned in time."""
    pts = _usage_vs_evictions(te, tu, include_unevicted)
    return pts.agg(
        *[
            pearson(F.coalesce(F.col(m), F.lit(0.0)), F.col("num_evictions").cast("double")).alias(name)
            for name, m in _USAGE_MEASURES.items()
        ]
    )


def usage_eviction_sample(te: DataFrame, tu: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable sample of the machines behind the eviction scatter plot."""
    return (
        sample_rows(_usage_vs_evictions(te, tu, False), fraction, seed, ["machine_id"])
        .select("machine_id", "avg_cpu_usage", "num_evictions")
    )


def _task_profile(te: DataFrame) -> DataFrame:
    """Per task, in one aggregation: its first complete request and its
    smallest non-NULL scheduling class."""
    full = F.col("cpu_request").isNotNull() & F.col("memory_request").isNotNull()
    first = F.min(
        F.when(
            full,
            F.struct(
                F.col("time"),
                as_double("cpu_request").alias("cpu_request"),
                as_double("memory_request").alias("memory_request"),
            ),
        )
    )
    return (
        te.groupBy(*TASK)
        .agg(first.alias("_r"), F.min("scheduling_class").alias("scheduling_class"))
        .filter(F.col("_r").isNotNull())
        .select(*TASK, "scheduling_class", "_r.cpu_request", "_r.memory_request")
    )


def request_utilisation_by_class(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Per scheduling class (a task's smallest), how much of its request a
    task uses on average, and how many use more CPU than requested."""
    pts = (
        _task_profile(te)
        .join(task_consumption(tu), TASK)
        .filter((F.col("cpu_request") > 0) & (F.col("memory_request") > 0))
    )
    return pts.groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("num_tasks"),
        F.avg(F.col("avg_cpu_usage") / F.col("cpu_request")).alias("mean_cpu_ratio"),
        F.avg(F.col("avg_memory_usage") / F.col("memory_request")).alias("mean_memory_ratio"),
        F.count_if(F.col("avg_cpu_usage") > F.col("cpu_request")).alias("over_cpu_tasks"),
    )


def usage_request_fit(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Least-squares line of mean usage on request, per measure, with r^2.
    NULL for fewer than two points or a constant request."""
    pts = request_vs_usage(te, tu)

    def fit(x: str, y: str, p: str) -> list:
        xs, ys = F.col(x), F.col(y)
        slope = F.try_divide(F.covar_pop(xs, ys), F.var_pop(xs))
        ok = F.count(F.lit(1)) >= 2
        return [
            F.when(ok, F.avg(ys) - slope * F.avg(xs)).alias(f"{p}_intercept"),
            F.when(ok, slope).alias(f"{p}_slope"),
            F.when(ok, F.pow(pearson(xs, ys), 2)).alias(f"{p}_r2"),
        ]

    one = pts.agg(
        *fit("cpu_request", "avg_cpu_usage", "cpu"),
        *fit("memory_request", "avg_memory_usage", "memory"),
        F.count(F.lit(1)).alias("num_points"),
    )
    return one.selectExpr(
        "stack(2, 'cpu', cpu_intercept, cpu_slope, cpu_r2, num_points, "
        "'memory', memory_intercept, memory_slope, memory_r2, num_points) "
        "AS (measure, intercept, slope, r2, num_points)"
    )


def job_usage_totals(tu: DataFrame) -> DataFrame:
    """Per job: CPU- and memory-seconds over its usage windows, distinct tasks
    and machines, and distinct windows. Rows identical in all columns count
    once; the de-duplication spreads rows by all their columns, so the large
    job is not sent to one task, and the sums are partial aggregates."""
    rows = tu.distinct()
    seconds = (F.col("end_time") - F.col("start_time")).cast("double") / F.lit(1_000_000.0)
    return rows.groupBy("job_id").agg(
        F.coalesce(F.sum(as_double("cpu_usage") * seconds), F.lit(0.0)).alias("cpu_seconds"),
        F.coalesce(F.sum(as_double("canonical_memory_usage") * seconds), F.lit(0.0)).alias("memory_seconds"),
        F.count_distinct("task_index").alias("num_tasks"),
        F.count_distinct("machine_id").alias("num_machines"),
        F.count(F.lit(1)).alias("num_windows"),
    )


def user_resource_share(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Per user: jobs, tasks and share of all CPU time consumed.

    A job belongs to the smallest non-NULL user of its task rows. Everything
    is first reduced to one row per job, so the user with most jobs meets a
    partial aggregate, not a hot join key. The share's denominator is a scalar
    subquery, not a window over all users.
    """
    jobs = (
        te.groupBy("job_id")
        .agg(F.min("user").alias("user"), F.count_distinct("task_index").alias("tasks"))
        .filter(F.col("user").isNotNull())
    )
    usage = job_usage_totals(tu).select("job_id", "cpu_seconds")
    per_user = (
        jobs.join(usage, "job_id", "left")
        .groupBy("user")
        .agg(
            F.count(F.lit(1)).alias("num_jobs"),
            F.sum("tasks").cast("bigint").alias("num_tasks"),
            F.coalesce(F.sum("cpu_seconds"), F.lit(0.0)).alias("cpu_seconds"),
        )
    )
    total = per_user.agg(F.sum("cpu_seconds")).scalar()
    return per_user.withColumn("share", ratio(F.col("cpu_seconds"), total))


def machine_load_by_window(tu: DataFrame) -> DataFrame:
    """True load of each machine per 5-minute window (by start time): summed
    CPU and memory of all tasks measured there. Rows identical in all columns
    count once."""
    w = F.floor((F.col("start_time") - F.lit(SPAN_START)) / F.lit(USAGE_WINDOW))
    return (
        tu.distinct()
        .withColumn("_w", w)
        .groupBy("machine_id", "_w")
        .agg(
            F.sum(as_double("cpu_usage")).alias("cpu_load"),
            F.sum(as_double("canonical_memory_usage")).alias("memory_load"),
            F.count_distinct(*TASK).alias("num_tasks"),
        )
        .select(
            "machine_id",
            (F.lit(SPAN_START) + F.col("_w") * F.lit(USAGE_WINDOW)).cast("bigint").alias("window_start"),
            "cpu_load",
            "memory_load",
            "num_tasks",
        )
    )


def machine_hot_spells(me: DataFrame, tu: DataFrame, share: float = 0.8, min_windows: int = 3) -> DataFrame:
    """Sustained hot spells: runs of at least `min_windows` consecutive
    5-minute windows in which the mean CPU of all tasks together on a machine
    exceeds `share` of its capacity. A task counts for the part of the window
    in which it was measured, so tasks that ran one after another don't add up.

    Output per spell: machine_id, spell_start (first window start), spell_end
    (end of the last window), num_windows and peak_cpu_load. Consecutive hot
    windows share `window index - rank among hot windows`, so each spell is
    one group; a machine has at most one row per window of the span, so its
    window partition stays small.
    """
    part = (F.col("end_time") - F.col("start_time")) / F.lit(float(USAGE_WINDOW))
    timed = tu.distinct().withColumn("cpu_usage", as_double("cpu_usage") * part)
    index = F.floor((F.col("start_time") - F.lit(SPAN_START)) / F.lit(USAGE_WINDOW))
    load = timed.groupBy("machine_id", (F.lit(SPAN_START) + index * F.lit(USAGE_WINDOW)).cast("bigint").alias("window_start")).agg(
        F.sum("cpu_usage").alias("cpu_load")
    ).join(machine_capacity(me), "machine_id")
    hot = load.filter(F.col("cpu_load") > F.lit(share) * F.col("cpu_capacity")).withColumn(
        "_w", ((F.col("window_start") - F.lit(SPAN_START)) / F.lit(USAGE_WINDOW)).cast("long")
    )
    rank = F.row_number().over(Window.partitionBy("machine_id").orderBy("_w"))
    spells = (
        hot.withColumn("_island", F.col("_w") - rank)
        .groupBy("machine_id", "_island")
        .agg(
            F.min("window_start").alias("spell_start"),
            (F.max("window_start") + F.lit(USAGE_WINDOW)).alias("spell_end"),
            F.count(F.lit(1)).alias("num_windows"),
            F.max("cpu_load").alias("peak_cpu_load"),
        )
    )
    return spells.filter(F.col("num_windows") >= min_windows).select(
        "machine_id", "spell_start", "spell_end", "num_windows", "peak_cpu_load"
    )


def usage_request_drift(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Per job, how much of its CPU request a task uses early in the job's
    life against late: the mean of cpu_usage / cpu_request over usage windows
    starting in the first quarter of the job's usage span, the same over the
    last quarter, and their difference (late - early).

    The span is min to max window start of the job's usage rows; jobs with a
    zero span or without windows in both quarters are left out, and so are
    windows of tasks with no positive request. Requests come from
    :func:`task_requests` (one row per task); the span is one row per job,
    joined back to the windows as a many-to-one join.
    """
    req = task_requests(te).filter(F.col("cpu_request") > 0).select(*TASK, "cpu_request")
    rows = tu.filter(F.col("cpu_usage").isNotNull()).select(*TASK, "start_time", as_double("cpu_usage").alias("u"))
    span = tu.groupBy("job_id").agg(F.min("start_time").alias("_j0"), F.max("start_time").alias("_j1"))
    # One row per job and window start before the span joins, so a job with
    # most of the usage rows doesn't send them all to one task.
    per_window = (
        rows.join(req, TASK)
        .groupBy("job_id", "start_time")
        .agg(F.sum(F.col("u") / F.col("cpu_request")).alias("used"), F.count(F.lit(1)).alias("n"))
    )
    pts = per_window.join(span, "job_id").filter(F.col("_j1") > F.col("_j0"))
    quarter = (F.col("_j1") - F.col("_j0")).cast("double") / F.lit(4.0)
    early = F.col("start_time") < F.col("_j0") + quarter
    late = F.col("start_time") >= F.col("_j1") - quarter
    per_job = pts.groupBy("job_id").agg(
        F.sum("n").alias("num_windows"),
        F.try_divide(F.sum(F.when(early, F.col("used"))), F.sum(F.when(early, F.col("n")))).alias("early_ratio"),
        F.try_divide(F.sum(F.when(late, F.col("used"))), F.sum(F.when(late, F.col("n")))).alias("late_ratio"),
    )
    return per_job.filter(F.col("early_ratio").isNotNull() & F.col("late_ratio").isNotNull()).withColumn(
        "drift", F.col("late_ratio") - F.col("early_ratio")
    )


def approx_usage_quantiles(tu: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of task CPU and memory usage from
    mergeable quantile summaries; the rank error is about 1/accuracy."""
    qs = [0.5, 0.9, 0.99]
    one = tu.agg(
        F.percentile_approx(as_double("cpu_usage"), qs, accuracy).alias("cpu_usage"),
        F.percentile_approx(as_double("canonical_memory_usage"), qs, accuracy).alias("canonical_memory_usage"),
    )
    parts = []
    for i, q in enumerate(qs):
        for m in ("cpu_usage", "canonical_memory_usage"):
            parts.append(f"'{m}', CAST({q} AS DOUBLE), {m}[{i}]")
    return one.selectExpr(f"stack({len(parts)}, {', '.join(parts)}) AS (measure, quantile, value)")


def request_rightsizing(je: DataFrame, te: DataFrame, tu: DataFrame, percent: int = 99) -> DataFrame:
    """Per recurring job name, the CPU and memory that would have covered
    `percent` per cent of its tasks' measured time, beside what was requested.

    A job's name is its smallest logical name; jobs without one are left out.
    Usage rows weigh by their length, so cutting one into adjoining rows with
    equal values changes nothing. The requested mean weighs tasks the same way
    and skips those without a request. Usage is reduced per job and value, and
    per task, before it meets the names, so a job with most rows stays cheap.
    """
    length = F.col("end_time") - F.col("start_time")
    rows = tu.distinct().filter(F.col("end_time") > F.col("start_time"))
    names = je.groupBy("job_id").agg(F.min("logical_job_name").alias("logical_job_name"))
    # Joins add the same conditions, so both uses of the values share a shuffle.
    names = names.filter(F.col("job_id").isNotNull() & F.col("logical_job_name").isNotNull())

    both = F.array(
        F.struct(F.lit("cpu").alias("measure"), as_double("cpu_usage").alias("needed")),
        F.struct(F.lit("memory").alias("measure"), as_double("canonical_memory_usage").alias("needed")),
    )
    values = rows.select("job_id", length.alias("n"), F.explode(both).alias("m")).select("job_id", "n", "m.*")
    values = values.groupBy("job_id", "measure", "needed").agg(F.sum("n").alias("n")).join(names, "job_id")
    needed = weighted_quantile(values, ["logical_job_name", "measure"], "needed", "n", percent)
    needed = needed.groupBy("logical_job_name").agg(
        *(F.max(F.when(F.col("measure") == m, F.col("needed"))).alias(f"needed_{m}") for m in ("cpu", "memory"))
    )

    tasks = rows.groupBy(*TASK).agg(F.sum(length).cast("double").alias("n")).join(task_requests(te), TASK, "left").join(names, "job_id")
    asked = F.sum(F.when(F.col("cpu_request").isNotNull(), F.col("n")))
    requested = tasks.groupBy("logical_job_name").agg(
        (F.sum("n") / 1_000_000.0).alias("measured_seconds"),
        ratio(F.sum(F.col("cpu_request") * F.col("n")), asked).alias("requested_cpu"),
        ratio(F.sum(F.col("memory_request") * F.col("n")), asked).alias("requested_memory"),
    )
    return requested.join(needed, "logical_job_name", "left").select(
        "logical_job_name", "measured_seconds", "needed_cpu", "requested_cpu", "needed_memory", "requested_memory"
    )


def _te(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_events")


def _tu(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_usage")


def run_task_requests(spark: SparkSession, root: str) -> DataFrame:
    return task_requests(_te(spark, root))


def run_task_consumption(spark: SparkSession, root: str) -> DataFrame:
    return task_consumption(_tu(spark, root))


def run_request_vs_usage(spark: SparkSession, root: str) -> DataFrame:
    return request_vs_usage(_te(spark, root), _tu(spark, root))


def run_request_usage_correlation(spark: SparkSession, root: str) -> DataFrame:
    return request_usage_correlation(_te(spark, root), _tu(spark, root))


def run_request_usage_correlation_raw(spark: SparkSession, root: str) -> DataFrame:
    return request_usage_correlation_raw(_te(spark, root), _tu(spark, root))


def run_request_usage_sample(spark: SparkSession, root: str) -> DataFrame:
    return request_usage_sample(_te(spark, root), _tu(spark, root))


def run_machine_usage(spark: SparkSession, root: str) -> DataFrame:
    return machine_usage(_tu(spark, root))


def run_usage_eviction_correlation(spark: SparkSession, root: str) -> DataFrame:
    return usage_eviction_correlation(_te(spark, root), _tu(spark, root))


def run_usage_eviction_correlation_all_machines(spark: SparkSession, root: str) -> DataFrame:
    return usage_eviction_correlation(_te(spark, root), _tu(spark, root), include_unevicted=True)


def run_usage_eviction_sample(spark: SparkSession, root: str) -> DataFrame:
    return usage_eviction_sample(_te(spark, root), _tu(spark, root))


def run_request_utilisation_by_class(spark: SparkSession, root: str) -> DataFrame:
    return request_utilisation_by_class(_te(spark, root), _tu(spark, root))


def run_usage_request_fit(spark: SparkSession, root: str) -> DataFrame:
    return usage_request_fit(_te(spark, root), _tu(spark, root))


def run_job_usage_totals(spark: SparkSession, root: str) -> DataFrame:
    return job_usage_totals(_tu(spark, root))


def run_user_resource_share(spark: SparkSession, root: str) -> DataFrame:
    return user_resource_share(_te(spark, root), _tu(spark, root))


def run_machine_load_by_window(spark: SparkSession, root: str) -> DataFrame:
    return machine_load_by_window(_tu(spark, root))


def run_approx_usage_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_usage_quantiles(_tu(spark, root))


def run_machine_hot_spells(spark: SparkSession, root: str) -> DataFrame:
    return machine_hot_spells(read_table(spark, root, "machine_events"), _tu(spark, root))


def run_usage_request_drift(spark: SparkSession, root: str) -> DataFrame:
    return usage_request_drift(_te(spark, root), _tu(spark, root))


def run_request_rightsizing(spark: SparkSession, root: str) -> DataFrame:
    return request_rightsizing(read_table(spark, root, "job_events"), _te(spark, root), _tu(spark, root))

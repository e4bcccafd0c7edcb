"""Workload analyses over job and task events: class mix, terminations,
evictions, placement spread, rescheduling and lifecycles.

A task is (job_id, task_index). Entity counts are of distinct entities;
event counts are of rows, repeated rows included, unless a docstring says the
rows are de-duplicated first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions import hour_of_span, percent, ratio
from tracelens.operators import (
    entity_rate,
    flag_exists,
    histogram,
    sample_rows,
    share_of_total,
    summarize,
    transitions,
    with_next,
)
from tracelens.schemas import (
    EVICT,
    FAIL,
    FINISH,
    HOUR,
    KILL,
    LOST,
    SCHEDULE,
    SPAN_END,
    SPAN_START,
    TERMINATION_CODES,
    SUBMIT,
    TERMINAL_CODES,
)
from tracelens.sources.tables import read_table

TASK = ["job_id", "task_index"]


def _classed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("scheduling_class").isNotNull())


def jobs_per_class(je: DataFrame) -> DataFrame:
    """Distinct jobs per scheduling class; a job seen in two classes counts in
    both. Spark plans the distinct count in two aggregation steps, so a class
    holding most jobs is still reduced map-side."""
    return _classed(je).groupBy("scheduling_class").agg(F.count_distinct("job_id").alias("num_jobs"))


def tasks_per_class(te: DataFrame, distinct: bool = False) -> DataFrame:
    """Task event rows per scheduling class: every event and repeat counts.
    These are rows, not tasks; with `distinct`, distinct tasks are counted
    instead (see :func:`distinct_tasks_per_class`)."""
    if distinct:
        return distinct_tasks_per_class(te)
    return _classed(te).groupBy("scheduling_class").agg(F.count(F.lit(1)).alias("num_tasks"))


def distinct_tasks_per_class(te: DataFrame) -> DataFrame:
    """Distinct tasks per scheduling class."""
    return _classed(te).groupBy("scheduling_class").agg(F.count_distinct(*TASK).alias("num_tasks"))


def job_termination_rate(je: DataFrame, codes: Sequence[int] = TERMINATION_CODES) -> DataFrame:
    """Share of distinct jobs with at least one event whose code is in `codes`.

    The default is (EVICT, FAIL, 4). In the trace format code 4 is FINISH and
    KILL is 5, so the default counts finished jobs and leaves out killed ones;
    pass `KILLED_OR_EVICTED_CODES` (2, 3, 5) for the literal meaning.
    """
    return entity_rate(
        je, ["job_id"], F.col("event_type").isin(*codes), "total_jobs", "killed_jobs"
    )


def task_termination_rate(te: DataFrame, codes: Sequence[int] = TERMINATION_CODES) -> DataFrame:
    """Share of distinct tasks with at least one event whose code is in
    `codes`; see :func:`job_termination_rate` for the default."""
    return entity_rate(te, TASK, F.col("event_type").isin(*codes), "total_tasks", "killed_tasks")


def _breakdown(df: DataFrame, entity: Sequence[str], label: str) -> DataFrame:
    flags = df.groupBy(*entity).agg(
        *[F.bool_or(F.col("event_type") == F.lit(c)).alias(f"c{c}") for c in TERMINAL_CODES]
    )
    totals = flags.agg(
        F.count(F.lit(1)).alias("total_entities"),
        *[F.count_if(F.col(f"c{c}")).alias(f"n{c}") for c in TERMINAL_CODES],
    )
    stacked = ", ".join(f"{c}, n{c}" for c in TERMINAL_CODES)
    return totals.selectExpr(
        f"'{label}' AS entity", "total_entities", f"stack({len(TERMINAL_CODES)}, {stacked}) AS (event_type, num_entities)"
    ).select(
        "entity",
        F.col("event_type").cast("int").alias("event_type"),
        F.col("num_entities").cast("bigint").alias("num_entities"),
        "total_entities",
        percent("num_entities", "total_entities").alias("percentage"),
    )


def termination_breakdown(je: DataFrame, te: DataFrame) -> DataFrame:
    """For jobs and for tasks, distinct entities that ever saw each terminal
    code (EVICT, FAIL, FINISH, KILL, LOST), with their share. All ten rows
    appear; an entity can count under several codes."""
    return _breakdown(je, ["job_id"], "job").unionByName(_breakdown(te, TASK, "task"))


def eviction_probability_by_class(te: DataFrame) -> DataFrame:
    """Per scheduling class, evicted tasks over tasks seen in the class, as a
    fraction. The NULL class is its own group with its true counts."""
    return entity_rate(
        te,
        TASK,
        F.col("event_type") == EVICT,
        "total_tasks",
        "evicted_tasks",
        ratio_name="eviction_probability",
        by=["scheduling_class"],
        as_percent=False,
    )


def eviction_rate_by_priority(te: DataFrame) -> DataFrame:
    """Per priority, evicted tasks over tasks seen at that priority."""
    return entity_rate(
        te,
        TASK,
        F.col("event_type") == EVICT,
        "total_tasks",
        "evicted_tasks",
        ratio_name="eviction_probability",
        by=["priority"],
        as_percent=False,
    )


def _placements(te: DataFrame) -> DataFrame:
    return te.filter((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull())


def job_locality(te: DataFrame) -> DataFrame:
    """Per job: placement events, distinct machines, and machines per event.
    A ratio of 1.0 means every placement used a different machine (fully
    spread out), not that the job is local."""
    return (
        _placements(te)
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("num_task_attempts"), F.count_distinct("machine_id").alias("num_machines"))
        .withColumn("locality_ratio", ratio("num_machines", "num_task_attempts"))
    )


def job_locality_summary(te: DataFrame) -> DataFrame:
    """Statistics of the per-job spread ratio, one vote per job."""
    return summarize(job_locality(te), "locality_ratio")


def job_locality_histogram(te: DataFrame, bins: int = 30, fraction: float | None = None) -> DataFrame:
    """Jobs per equal-width bin of spread ratio. All jobs are binned unless
    `fraction` asks for a repeatable keyed sample of them."""
    jobs = job_locality(te)
    if fraction is not None:
        jobs = sample_rows(jobs, fraction, 42, ["job_id"])
    return histogram(jobs, "locality_ratio", bins)


def job_spread(te: DataFrame) -> DataFrame:
    """Per job, distinct tasks placed and distinct machines used."""
    return (
        _placements(te)
        .groupBy("job_id")
        .agg(F.count_distinct("task_index").alias("num_tasks"), F.count_distinct("machine_id").alias("num_machines"))
    )


def approx_jobs_per_class(je: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Distinct jobs per class from mergeable theta sketches.

    A sketch with 2^lg_entries nominal entries keeps every hash while it holds
    fewer distinct values, so small classes are exact; beyond that the
    relative standard error is about 1/sqrt(2^lg_entries), 0.8% by default.
    Sketches merge across partitions, so memory per class is bounded whatever
    the number of rows.
    """
    return (
        _classed(je)
        .groupBy("scheduling_class")
        .agg(F.theta_sketch_agg("job_id", lg_entries).alias("_s"))
        .select("scheduling_class", F.theta_sketch_estimate("_s").cast("bigint").alias("num_jobs"))
    )


def approx_job_spread(te: DataFrame, lg_entries: int = 14) -> DataFrame:
    """:func:`job_spread` with theta sketches in place of exact distinct
    counts; exact for jobs under 2^lg_entries distinct values."""
    return (
        _placements(te)
        .groupBy("job_id")
        .agg(
            F.theta_sketch_agg("task_index", lg_entries).alias("_t"),
            F.theta_sketch_agg("machine_id", lg_entries).alias("_m"),
        )
        .select(
            "job_id",
            F.theta_sketch_estimate("_t").cast("bigint").alias("num_tasks"),
            F.theta_sketch_estimate("_m").cast("bigint").alias("num_machines"),
        )
    )


def task_placements(te: DataFrame) -> DataFrame:
    """Per task placed at least once: distinct machines of its SCHEDULE rows,
    and whether it has any EVICT row, with or without a machine, at any time.
    One aggregation with no self-join."""
    placed_on = F.when((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull(), F.col("machine_id"))
    return (
        te.groupBy(*TASK)
        .agg(
            F.count_distinct(placed_on).alias("num_machines"),
            F.bool_or(F.col("event_type") == EVICT).alias("was_evicted"),
        )
        .filter(F.col("num_machines") > 0)
    )


def rescheduling_after_eviction(te: DataFrame) -> DataFrame:
    """Mean distinct machines per task, for evicted tasks against the rest."""
    return (
        task_placements(te)
        .groupBy("was_evicted")
        .agg(F.count(F.lit(1)).alias("num_tasks"), F.avg(F.col("num_machines").cast("double")).alias("avg_machines_per_task"))
    )


def eviction_reschedules(te: DataFrame) -> DataFrame:
    """Each EVICT directly followed by a SCHEDULE of the same task, among the
    task's EVICT and SCHEDULE rows with a machine, with both machines. At one
    instant EVICT sorts before SCHEDULE; of consecutive EVICTs only the last
    is paired."""
    rows = te.filter(F.col("event_type").isin(SCHEDULE, EVICT) & F.col("machine_id").isNotNull()).select(
        *TASK, "time", "event_type", "machine_id"
    )
    order = [F.col("time"), F.col("event_type").desc(), F.col("machine_id")]
    pairs = transitions(rows, TASK, "event_type", EVICT, SCHEDULE, order, ["machine_id"])
    return pairs.select(
        *TASK,
        "time",
        "machine_id",
        F.col("next_machine_id").alias("next_machine"),
        (F.col("machine_id") == F.col("next_machine_id")).alias("same_machine"),
    )


def machine_reuse_after_eviction(te: DataFrame) -> DataFrame:
    """Share of post-eviction placements that return to the same machine;
    counts transitions, not tasks."""
    return share_of_total(eviction_reschedules(te), ["same_machine"])


def job_lifecycles(je: DataFrame) -> DataFrame:
    """Per job: first SUBMIT, first SCHEDULE, last terminal event, queueing
    delay and duration, in one aggregation.

    The last terminal row is the greatest (time, -code) among codes 2 to 6,
    so at one instant the smaller code is the final one. Delays are NULL when
    a part is missing or the job was submitted before the span (time 0).
    """
    terminal = F.when(
        F.col("event_type").isin(*TERMINAL_CODES), F.struct(F.col("time"), (-F.col("event_type")).alias("neg"))
    )
    per_job = je.groupBy("job_id").agg(
        F.min("user").alias("user"),
        F.min(F.when(F.col("event_type") == SUBMIT, F.col("time"))).alias("submit_time"),
        F.min(F.when(F.col("event_type") == SCHEDULE, F.col("time"))).alias("schedule_time"),
        F.max(terminal).alias("_end"),
    )
    submitted = F.col("submit_time").isNotNull() & (F.col("submit_time") != 0)
    return per_job.select(
        "job_id",
        "user",
        "submit_time",
        "schedule_time",
        F.col("_end.time").alias("end_time"),
        (-F.col("_end.neg")).cast("int").alias("final_status"),
        F.when(submitted, F.col("schedule_time") - F.col("submit_time")).alias("queue_delay"),
        F.when(submitted, F.col("_end.time") - F.col("submit_time")).alias("duration"),
    )


def task_attempts(te: DataFrame) -> DataFrame:
    """Per task: submissions, placements, evictions, failures, machines used,
    final outcome and total running time.

    Rows identical in all columns count once; they are removed by an aggregate
    with a map-side step. A placement runs from a SCHEDULE with a machine to
    the task's next row with a code from SCHEDULE to LOST (or the span end),
    clipped to the span. The ordered scan and the per-task aggregate share
    one shuffle on the task key.
    """
    rows = te.distinct()
    # Scanning the task backwards, the end of a placement is the nearest row
    # already seen with a code from SCHEDULE to LOST; a growing frame keeps the
    # scan linear in the task's rows.
    backwards = (
        Window.partitionBy(*TASK)
        .orderBy(F.col("time").desc(), F.col("event_type").asc(), F.col("machine_id").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ends = F.last(F.when(F.col("event_type").between(1, 6), F.col("time")), ignorenulls=True).over(backwards)
    seq = rows.withColumn("_end", F.coalesce(ends, F.lit(SPAN_END)))
    placed = (F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull()
    run = F.greatest(
        F.least(F.col("_end"), F.lit(SPAN_END)) - F.greatest(F.col("time"), F.lit(SPAN_START)), F.lit(0)
    )
    terminal = F.when(
        F.col("event_type").isin(*TERMINAL_CODES),
        F.struct(F.col("time"), (-F.col("event_type")).alias("neg"), F.col("machine_id")),
    )
    return seq.groupBy(*TASK).agg(
        F.count_if(F.col("event_type") == SUBMIT).alias("num_submits"),
        F.count_if(F.col("event_type") == SCHEDULE).alias("num_schedules"),
        F.count_if(F.col("event_type") == EVICT).alias("num_evictions"),
        F.count_if(F.col("event_type") == FAIL).alias("num_failures"),
        F.count_distinct(F.when(F.col("event_type") == SCHEDULE, F.col("machine_id"))).alias("num_machines"),
        (-F.max(terminal).getField("neg")).cast("int").alias("final_status"),
        F.coalesce(F.sum(F.when(placed, run)), F.lit(0)).cast("bigint").alias("running_time"),
    )


def scheduling_waits(te: DataFrame) -> DataFrame:
    """(job_id, task_index, scheduling_class, wait): every wait between a
    SUBMIT (time > 0) and a directly following SCHEDULE of the same task.
    Rows identical in all columns count once; among SUBMIT and SCHEDULE rows,
    ordered by time with SUBMIT first at one instant."""
    rows = te.distinct().filter(F.col("event_type").isin(SUBMIT, SCHEDULE))
    order = [F.col("time"), F.col("event_type"), F.col("machine_id"), F.col("scheduling_class")]
    seq = with_next(
        rows.select(*TASK, "time", "event_type", "machine_id", "scheduling_class"),
        TASK,
        order,
        ["time", "event_type"],
        time_col="time",
    )
    return seq.filter(
        (F.col("event_type") == SUBMIT) & (F.col("time") > 0) & (F.col("next_event_type") == SCHEDULE)
    ).select(*TASK, "scheduling_class", (F.col("next_time") - F.col("time")).alias("wait"))


def _wait_stats(waits: DataFrame, by: list[str]) -> DataFrame:
    return waits.groupBy(*by).agg(
        F.count(F.lit(1)).alias("num_waits"),
        (F.avg(F.col("wait").cast("double")) / F.lit(1_000_000.0)).alias("mean_wait_seconds"),
        F.max("wait").alias("max_wait"),
        F.count_if(F.col("wait") == 0).alias("zero_waits"),
    )


def scheduling_delay_by_class(te: DataFrame) -> DataFrame:
    """Waits between a SUBMIT (time > 0) and a directly following SCHEDULE,
    per scheduling class of the SUBMIT row (NULL its own group): count, mean
    in seconds, longest and zero-length waits."""
    return _wait_stats(scheduling_waits(te), ["scheduling_class"])


def constraint_wait_penalty(te: DataFrame, tc: DataFrame) -> DataFrame:
    """Scheduling waits per class, split by whether the task carries placement
    constraints: how much longer constrained tasks wait to be placed. The
    constraint table is reduced to its distinct tasks before the join."""
    waits = flag_exists(scheduling_waits(te), tc, TASK, "has_constraints")
    stats = _wait_stats(waits, ["scheduling_class", "has_constraints"])
    return stats.select("scheduling_class", "has_constraints", "num_waits", "mean_wait_seconds", "max_wait")


def hourly_event_counts(te: DataFrame) -> DataFrame:
    """Task events per hour of the span and code, with distinct tasks and jobs;
    hour -1 holds time 0 and anything before the span."""
    return (
        te.withColumn("hour", hour_of_span("time"))
        .groupBy("hour", "event_type")
        .agg(
            F.count(F.lit(1)).alias("num_events"),
            F.count_distinct(*TASK).alias("num_tasks"),
            F.count_distinct("job_id").alias("num_jobs"),
        )
    )


def recurring_job_outcomes(je: DataFrame) -> DataFrame:
    """Outcome counts of recurring jobs grouped by their logical name: jobs,
    and jobs with a FINISH, FAIL or KILL row, plus the finish rate."""
    per_job = (
        je.filter(F.col("logical_job_name").isNotNull())
        .groupBy("logical_job_name", "job_id")
        .agg(*[F.bool_or(F.col("event_type") == c).alias(f"c{c}") for c in (FINISH, FAIL, KILL)])
    )
    return (
        per_job.groupBy("logical_job_name")
        .agg(
            F.count(F.lit(1)).alias("num_jobs"),
            F.count_if(F.col(f"c{FINISH}")).alias("finished_jobs"),
            F.count_if(F.col(f"c{FAIL}")).alias("failed_jobs"),
            F.count_if(F.col(f"c{KILL}")).alias("killed_jobs"),
        )
        .withColumn("finish_rate", ratio("finished_jobs", "num_jobs"))
    )


def job_queue_backlog(te: DataFrame, hours: int = (SPAN_END - SPAN_START) // HOUR) -> DataFrame:
    """Tasks waiting for placement at the start of every span hour, per
    scheduling class: the demand the scheduler had not placed yet.

    Rows identical in all columns count once. Per task, rows with codes SUBMIT
    to LOST are ordered by time, then code descending, then machine, then
    class (NULL first), so tied rows take a fixed order. A SUBMIT
    waits until the task's next such row (placed, ended while pending, or
    submitted again) or the span end; time 0 counts as the span start. The
    class is that of the SUBMIT row. Each wait adds +1 at the first hour start
    it covers and -1 after the last; a running sum per class over the hour
    axis gives the levels. Every hour appears for each class with a wait.
    """
    rows = te.distinct().filter(F.col("event_type").between(SUBMIT, LOST))
    seq = with_next(
        rows.select(*TASK, "time", "event_type", "machine_id", "scheduling_class"),
        TASK,
        [F.col("time"), F.col("event_type").desc(), F.col("machine_id"), F.col("scheduling_class")],
        ["time"],
    )
    end = F.when(F.col("has_next"), F.col("next_time")).otherwise(F.lit(SPAN_END))
    spans = (
        seq.filter(F.col("event_type") == SUBMIT)
        .select(
            "scheduling_class",
            F.greatest(F.col("time"), F.lit(SPAN_START)).alias("start"),
            F.least(F.greatest(end, F.lit(SPAN_START)), F.lit(SPAN_END)).alias("end"),
        )
        .filter(F.col("end") > F.col("start"))
    )
    first = F.ceil((F.col("start") - F.lit(SPAN_START)) / F.lit(HOUR))
    after = F.ceil((F.col("end") - F.lit(SPAN_START)) / F.lit(HOUR))
    both = F.array(F.struct(first.alias("h"), F.lit(1).alias("d")), F.struct(after.alias("h"), F.lit(-1).alias("d")))
    steps = (
        spans.select("scheduling_class", F.explode(both).alias("_s"))
        .select("scheduling_class", "_s.*")
        .filter(F.col("h") < hours)
        .groupBy("scheduling_class", "h")
        .agg(F.sum("d").alias("d"))
    )
    # The hour axis of each class, from the classes that have a wait.
    axis = (
        spans.select("scheduling_class")
        .distinct()
        .select("scheduling_class", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(hours - 1).cast("long"))).alias("h"))
    )
    running = Window.partitionBy("scheduling_class").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    # The class may be NULL, so the axis meets the steps with null-safe equality.
    a, st = axis.alias("a"), steps.alias("s")
    cond = F.col("a.scheduling_class").eqNullSafe(F.col("s.scheduling_class")) & (F.col("a.h") == F.col("s.h"))
    joined = a.join(st, cond, "left").select("a.scheduling_class", "a.h", "s.d")
    return joined.select(
        F.col("h").cast("int").alias("hour"),
        (F.lit(SPAN_START) + F.col("h") * F.lit(HOUR)).cast("bigint").alias("hour_start"),
        "scheduling_class",
        F.sum(F.coalesce(F.col("d"), F.lit(0))).over(running).cast("bigint").alias("pending_tasks"),
    )


PREEMPTION_WINDOW = 10_000_000


def machine_preemptions(te: DataFrame, within: int = PREEMPTION_WINDOW, bucket: int = HOUR) -> DataFrame:
    """Evictions that look like preemptions: an EVICT directly followed on the
    same machine, within `within` microseconds, by the SCHEDULE of a task with
    a higher priority.

    Per machine, EVICT and SCHEDULE rows with a machine are ordered by time,
    then code descending (EVICT first at one instant), then job, task and
    priority; of a burst of evictions only the last is directly followed by
    the placement. A busy machine can hold a large share of all task events,
    so sequences are cut into buckets of `bucket` microseconds.
    """
    rows = te.filter(F.col("event_type").isin(SCHEDULE, EVICT) & F.col("machine_id").isNotNull()).select(
        "machine_id", "time", "event_type", "job_id", "task_index", "priority"
    )
    order = [F.col("time"), F.col("event_type").desc(), F.col("job_id"), F.col("task_index"), F.col("priority")]
    seq = with_next(
        rows,
        ["machine_id"],
        order,
        ["time", "event_type", "job_id", "task_index", "priority"],
        time_col="time",
        bucket=bucket,
    )
    delay = F.col("next_time") - F.col("time")
    return seq.filter(
        (F.col("event_type") == EVICT)
        & (F.col("next_event_type") == SCHEDULE)
        & (F.col("next_priority") > F.col("priority"))
        & (delay <= F.lit(within))
    ).select(
        "machine_id",
        "time",
        "job_id",
        "task_index",
        "priority",
        "next_job_id",
        "next_task_index",
        "next_priority",
        delay.alias("delay"),
    )


def job_retry_storms(te: DataFrame, threshold: int = 10) -> DataFrame:
    """Job-hours with a burst of resubmissions: at least `threshold` SUBMIT
    rows of tasks submitted before (later than the task's first SUBMIT) in one
    span hour, with the distinct tasks resubmitted and the distinct machines
    the job's SCHEDULE rows used in that hour.

    Rows identical in all columns count once. The first submission per task
    is a partial aggregate joined back on the task key, one row per task;
    per job-hour counts are two-step distinct counts, so a job with most of
    the resubmissions is still reduced map-side.
    """
    rows = te.distinct().withColumn("hour", hour_of_span("time"))
    submits = rows.filter(F.col("event_type") == SUBMIT)
    first = submits.groupBy(*TASK).agg(F.min("time").alias("_first"))
    resubmits = (
        submits.join(first, TASK)
        .filter(F.col("time") > F.col("_first"))
        .groupBy("job_id", "hour")
        .agg(F.count(F.lit(1)).alias("resubmissions"), F.count_distinct("task_index").alias("tasks_resubmitted"))
        .filter(F.col("resubmissions") >= threshold)
    )
    placed = (
        rows.filter((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull())
        .groupBy("job_id", "hour")
        .agg(F.count_distinct("machine_id").alias("machines"))
    )
    return resubmits.join(placed, ["job_id", "hour"], "left").select(
        "job_id",
        "hour",
        "resubmissions",
        "tasks_resubmitted",
        F.coalesce(F.col("machines"), F.lit(0)).cast("bigint").alias("machines"),
    )


def recurring_runtime_estimates(je: DataFrame, bucket: int = HOUR) -> DataFrame:
    """Per job with a logical name and a known submission, the mean duration of
    the runs of that name that had finished by then, beside its own duration.

    Finished runs and submissions of a name form one sequence in time, and an
    estimate is a running sum over it. The sequence is cut into buckets of
    time, with the sums of earlier buckets carried in, so a name that most jobs
    share is not summed up in one task.
    """
    names = je.groupBy("job_id").agg(F.min("logical_job_name").alias("logical_job_name")).dropna()
    jobs = job_lifecycles(je).join(names, "job_id").select("job_id", "logical_job_name", "submit_time", "end_time", "final_status", "duration")
    finished = (F.col("final_status") == FINISH) & F.col("duration").isNotNull()
    exact = F.col("duration").cast("decimal(20,0)")
    runs = jobs.filter(finished).select("logical_job_name", F.col("end_time").alias("at"), F.lit(0).alias("submits"), F.lit(1).alias("n"), exact.alias("d"))
    # A job that ends by its own submission is no earlier run of itself.
    own = F.coalesce(finished & (F.col("end_time") <= F.col("submit_time")), F.lit(False))
    asked = jobs.filter(F.col("submit_time") > 0).select(
        "job_id",
        "logical_job_name",
        "submit_time",
        "duration",
        F.col("submit_time").alias("at"),
        F.lit(1).alias("submits"),
        own.alias("own"),
    )
    events = asked.unionByName(runs, allowMissingColumns=True).withColumn("_b", F.floor(F.col("at") / F.lit(bucket)))
    inner = Window.partitionBy("logical_job_name", "_b").orderBy("at", "submits")
    before = Window.partitionBy("logical_job_name").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("logical_job_name", "_b").agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
    carried = carried.select("logical_job_name", "_b", F.sum("n").over(before).alias("_n"), F.sum("d").over(before).alias("_d"))
    summed = events.select("*", F.sum("n").over(inner).alias("_n_here"), F.sum("d").over(inner).alias("_d_here")).filter(F.col("submits") == 1)

    def earlier(here: str, carry: str, self: Column) -> Column:
        return F.coalesce(here, F.lit(0)) + F.coalesce(carry, F.lit(0)) - F.when(F.col("own"), self).otherwise(F.lit(0))

    n = earlier("_n_here", "_n", F.lit(1))
    return summed.join(carried, ["logical_job_name", "_b"]).select(
        "job_id",
        "logical_job_name",
        "submit_time",
        n.cast("bigint").alias("num_earlier_runs"),
        ratio(earlier("_d_here", "_d", exact), n).alias("estimated_duration"),
        "duration",
    )


def _je(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_events")


def _te(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_events")


def run_jobs_per_class(spark: SparkSession, root: str) -> DataFrame:
    return jobs_per_class(_je(spark, root))


def run_tasks_per_class(spark: SparkSession, root: str) -> DataFrame:
    return tasks_per_class(_te(spark, root))


def run_distinct_tasks_per_class(spark: SparkSession, root: str) -> DataFrame:
    return distinct_tasks_per_class(_te(spark, root))


def run_job_termination_rate(spark: SparkSession, root: str) -> DataFrame:
    return job_termination_rate(_je(spark, root))


def run_task_termination_rate(spark: SparkSession, root: str) -> DataFrame:
    return task_termination_rate(_te(spark, root))


def run_termination_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return termination_breakdown(_je(spark, root), _te(spark, root))


def run_eviction_probability_by_class(spark: SparkSession, root: str) -> DataFrame:
    return eviction_probability_by_class(_te(spark, root))


def run_eviction_rate_by_priority(spark: SparkSession, root: str) -> DataFrame:
    return eviction_rate_by_priority(_te(spark, root))


def run_job_locality(spark: SparkSession, root: str) -> DataFrame:
    return job_locality(_te(spark, root))


def run_job_locality_summary(spark: SparkSession, root: str) -> DataFrame:
    return job_locality_summary(_te(spark, root))


def run_job_locality_histogram(spark: SparkSession, root: str) -> DataFrame:
    return job_locality_histogram(_te(spark, root))


def run_job_spread(spark: SparkSession, root: str) -> DataFrame:
    return job_spread(_te(spark, root))


def run_approx_jobs_per_class(spark: SparkSession, root: str) -> DataFrame:
    return approx_jobs_per_class(_je(spark, root))


def run_approx_job_spread(spark: SparkSession, root: str) -> DataFrame:
    return approx_job_spread(_te(spark, root))


def run_task_placements(spark: SparkSession, root: str) -> DataFrame:
    return task_placements(_te(spark, root))


def run_rescheduling_after_eviction(spark: SparkSession, root: str) -> DataFrame:
    return rescheduling_after_eviction(_te(spark, root))


def run_eviction_reschedules(spark: SparkSession, root: str) -> DataFrame:
    return eviction_reschedules(_te(spark, root))


def run_machine_reuse_after_eviction(spark: SparkSession, root: str) -> DataFrame:
    return machine_reuse_after_eviction(_te(spark, root))


def run_job_lifecycles(spark: SparkSession, root: str) -> DataFrame:
    return job_lifecycles(_je(spark, root))


def run_task_attempts(spark: SparkSession, root: str) -> DataFrame:
    return task_attempts(_te(spark, root))


def run_scheduling_delay_by_class(spark: SparkSession, root: str) -> DataFrame:
    return scheduling_delay_by_class(_te(spark, root))


def run_hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return hourly_event_counts(_te(spark, root))


def run_recurring_job_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return recurring_job_outcomes(_je(spark, root))


def run_job_queue_backlog(spark: SparkSession, root: str) -> DataFrame:
    return job_queue_backlog(_te(spark, root))


def run_machine_preemptions(spark: SparkSession, root: str) -> DataFrame:
    return machine_preemptions(_te(spark, root))


def run_constraint_wait_penalty(spark: SparkSession, root: str) -> DataFrame:
    return constraint_wait_penalty(_te(spark, root), read_table(spark, root, "task_constraints"))


def run_job_retry_storms(spark: SparkSession, root: str) -> DataFrame:
    return job_retry_storms(_te(spark, root))


def run_recurring_runtime_estimates(spark: SparkSession, root: str) -> DataFrame:
    return recurring_runtime_estimates(_je(spark, root))

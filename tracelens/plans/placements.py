"""What ran where: placements of tasks on machines, how they ended, and what
their ends cost.

A placement begins with a SCHEDULE row and lasts to the task's next SCHEDULE or
terminal row. Usage rows are assigned to placements by one ordered pass over
each task, not by a join of every usage row with every placement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions import as_double, ratio
from tracelens.operators import with_next
from tracelens.operators.intervals import hourly_means
from tracelens.operators.running import totals_before
from tracelens.operators.stats import pearson
from tracelens.plans.machines import machine_capacity, up_spans
from tracelens.plans.resources import task_requests
from tracelens.schemas import EVICT, FINISH, HOUR, MACHINE_ADD, MACHINE_REMOVE, SCHEDULE, SPAN_START, TASK_KEY, TERMINAL_CODES, USAGE_WINDOW
from tracelens.session import materialize
from tracelens.sources.tables import read_table

TASK = list(TASK_KEY)
FIELDS = ["start_time", "end_time", "machine_id", "outcome", "priority", "cpu_request"]


def placements(te: DataFrame) -> DataFrame:
    """(job_id, task_index, start_time, end_time, machine_id, outcome,
    priority, cpu_request): one row per placement.

    Identical rows count once. A task's rows are ordered by time, then event
    type descending, so at one instant a task ends before it starts again; of
    several SCHEDULE rows at one instant the last counts. `end_time` and
    `outcome` come from the next SCHEDULE or terminal row and are NULL without
    one. At time 0 the true order is unknown: a placement is still open there
    only if SCHEDULE rows outnumber terminal ones.
    """
    rows = te.distinct().filter(F.col("event_type").isin(SCHEDULE, *TERMINAL_CODES))
    order = Window.partitionBy(*TASK).orderBy("time", F.col("event_type").desc(), "machine_id", "priority", "cpu_request")
    # Terminal rows sort first, so the running balance is complete at the last
    # SCHEDULE row of time 0.
    balance = F.sum(F.when(F.col("event_type") == SCHEDULE, 1).otherwise(-1)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    following = F.lead(F.struct("time", "event_type")).over(order)
    return (
        rows.select(*TASK, "time", "event_type", "machine_id", "priority", "cpu_request", balance.alias("balance"), following.alias("following"))
        .filter((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull())
        .filter(F.col("following").isNull() | (F.col("following.time") > F.col("time")))
        .filter((F.col("time") != 0) | (F.col("balance") > 0))
        .select(
            *TASK,
            F.col("time").alias("start_time"),
            F.col("following.time").alias("end_time"),
            "machine_id",
            F.col("following.event_type").alias("outcome"),
            "priority",
            as_double("cpu_request").alias("cpu_request"),
        )
    )


def rows_by_placement(te: DataFrame, rows: DataFrame) -> DataFrame:
    """`rows` (job_id, task_index, machine_id, start_time, ...) with the
    `placement` they belong to, NULL for none; `start_time` becomes `time`. Each
    placement also has a row of its own, with NULL in the other columns.

    A task's placements don't overlap, so a row can only belong to the last
    one that began before it.
    """
    began = placements(te).select(*TASK, F.col("start_time").alias("time"), F.struct(*FIELDS).alias("began"))
    both = began.unionByName(rows.withColumnRenamed("start_time", "time"), allowMissingColumns=True)
    order = Window.partitionBy(*TASK).orderBy("time", F.col("began").isNull())
    latest = F.last("began", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    held = both.withColumn("latest", latest)
    inside = (F.col("latest.machine_id") == F.col("machine_id")) & (F.col("latest.end_time").isNull() | (F.col("time") < F.col("latest.end_time")))
    return held.withColumn("placement", F.when(F.col("began").isNotNull() | inside, F.col("latest"))).drop("began", "latest")


def _usage_by_placement(te: DataFrame, tu: DataFrame) -> DataFrame:
    """(job_id, task_index, placement, cpu_seconds): CPU time per placement,
    and per task with a NULL placement for usage that belongs to none."""
    used = as_double("cpu_usage") * (F.col("end_time") - F.col("start_time")) / F.lit(1_000_000.0)
    usage = (
        tu.distinct()
        .filter(F.col("end_time") > F.col("start_time"))
        .groupBy(*TASK, "start_time", "machine_id")
        .agg(F.coalesce(F.sum(used), F.lit(0.0)).alias("used"))
    )
    return rows_by_placement(te, usage).groupBy(*TASK, "placement").agg(F.coalesce(F.sum("used"), F.lit(0.0)).alias("cpu_seconds"))


def placement_history(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Every placement with the CPU time used in it: usage rows of the task on
    that machine that start while it lasts; 0 without any."""
    held = _usage_by_placement(te, tu).filter(F.col("placement").isNotNull())
    return held.select(*TASK, *(F.col(f"placement.{c}").alias(c) for c in FIELDS), "cpu_seconds")


def task_classes(te: DataFrame) -> DataFrame:
    """(job_id, task_index, scheduling_class): a task's smallest class."""
    return te.groupBy(*TASK).agg(F.min("scheduling_class").alias("scheduling_class"))


def lost_work_by_outcome(te: DataFrame, tu: DataFrame) -> DataFrame:
    """CPU time per scheduling class and outcome of the placement it was spent
    in: what evictions, failures and kills waste against what finishes.

    Outcome NULL is a placement without an end, -1 usage outside any
    placement. `share` is the part of the class's CPU time.
    """
    held = _usage_by_placement(te, tu).join(task_classes(te), TASK, "left")
    outcome = F.when(F.col("placement").isNull(), F.lit(-1)).otherwise(F.col("placement.outcome"))
    sums = held.groupBy("scheduling_class", outcome.alias("outcome")).agg(
        F.count("placement").alias("num_placements"), F.sum("cpu_seconds").alias("cpu_seconds")
    )
    of_class = F.sum("cpu_seconds").over(Window.partitionBy("scheduling_class"))
    return sums.withColumn("share", ratio("cpu_seconds", of_class))


def placement_totals(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Placements, tasks, machines and CPU time by scheduling class, priority
    and outcome, with all subtotals and the grand total.

    `by_class`, `by_priority` and `by_outcome` tell what a row is grouped by,
    and so a total from a class or outcome that is NULL. Distinct counts don't
    add up from finer levels, so every level counts for itself in the one pass.
    """
    levels = {"by_class": "scheduling_class", "by_priority": "priority", "by_outcome": "outcome"}
    rows = placement_history(te, tu).join(task_classes(te), TASK, "left")
    # A task's placements on one machine are added up before every level gets
    # its copy.
    rows = rows.groupBy(*levels.values(), *TASK, "machine_id").agg(F.count(F.lit(1)).alias("n"), F.sum("cpu_seconds").alias("cpu_seconds"))
    return (
        rows.cube(*levels.values())
        .agg(
            *((F.grouping(c) == 0).alias(flag) for flag, c in levels.items()),
            F.sum("n").alias("num_placements"),
            F.count_distinct(*TASK).alias("num_tasks"),
            F.count_distinct("machine_id").alias("num_machines"),
            F.sum("cpu_seconds").alias("cpu_seconds"),
        )
        .select(*levels, *levels.values(), "num_placements", "num_tasks", "num_machines", "cpu_seconds")
    )


def job_stragglers(te: DataFrame, times: float = 1.5) -> DataFrame:
    """Per job with finished placements, those that ran more than `times` its
    median, the machines they ran on, and how much later the job's work ended
    because of them.

    A median needs a job's runtimes in order. They are counted per value first
    and ranked over ranges of all jobs, so a job with most placements is
    spread over many tasks. Runs Spark jobs.
    """
    done = placements(te).filter((F.col("outcome") == FINISH) & (F.col("start_time") > 0))
    done = materialize(done.select("job_id", "machine_id", "end_time", (F.col("end_time") - F.col("start_time")).alias("runtime")), "finished")
    counts = done.groupBy("job_id", "runtime").agg(F.count(F.lit(1)).alias("n"))
    total = done.groupBy("job_id").agg(F.count(F.lit(1)).alias("num_finished"))
    ranked = totals_before(counts, ["job_id"], "runtime", sums=["n"]).join(total, "job_id")

    def at(place: F.Column) -> F.Column:
        return F.max(F.when((F.col("n_before") < place) & (place <= F.col("n_before") + F.col("n")), F.col("runtime")))

    lower, upper = F.floor((F.col("num_finished") + 1) / 2), F.floor(F.col("num_finished") / 2) + 1
    medians = ranked.groupBy("job_id", "num_finished").agg(((at(lower) + at(upper)) / 2).alias("median"))
    slow = F.col("runtime") > F.col("median") * times
    # One row per job and machine before a job's rows come together.
    parts = done.join(medians, "job_id").groupBy("job_id", "num_finished", "median", "machine_id").agg(
        F.count_if(slow).alias("slow"), F.max("end_time").alias("end"), F.max(F.when(~slow, F.col("end_time"))).alias("usual_end")
    )
    return parts.groupBy("job_id", "num_finished", (F.col("median") / 1_000_000.0).alias("median_seconds")).agg(
        F.sum("slow").alias("num_stragglers"),
        F.count_if(F.col("slow") > 0).alias("straggler_machines"),
        ((F.max("end") - F.max("usual_end")) / 1_000_000.0).alias("delay_seconds"),
    )


def memory_growth(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Per placement with at least three memory measurements, a least-squares
    line of memory over time: its slope per hour, how well it fits, and where
    it stands a day after the last measurement, beside the task's request.

    Steady growth towards the request is a leak. A flat line has no `r2`.
    """
    rows = tu.distinct().filter((F.col("end_time") > F.col("start_time")) & F.col("canonical_memory_usage").isNotNull())
    held = rows_by_placement(te, rows.select(*TASK, "machine_id", "start_time", as_double("canonical_memory_usage").alias("memory")))
    # Hours since the placement began keep the numbers small.
    since = (F.col("time") - F.col("placement.start_time")) / float(HOUR)
    points = held.filter("placement IS NOT NULL AND memory IS NOT NULL").select(*TASK, "placement", since.alias("x"), F.col("memory").alias("y"))
    lines = points.groupBy(*TASK, "placement").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.try_divide(F.covar_pop("x", "y"), F.var_pop("x")).alias("growth_per_hour"),
        F.when(F.max("y") > F.min("y"), F.pow(pearson(F.col("x"), F.col("y")), 2)).alias("r2"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.max("x").alias("last"),
    )
    next_day = F.col("mean_y") + F.col("growth_per_hour") * (F.col("last") + 24 - F.col("mean_x"))
    return lines.filter("num_rows >= 3").join(task_requests(te), TASK, "left").select(
        *TASK, "placement.start_time", "placement.outcome", "num_rows", "growth_per_hour", "r2", next_day.alias("memory_next_day"), "memory_request"
    )


def machine_excess_evictions(te: DataFrame) -> DataFrame:
    """Evictions per machine against those that the priorities of its
    placements lead to expect, from each priority's eviction rate over all
    machines."""
    counts = placements(te).groupBy("machine_id", "priority").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == EVICT).alias("evicted")
    )
    # At most one row per machine in a priority's window.
    alike = Window.partitionBy("priority")
    expected = F.col("n") * F.sum("evicted").over(alike) / F.sum("n").over(alike)
    return (
        counts.withColumn("expected", expected)
        .groupBy("machine_id")
        .agg(F.sum("n").alias("num_placements"), F.sum("evicted").alias("num_evictions"), F.sum("expected").alias("expected_evictions"))
        .withColumn("eviction_ratio", ratio("num_evictions", "expected_evictions"))
    )


def outage_impact(me: DataFrame, te: DataFrame) -> DataFrame:
    """Per machine outage: the tasks running when it began, their requested
    CPU, and how many ran again, where and how soon.

    A machine removed for good is an outage with a NULL `up_time`. A placement
    is hit if it began before the outage and ended no earlier than it.
    """
    back = F.col("next_event_type").isNull() | (F.col("next_event_type") == MACHINE_ADD)
    outages = up_spans(me).filter((F.col("event_type") == MACHINE_REMOVE) & back)
    outages = outages.select("machine_id", F.col("time").alias("down_time"), F.col("next_time").alias("up_time"))
    # A machine's outages are few, so they travel as one list per machine.
    downs = outages.groupBy("machine_id").agg(F.collect_list("down_time").alias("downs"))
    runs = with_next(placements(te), TASK, [F.col("start_time")], ["start_time", "machine_id"])
    hit = F.filter("downs", lambda d: (F.col("start_time") < d) & (F.col("end_time").isNull() | (d <= F.col("end_time"))))
    hits = runs.join(downs, "machine_id").withColumn("down_time", F.explode(hit))
    found = hits.groupBy("machine_id", "down_time").agg(
        F.count(F.lit(1)).alias("num_tasks"),
        F.sum(F.coalesce("cpu_request", F.lit(0.0))).alias("cpu_requested"),
        F.count_if("has_next").alias("restarted_tasks"),
        F.count_if(F.col("next_machine_id") != F.col("machine_id")).alias("moved_tasks"),
        (F.avg(F.col("next_start_time") - F.col("down_time")) / F.lit(1_000_000.0)).alias("mean_restart_seconds"),
    )
    return outages.join(found, ["machine_id", "down_time"], "left").select(
        "machine_id",
        "down_time",
        "up_time",
        F.coalesce("num_tasks", F.lit(0)).cast("bigint").alias("num_tasks"),
        F.coalesce("cpu_requested", F.lit(0.0)).alias("cpu_requested"),
        F.coalesce("restarted_tasks", F.lit(0)).cast("bigint").alias("restarted_tasks"),
        F.coalesce("moved_tasks", F.lit(0)).cast("bigint").alias("moved_tasks"),
        "mean_restart_seconds",
    )


def fleet_incidents(me: DataFrame, te: DataFrame, gap: int = 60_000_000) -> DataFrame:
    """Machine outages that begin at most `gap` microseconds after the one
    before them, joined into incidents of the whole fleet: when the first and
    the last began, when all machines were back (NULL if one never was), and
    the machines, their CPU capacity and the running tasks they took down.

    Outages are compared with the one before over the sorted instants of the
    fleet, in ranges, so neither a busy hour nor a long incident lands in one
    task. Runs Spark jobs.
    """
    outages = materialize(outage_impact(me, te), "outages")
    moments = totals_before(outages.select("down_time").distinct(), [], "down_time", maxima=["down_time"])
    apart = F.coalesce(F.col("down_time") - F.col("down_time_before") > gap, F.lit(True))
    numbered = totals_before(moments.select("down_time", apart.cast("int").alias("begins")), [], "down_time", sums=["begins"])
    incident = (F.col("begins_before") + F.col("begins")).alias("incident")
    per_machine = outages.join(numbered.select("down_time", incident), "down_time").groupBy("incident", "machine_id").agg(
        F.min("down_time").alias("first_down_time"),
        F.max("down_time").alias("last_down_time"),
        F.max("up_time").alias("up_time"),
        F.bool_or(F.col("up_time").isNull()).alias("lost"),
        F.count(F.lit(1)).alias("num_outages"),
        F.sum("num_tasks").alias("num_tasks"),
    )
    return (
        per_machine.join(machine_capacity(me), "machine_id", "left")
        .groupBy("incident")
        .agg(
            F.min("first_down_time").alias("first_down_time"),
            F.max("last_down_time").alias("last_down_time"),
            F.when(~F.bool_or("lost"), F.max("up_time")).alias("back_time"),
            F.sum("num_outages").alias("num_outages"),
            F.count(F.lit(1)).alias("num_machines"),
            F.coalesce(F.sum("cpu_capacity"), F.lit(0.0)).alias("cpu_down"),
            F.sum("num_tasks").alias("num_tasks"),
        )
        .drop("incident")
    )


def cluster_utilisation_by_hour(me: DataFrame, te: DataFrame, tu: DataFrame) -> DataFrame:
    """CPU of the whole cluster, averaged over every hour of the span: capacity
    of machines that are up, requests of placed tasks, and measured usage."""
    up = up_spans(me).filter(F.col("event_type") == MACHINE_ADD).join(machine_capacity(me), "machine_id")
    used = tu.distinct().filter(F.col("cpu_usage").isNotNull())
    parts = [
        up.select("start", "end", F.col("cpu_capacity").alias("cpu_up")),
        placements(te).select(F.col("start_time").alias("start"), F.col("end_time").alias("end"), F.col("cpu_request").alias("cpu_requested")),
        used.select(F.col("start_time").alias("start"), F.col("end_time").alias("end"), as_double("cpu_usage").alias("cpu_used")),
    ]
    intervals = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return hourly_means(intervals, ["cpu_up", "cpu_requested", "cpu_used"])


def eviction_rate_by_load(me: DataFrame, te: DataFrame, tu: DataFrame) -> DataFrame:
    """Evictions per machine and 5-minute window, by the machine's CPU load in
    tenths of its capacity (10: full or beyond; NULL: load or capacity
    unknown). A usage row counts for the part of a window that it covers."""

    def window(time) -> F.Column:
        return F.floor((time - F.lit(SPAN_START)) / F.lit(USAGE_WINDOW))

    usage = tu.distinct().filter((F.col("end_time") > F.col("start_time")) & F.col("cpu_usage").isNotNull())
    begin = F.lit(SPAN_START) + F.col("w") * F.lit(USAGE_WINDOW)
    covered = F.least("end_time", begin + F.lit(USAGE_WINDOW)) - F.greatest("start_time", begin)
    loads = usage.withColumn("w", F.explode(F.sequence(window(F.col("start_time")), window(F.col("end_time") - 1)))).select(
        "machine_id", "w", (as_double("cpu_usage") * (covered / F.lit(float(USAGE_WINDOW)))).alias("load"), F.lit(0).alias("evicted")
    )
    evictions = te.distinct().filter((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull() & (F.col("time") > 0))
    evictions = evictions.select("machine_id", window(F.col("time")).alias("w"), F.lit(None).cast("double").alias("load"), F.lit(1).alias("evicted"))
    windows = loads.unionByName(evictions).groupBy("machine_id", "w").agg(F.sum("load").alias("load"), F.sum("evicted").alias("evicted"))
    level = F.least(F.floor(ratio(F.lit(10) * F.col("load"), "cpu_capacity")), F.lit(10))
    # `least` skips NULLs, so an unknown load is kept apart.
    known = F.col("load").isNotNull() & (F.col("cpu_capacity") != 0)
    return (
        windows.join(machine_capacity(me), "machine_id", "left")
        .groupBy(F.when(known, level).cast("int").alias("load_level"))
        .agg(F.count(F.lit(1)).alias("num_windows"), F.sum("evicted").alias("num_evictions"))
        .withColumn("evictions_per_window", ratio("num_evictions", "num_windows"))
    )


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def run_placement_history(spark: SparkSession, root: str) -> DataFrame:
    return placement_history(*_tables(spark, root, "task_events", "task_usage"))


def run_lost_work_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    return lost_work_by_outcome(*_tables(spark, root, "task_events", "task_usage"))


def run_job_stragglers(spark: SparkSession, root: str) -> DataFrame:
    return job_stragglers(*_tables(spark, root, "task_events"))


def run_memory_growth(spark: SparkSession, root: str) -> DataFrame:
    return memory_growth(*_tables(spark, root, "task_events", "task_usage"))


def run_placement_totals(spark: SparkSession, root: str) -> DataFrame:
    return placement_totals(*_tables(spark, root, "task_events", "task_usage"))


def run_fleet_incidents(spark: SparkSession, root: str) -> DataFrame:
    return fleet_incidents(*_tables(spark, root, "machine_events", "task_events"))


def run_machine_excess_evictions(spark: SparkSession, root: str) -> DataFrame:
    return machine_excess_evictions(*_tables(spark, root, "task_events"))


def run_outage_impact(spark: SparkSession, root: str) -> DataFrame:
    return outage_impact(*_tables(spark, root, "machine_events", "task_events"))


def run_cluster_utilisation_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return cluster_utilisation_by_hour(*_tables(spark, root, "machine_events", "task_events", "task_usage"))


def run_eviction_rate_by_load(spark: SparkSession, root: str) -> DataFrame:
    return eviction_rate_by_load(*_tables(spark, root, "machine_events", "task_events", "task_usage"))

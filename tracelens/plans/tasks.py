"""Tasks as a whole: which measures go together, how many were active over any
days, and what courses they take."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tracelens.functions import as_double
from tracelens.operators.running import totals_before
from tracelens.plans.resources import task_requests
from tracelens.schemas import DAY, EVICT, SPAN_LENGTH, SPAN_START, TASK_KEY, TASK_USAGE
from tracelens.session import materialize
from tracelens.sources.tables import read_table

TASK = list(TASK_KEY)
MEASURED = [f.name for f in TASK_USAGE if f.dataType == FloatType()]
LG_ENTRIES = 14  # sketches of 2^14 entries: exact below, about 0.8% off above


def average_ranks(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """(groups, value, rank): the rank of each value among its group's rows,
    from 1; equal values share the mean of their ranks."""
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n"))
    placed = totals_before(counts, groups, value, sums=["n"])
    return placed.select(*groups, value, (F.col("n_before") + (F.col("n") + 1) / 2).alias("rank"))


def task_measure_rank_correlations(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Spearman's correlation of every pair of sixteen measures per task: its
    CPU and memory request and its plain mean of each usage measure.

    Only tasks that have all sixteen count (`num_tasks`). NULL for fewer than
    two tasks or a measure that is the same for all. Ranks come from counts per
    value over ranges of values; a value that most tasks share has one row
    there. Runs Spark jobs.
    """
    measures = sorted(["cpu_request", "memory_request", *MEASURED])
    means = tu.groupBy(*TASK).agg(*(F.avg(as_double(c)).alias(c) for c in MEASURED)).dropna()
    points = task_requests(te).join(means, TASK)
    melted = points.select(*TASK, F.posexplode(F.array(*measures)).alias("measure", "value"))
    melted = materialize(melted, "task-measures")
    # The mean rank is known, so the sums of products are taken about it.
    total = melted.filter("measure = 0").count()
    ranks = average_ranks(melted, ["measure"], "value").withColumn("rank", F.col("rank") - (total + 1) / 2)
    ranked = melted.join(ranks, ["measure", "value"]).groupBy(*TASK)
    ranked = ranked.agg(*(F.max(F.when(F.col("measure") == i, F.col("rank"))).alias(m) for i, m in enumerate(measures)))
    pairs = list(combinations(measures, 2))
    squares = [F.sum(F.col(m) * F.col(m)).alias(m) for m in measures]
    sums = ranked.agg(*squares, *(F.sum(F.col(a) * F.col(b)).alias(f"{a}:{b}") for a, b in pairs))
    rows = F.array(
        *(
            F.struct(
                F.lit(a).alias("measure_a"),
                F.lit(b).alias("measure_b"),
                F.try_divide(F.col(f"{a}:{b}"), F.sqrt(F.col(a)) * F.sqrt(F.col(b))).alias("rank_correlation"),
                F.lit(total).cast("long").alias("num_tasks"),
            )
            for a, b in pairs
        )
    )
    return sums.select(F.inline(rows))


def daily_activity(te: DataFrame) -> DataFrame:
    """(day, seen, evicted): per day of the span, sketches of the tasks with an
    event and of those evicted; day -1 holds everything before the span.

    A day's summary has a fixed size at most. Summaries of one day add up, and
    an event counted twice changes nothing, so new events only append rows:
    store them with `mode="append"`, and no stored row is read or changed.
    """
    day = F.greatest(F.floor((F.col("time") - SPAN_START) / DAY), F.lit(-1)).cast("int")
    task = F.xxhash64(*TASK)
    rows = te.filter(F.col("time") < SPAN_START + SPAN_LENGTH).select(day.alias("day"), task.alias("task"), (F.col("event_type") == EVICT).alias("evicted"))
    evicted = F.theta_sketch_agg(F.when(F.col("evicted"), F.col("task")), LG_ENTRIES)
    return rows.groupBy("day").agg(F.theta_sketch_agg("task", LG_ENTRIES).alias("seen"), evicted.alias("evicted"))


def activity_by_day_range(summaries: DataFrame) -> DataFrame:
    """Tasks with an event, evicted tasks and new tasks for every range of days,
    from the summaries of :func:`daily_activity` alone.

    New tasks have no event before the range: a difference of two sketches. All
    numbers are exact while a range and the time before it hold fewer than
    2^14 tasks, and about 1% off beyond.
    """
    days = SPAN_LENGTH // DAY
    merged = [F.theta_union_agg(c, LG_ENTRIES).alias(c) for c in ("seen", "evicted")]
    daily = summaries.sparkSession.range(-1, days).select(F.col("id").cast("int").alias("day")).join(summaries.groupBy("day").agg(*merged), "day", "left")
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = daily.select(F.col("day").alias("first_day"), F.theta_union_agg("seen", LG_ENTRIES).over(earlier).alias("before")).filter("first_day >= 0")
    # A range grows by one day at a time, so each needs one more union.
    growing = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.explode(F.sequence(F.lit(0), "day")).alias("first_day")
    ranges = daily.filter("day >= 0").select(starts, F.col("day").alias("last_day"), "seen", "evicted")
    ranges = ranges.select("first_day", "last_day", *(F.theta_union_agg(c, LG_ENTRIES).over(growing).alias(c) for c in ("seen", "evicted")))
    new = F.theta_difference("seen", "before")
    sizes = {"num_tasks": F.col("seen"), "evicted_tasks": F.col("evicted"), "new_tasks": new}
    return ranges.join(before, "first_day").select(
        "first_day", "last_day", *(F.coalesce(F.theta_sketch_estimate(s), F.lit(0)).cast("long").alias(name) for name, s in sizes.items())
    )


def task_activity_by_day_range(te: DataFrame) -> DataFrame:
    """:func:`activity_by_day_range` of a trace; its daily summaries are stored
    first."""
    return activity_by_day_range(materialize(daily_activity(te), "daily-activity"))


def common_task_histories(te: DataFrame, share: float = 0.01) -> DataFrame:
    """Courses of events that at least `share` of all tasks went through.

    A pattern such as `0>1>2>0` is in a task's history if its event codes occur
    there in this order, whatever is between them. Within one instant a task
    ends before it is submitted, changed and placed again; at time 0, where the
    order is unknown, codes ascend.

    Patterns grow by one code a round, and only from frequent ones, since no
    pattern is more frequent than its parts. Tasks with the same history count
    as one row, and each row remembers where its pattern ends at the earliest,
    so a round looks only at what comes after. Runs Spark jobs.
    """
    instant = F.when(F.col("time") == 0, F.col("event_type")).otherwise(F.array_position(F.array(*map(F.lit, [2, 3, 4, 5, 6, 0, 7, 1, 8])), F.col("event_type")))
    events = te.distinct().groupBy(*TASK).agg(F.array_sort(F.collect_list(F.struct("time", instant.alias("instant"), "event_type"))).alias("events"))
    history = F.array_join(F.transform("events", lambda e: e["event_type"].cast("string")), "").alias("history")
    histories = materialize(events.select(history).groupBy("history").agg(F.count(F.lit(1)).alias("n")), "task-histories")
    total = histories.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    reached = histories.select("history", "n", F.lit("").alias("pattern"), F.lit(0).alias("end"))
    found = None
    while True:
        codes = F.explode(F.array(*(F.lit(str(code)) for code in range(9)))).alias("code")
        longer = reached.select("history", "n", "pattern", "end", codes).withColumn("end", F.expr("locate(code, history, end + 1)")).filter("end > 0")
        longer = materialize(longer.select("history", "n", F.concat("pattern", "code").alias("pattern"), "end"), "history-patterns")
        counts = longer.groupBy("pattern").agg(F.sum("n").alias("num_tasks")).filter(F.col("num_tasks") / total >= share)
        counts = materialize(counts, "common-patterns")
        found = counts if found is None else found.union(counts)
        if counts.isEmpty():
            break
        reached = longer.join(counts.select("pattern"), "pattern", "left_semi")
    return found.select(F.array_join(F.split("pattern", ""), ">").alias("pattern"), "num_tasks", (F.col("num_tasks") / total).alias("share"))


def run_task_measure_rank_correlations(spark: SparkSession, root: str) -> DataFrame:
    return task_measure_rank_correlations(read_table(spark, root, "task_events"), read_table(spark, root, "task_usage"))


def run_task_activity_by_day_range(spark: SparkSession, root: str) -> DataFrame:
    return task_activity_by_day_range(read_table(spark, root, "task_events"))


def run_common_task_histories(spark: SparkSession, root: str) -> DataFrame:
    return common_task_histories(read_table(spark, root, "task_events"))

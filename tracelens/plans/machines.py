"""Fleet analyses over machine events: capacity, maintenance and commitment.

A machine's capacity is taken from its first ADD event that carries one. A
maintenance outage is a REMOVE directly followed by an ADD. Commitment compares
the CPU that tasks requested on a machine with the machine's capacity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions import as_double, percent, ratio, span_clock
from tracelens.operators import first_per_key, histogram, share_of_total, summarize, transitions, with_next
from tracelens.operators.intervals import peak_overlap
from tracelens.schemas import (
    EVICT,
    HOUR,
    MACHINE_ADD,
    MACHINE_REMOVE,
    SCHEDULE,
    SPAN_END,
    SPAN_LENGTH,
    SPAN_START,
)
from tracelens.sources.tables import read_table


def _add_remove(me: DataFrame) -> DataFrame:
    return me.filter(F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE) & F.col("machine_id").isNotNull())


def _machine_order() -> list:
    """Per machine, ADD and REMOVE rows in time order; at one instant REMOVE first."""
    return [F.col("time"), F.col("event_type").desc()]


def machine_capacity(me: DataFrame) -> DataFrame:
    """(machine_id, cpu_capacity): capacity of the machine's earliest ADD that
    has one, ties broken by the smaller capacity. Other event types never set
    capacity; machines without such an ADD are absent."""
    adds = me.filter(
        (F.col("event_type") == MACHINE_ADD) & F.col("machine_id").isNotNull() & F.col("cpu_capacity").isNotNull()
    ).select("machine_id", "time", as_double("cpu_capacity").alias("cpu_capacity"))
    return first_per_key(adds, ["machine_id"], [F.col("time"), F.col("cpu_capacity")], ["cpu_capacity"])


def machine_downtime(me: DataFrame) -> DataFrame:
    """(machine_id, down_time, up_time, downtime): each REMOVE whose next ADD
    or REMOVE row is an ADD. UPDATE rows are ignored; a trailing REMOVE gives
    nothing and of consecutive REMOVEs only the last is paired."""
    rows = _add_remove(me).select("machine_id", "time", "event_type")
    pairs = transitions(rows, ["machine_id"], "event_type", MACHINE_REMOVE, MACHINE_ADD, _machine_order(), ["time"])
    return pairs.select(
        "machine_id",
        F.col("time").alias("down_time"),
        F.col("next_time").alias("up_time"),
        (F.col("next_time") - F.col("time")).alias("downtime"),
    )


def machine_removals(me: DataFrame) -> DataFrame:
    """(machine_id, cpu, num_removals) for every machine with a capacity;
    REMOVE rows are counted whatever their capacity, 0 when none."""
    removals = (
        me.filter((F.col("event_type") == MACHINE_REMOVE) & F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.count(F.lit(1)).alias("num_removals"))
    )
    return (
        machine_capacity(me)
        .join(removals, "machine_id", "left")
        .select(
            "machine_id",
            F.col("cpu_capacity").alias("cpu"),
            F.coalesce(F.col("num_removals"), F.lit(0)).cast("bigint").alias("num_removals"),
        )
    )


def cpu_capacity_summary(me: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of capacity, one
    value per machine."""
    return summarize(machine_capacity(me), "cpu_capacity")


def cpu_capacity_histogram(me: DataFrame, bins: int = 20) -> DataFrame:
    """Machines per equal-width capacity bin; the data behind the capacity
    distribution chart."""
    return histogram(machine_capacity(me), "cpu_capacity", bins)


def maintenance_power_loss(me: DataFrame) -> DataFrame:
    """Share of the fleet's capacity-time lost to maintenance outages.

    Available power counts every machine with a capacity as present for the
    whole span, max - min time of all ADD and REMOVE rows. Lost power is the
    sum of outage length times capacity. One row, built from one plan: outages
    are summed per machine and joined to the capacities (both one row per
    machine), and the span is a scalar subquery.
    """
    span_rows = me.filter(F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE))
    span = span_rows.agg((F.max("time") - F.min("time")).alias("span")).scalar()
    down = machine_downtime(me).groupBy("machine_id").agg(F.sum("downtime").alias("down"))
    per_machine = machine_capacity(me).join(down, "machine_id", "left")
    totals = per_machine.agg(
        (F.sum("cpu_capacity") * span).alias("total_available_power"),
        F.coalesce(F.sum(F.col("down") * F.col("cpu_capacity")), F.lit(0.0)).alias("total_lost_power"),
    )
    return totals.withColumn("percentage_lost", percent("total_lost_power", "total_available_power"))


def maintenance_rate_by_cpu(me: DataFrame) -> DataFrame:
    """Removals per machine for each exact capacity value; can exceed 1."""
    return (
        machine_removals(me)
        .groupBy("cpu")
        .agg(F.sum("num_removals").cast("bigint").alias("total_removals"), F.count(F.lit(1)).alias("num_machines"))
        .withColumn("maintenance_rate", ratio("total_removals", "num_machines"))
    )


def machine_commitment(me: DataFrame, te: DataFrame) -> DataFrame:
    """Cumulative CPU requested on each machine against its capacity.

    Sums the request of every SCHEDULE row with a machine, repeated rows
    counted; requests are never released, so this is demand over the whole
    span, not concurrent load (see :func:`concurrent_overcommitment`). The sum
    is a partial aggregate, so a busy machine is reduced before the shuffle.
    """
    requested = (
        te.filter(
            (F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull() & F.col("cpu_request").isNotNull()
        )
        .groupBy("machine_id")
        .agg(F.sum(as_double("cpu_request")).alias("total_cpu_requested"))
    )
    return requested.join(machine_capacity(me), "machine_id").select(
        "machine_id",
        "total_cpu_requested",
        "cpu_capacity",
        (F.col("total_cpu_requested") > F.col("cpu_capacity")).alias("is_overcommitted"),
    )


def overcommitment_rate(me: DataFrame, te: DataFrame) -> DataFrame:
    """Share of machines whose cumulative scheduled requests exceed capacity."""
    return (
        machine_commitment(me, te)
        .agg(
            F.count(F.lit(1)).alias("total_machines"),
            F.count_if(F.col("is_overcommitted")).alias("overcommitted_machines"),
        )
        .withColumn("percentage", percent("overcommitted_machines", "total_machines"))
    )


def machine_evictions(te: DataFrame) -> DataFrame:
    """(machine_id, num_evictions): EVICT rows per machine, repeats counted."""
    return (
        te.filter((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.count(F.lit(1)).alias("num_evictions"))
    )


def top_evicting_machines(me: DataFrame, te: DataFrame, n: int = 10) -> DataFrame:
    """The `n` machines with the most evictions, ranked by count then id, with
    their capacity (NULL if unknown). The top-n is taken per partition before
    one merge, never by a full sort."""
    top = machine_evictions(te).orderBy(F.col("num_evictions").desc(), F.col("machine_id")).limit(n)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("num_evictions").desc(), F.col("machine_id"))).cast("int"),
    )
    return ranked.join(machine_capacity(me), "machine_id", "left").select(
        "rank", "machine_id", "num_evictions", "cpu_capacity"
    )


def up_spans(me: DataFrame) -> DataFrame:
    """Per ADD row, the span [start, end) in which it keeps the machine up,
    clipped to the recorded span; time 0 counts as the span start."""
    rows = _add_remove(me).select("machine_id", "time", "event_type").distinct()
    seq = with_next(rows, ["machine_id"], _machine_order(), ["time", "event_type"], time_col="time")
    start = F.least(span_clock("time"), F.lit(SPAN_END))
    end = F.when(F.col("has_next"), F.least(span_clock("next_time"), F.lit(SPAN_END))).otherwise(F.lit(SPAN_END))
    return seq.select(
        "machine_id",
        "event_type",
        "time",
        F.col("next_event_type"),
        F.col("next_time"),
        start.alias("start"),
        F.greatest(end, start).alias("end"),
    )


def machine_availability(me: DataFrame) -> DataFrame:
    """Per machine, time up within the span, its share of the span and the
    number of outages (REMOVE rows directly followed by an ADD)."""
    spans = up_spans(me)
    return (
        spans.groupBy("machine_id")
        .agg(
            F.sum(F.when(F.col("event_type") == MACHINE_ADD, F.col("end") - F.col("start")).otherwise(F.lit(0)))
            .cast("bigint")
            .alias("up_time"),
            F.count_if(
                (F.col("event_type") == MACHINE_REMOVE) & (F.col("next_event_type") == MACHINE_ADD)
            ).alias("num_outages"),
        )
        .select(
            "machine_id", "up_time", ratio("up_time", F.lit(SPAN_LENGTH)).alias("availability"), "num_outages"
        )
    )


def cluster_capacity_by_hour(me: DataFrame, hours: int = SPAN_LENGTH // HOUR) -> DataFrame:
    """Machines up and their total capacity at the start of every hour.

    Each up span adds +1 machine and +capacity at the first hour start it
    covers and removes them after the last one; a running sum over the hour
    axis turns these steps into levels. Work is one row per span plus one per
    hour, independent of how many hours a span covers.
    """
    spans = (
        up_spans(me)
        .filter((F.col("event_type") == MACHINE_ADD) & (F.col("end") > F.col("start")))
        .join(machine_capacity(me), "machine_id", "left")
    )
    first = F.ceil((F.col("start") - F.lit(SPAN_START)) / F.lit(HOUR))
    after = F.ceil((F.col("end") - F.lit(SPAN_START)) / F.lit(HOUR))
    cap = F.coalesce(F.col("cpu_capacity"), F.lit(0.0))
    both = F.array(
        F.struct(first.alias("h"), F.lit(1).alias("dm"), cap.alias("dc")),
        F.struct(after.alias("h"), F.lit(-1).alias("dm"), (-cap).alias("dc")),
    )
    steps = (
        spans.select(F.explode(both).alias("_s"))
        .select("_s.*")
        .filter(F.col("h") < hours)
        .groupBy("h")
        .agg(F.sum("dm").alias("dm"), F.sum("dc").alias("dc"))
    )
    grid = me.sparkSession.range(hours).select(F.col("id").alias("h"))
    running = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(steps, "h", "left")
        .select(
            F.col("h").cast("int").alias("hour"),
            (F.lit(SPAN_START) + F.col("h") * F.lit(HOUR)).cast("bigint").alias("hour_start"),
            F.sum(F.coalesce(F.col("dm"), F.lit(0))).over(running).cast("bigint").alias("machines_up"),
            F.sum(F.coalesce(F.col("dc"), F.lit(0.0))).over(running).alias("cpu_up"),
        )
    )


def machine_configurations(me: DataFrame) -> DataFrame:
    """Machines per (platform, CPU, memory) combination of their first complete
    ADD, with each combination's share of those machines."""
    adds = me.filter(
        (F.col("event_type") == MACHINE_ADD)
        & F.col("machine_id").isNotNull()
        & F.col("platform_id").isNotNull()
        & F.col("cpu_capacity").isNotNull()
        & F.col("memory_capacity").isNotNull()
    ).select(
        "machine_id",
        "time",
        "platform_id",
        as_double("cpu_capacity").alias("cpu_capacity"),
        as_double("memory_capacity").alias("memory_capacity"),
    )
    first = first_per_key(
        adds,
        ["machine_id"],
        [F.col("time"), F.col("cpu_capacity"), F.col("memory_capacity"), F.col("platform_id")],
        ["platform_id", "cpu_capacity", "memory_capacity"],
    )
    shares = share_of_total(first, ["platform_id", "cpu_capacity", "memory_capacity"], "num_machines")
    return shares.select(
        "platform_id", "cpu_capacity", "memory_capacity", "num_machines", (F.col("percentage") / 100.0).alias("share")
    )


def task_placements_spans(te: DataFrame) -> DataFrame:
    """Placements of tasks on machines: (job_id, task_index, machine_id,
    start, end, cpu_request).

    Rows identical in all columns count once. Per task, rows are ordered by
    time, then code descending, machine and request. A SCHEDULE with a machine opens
    a placement that ends at the task's next row with a code from SCHEDULE to
    LOST, or at the span end. Repeated rows are removed by an aggregate with a
    map-side step, so many copies of one row never reach one task; the ordered
    scan then shuffles on the task key.
    """
    return placements_of(te.distinct())


def placements_of(rows: DataFrame) -> DataFrame:
    """:func:`task_placements_spans` over task event rows that are already
    free of repeats."""
    seq = with_next(
        rows.filter(F.col("event_type").between(1, 6)).select(
            "job_id", "task_index", "time", "event_type", "machine_id", "cpu_request"
        ),
        ["job_id", "task_index"],
        [F.col("time"), F.col("event_type").desc(), F.col("machine_id"), F.col("cpu_request")],
        ["time"],
        time_col="time",
    )
    return seq.filter((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull()).select(
        "job_id",
        "task_index",
        "machine_id",
        F.col("time").alias("start"),
        F.when(F.col("has_next"), F.col("next_time")).otherwise(F.lit(SPAN_END)).alias("end"),
        F.coalesce(as_double("cpu_request"), F.lit(0.0)).alias("cpu_request"),
    )


def concurrent_overcommitment(me: DataFrame, te: DataFrame) -> DataFrame:
    """Per machine, the peak CPU requested by placements open at one instant,
    against its capacity. Unlike :func:`machine_commitment`, a request is held
    only while its placement lasts."""
    spans = task_placements_spans(te)
    peaks = peak_overlap(spans, "machine_id", F.col("start"), F.col("end"), F.col("cpu_request"))
    return peaks.join(machine_capacity(me), "machine_id").select(
        "machine_id",
        F.col("peak").alias("peak_cpu_requested"),
        "cpu_capacity",
        (F.col("peak") > F.col("cpu_capacity")).alias("is_overcommitted"),
    )


def machine_failure_recurrence(me: DataFrame) -> DataFrame:
    """How often, how regularly and how long each machine goes down.

    Over the outages of :func:`machine_downtime`: per machine with at least
    one, the number of outages, total and longest downtime, and the gaps
    between consecutive outage starts (mean in seconds, and the shortest;
    NULL with a single outage). Short gaps mark machines that fail again soon
    after repair. Outages are one row per machine and start, so the gaps come
    from one small window per machine.
    """
    outages = machine_downtime(me)
    seq = with_next(outages, ["machine_id"], [F.col("down_time")], ["down_time"])
    gap = F.when(F.col("has_next"), F.col("next_down_time") - F.col("down_time"))
    return seq.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("num_outages"),
        F.sum("downtime").cast("bigint").alias("total_downtime"),
        F.max("downtime").alias("max_downtime"),
        (F.avg(gap.cast("double")) / F.lit(1_000_000.0)).alias("mean_gap_seconds"),
        F.min(gap).alias("min_gap"),
    )


def machine_return_capacity(me: DataFrame) -> DataFrame:
    """Outages after which a machine came back with another CPU capacity.

    Per machine, ADD and REMOVE rows are ordered by time, then REMOVE first,
    then capacity. For each REMOVE directly followed by an ADD (an outage of
    :func:`machine_downtime`), cpu_before is the capacity of the machine's
    last ADD with a capacity before the REMOVE and cpu_after that of the
    returning ADD. Rows: outages where both are known and differ. One ordered
    scan per machine over the machine events, which do not grow with load.
    """
    rows = _add_remove(me).select(
        "machine_id", "time", "event_type", as_double("cpu_capacity").alias("cpu")
    ).distinct()
    order = Window.partitionBy("machine_id").orderBy(F.col("time"), F.col("event_type").desc(), F.col("cpu"))
    before = F.last(F.when(F.col("event_type") == MACHINE_ADD, F.col("cpu")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, -1)
    )
    nxt = F.lead(F.struct("time", "event_type", "cpu")).over(order)
    seq = rows.withColumn("cpu_before", before).withColumn("_n", nxt)
    return seq.filter(
        (F.col("event_type") == MACHINE_REMOVE)
        & (F.col("_n.event_type") == MACHINE_ADD)
        & F.col("cpu_before").isNotNull()
        & F.col("_n.cpu").isNotNull()
        & (F.col("cpu_before") != F.col("_n.cpu"))
    ).select(
        "machine_id",
        F.col("time").alias("down_time"),
        F.col("_n.time").alias("up_time"),
        "cpu_before",
        F.col("_n.cpu").alias("cpu_after"),
    )


# Runners: read the tables under `root` and run one analysis.


def run_machine_capacity(spark: SparkSession, root: str) -> DataFrame:
    return machine_capacity(read_table(spark, root, "machine_events"))


def run_machine_downtime(spark: SparkSession, root: str) -> DataFrame:
    return machine_downtime(read_table(spark, root, "machine_events"))


def run_machine_removals(spark: SparkSession, root: str) -> DataFrame:
    return machine_removals(read_table(spark, root, "machine_events"))


def run_cpu_capacity_summary(spark: SparkSession, root: str) -> DataFrame:
    return cpu_capacity_summary(read_table(spark, root, "machine_events"))


def run_cpu_capacity_histogram(spark: SparkSession, root: str) -> DataFrame:
    return cpu_capacity_histogram(read_table(spark, root, "machine_events"))


def run_maintenance_power_loss(spark: SparkSession, root: str) -> DataFrame:
    return maintenance_power_loss(read_table(spark, root, "machine_events"))


def run_maintenance_rate_by_cpu(spark: SparkSession, root: str) -> DataFrame:
    return maintenance_rate_by_cpu(read_table(spark, root, "machine_events"))


def run_machine_commitment(spark: SparkSession, root: str) -> DataFrame:
    return machine_commitment(read_table(spark, root, "machine_events"), read_table(spark, root, "task_events"))


def run_overcommitment_rate(spark: SparkSession, root: str) -> DataFrame:
    return overcommitment_rate(read_table(spark, root, "machine_events"), read_table(spark, root, "task_events"))


def run_machine_evictions(spark: SparkSession, root: str) -> DataFrame:
    return machine_evictions(read_table(spark, root, "task_events"))


def run_top_evicting_machines(spark: SparkSession, root: str) -> DataFrame:
    return top_evicting_machines(read_table(spark, root, "machine_events"), read_table(spark, root, "task_events"))


def run_machine_availability(spark: SparkSession, root: str) -> DataFrame:
    return machine_availability(read_table(spark, root, "machine_events"))


def run_cluster_capacity_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return cluster_capacity_by_hour(read_table(spark, root, "machine_events"))


def run_machine_configurations(spark: SparkSession, root: str) -> DataFrame:
    return machine_configurations(read_table(spark, root, "machine_events"))


def run_concurrent_overcommitment(spark: SparkSession, root: str) -> DataFrame:
    return concurrent_overcommitment(read_table(spark, root, "machine_events"), read_table(spark, root, "task_events"))


def run_machine_failure_recurrence(spark: SparkSession, root: str) -> DataFrame:
    return machine_failure_recurrence(read_table(spark, root, "machine_events"))


def run_machine_return_capacity(spark: SparkSession, root: str) -> DataFrame:
    return machine_return_capacity(read_table(spark, root, "machine_events"))

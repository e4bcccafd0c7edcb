"""Placement constraints against machine attributes.

A constraint is (attribute_name, comparison_operator, attribute_value) with
operators 0 equal, 1 not equal, 2 less than, 3 greater than. A machine meets:
- 0: it has the attribute and, when the value is given, an equal value;
- 1: for a NULL value, it lacks the attribute; otherwise it lacks it or has
  another value;
- 2, 3: it has the attribute and both values read as integers, with the
  machine's value less (2) or greater (3).
Text values compare exactly, byte for byte.

Eligibility is computed per distinct constraint set, not per task, because a
job's tasks share their constraints. Positive constraints (0, 2, 3) name the
machines that satisfy them; "not equal" constraints name the machines that
violate them, which is the small side. Neither side enumerates task x machine:
machines stand in blocks of 64, and a constraint has one bit mask per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions import ratio
from tracelens.operators import flag_exists, last_per_key
from tracelens.plans.machines import task_placements_spans
from tracelens.schemas import EVICT, HOUR, SPAN_END
from tracelens.sources.tables import read_table

TASK = ["job_id", "task_index"]
CONSTRAINT = ["attribute_name", "comparison_operator", "attribute_value"]

# Machines are dealt into this many lists, each numbered on its own.
MACHINE_LISTS = 32

# Default instant of the attribute snapshot, about half-way through the span.
DEFAULT_SNAPSHOT_AT = 1_300_000_000_000


def machine_attribute_snapshot(ma: DataFrame, at: int = DEFAULT_SNAPSHOT_AT) -> DataFrame:
    """Every machine's attribute values as of instant `at`.

    Per (machine, attribute) the current row is the last with time <= at,
    ordered by time, then a deletion after a set, then value with NULL first;
    pairs whose current row is a deletion are absent. A partial aggregate
    (max of a struct), so a machine with many changes is reduced map-side.
    """
    rows = ma.filter(F.col("time") <= F.lit(at))
    last = last_per_key(
        rows,
        ["machine_id", "attribute_name"],
        [F.col("time"), F.col("attribute_deleted"), F.col("attribute_value")],
        ["attribute_deleted", "attribute_value"],
    )
    return last.filter(~F.col("attribute_deleted")).select("machine_id", "attribute_name", "attribute_value")


def _fleet(me: DataFrame) -> DataFrame:
    return me.select("machine_id").filter(F.col("machine_id").isNotNull()).distinct()


def _snapshot_on_fleet(ma: DataFrame, me: DataFrame, at: int) -> DataFrame:
    return machine_attribute_snapshot(ma, at).join(_fleet(me), "machine_id", "left_semi")


def _distinct_constraints(tc: DataFrame) -> DataFrame:
    return tc.select(*CONSTRAINT).distinct()


def _masks(pairs: DataFrame) -> DataFrame:
    """The bits of each (constraint, block) in one mask."""
    return pairs.groupBy(*CONSTRAINT, "block").agg(F.bit_or("bit").alias("mask"))


def _satisfying(constraints: DataFrame, snap: DataFrame) -> DataFrame:
    """(constraint, block, mask) for positive constraints (operators 0, 2, 3),
    from attributes with their machine's `block` and `bit`.

    Equality constraints meet the snapshot on (name, value) or on name alone;
    ordered comparisons meet it on the name and compare integers. The
    constraint side holds one row per distinct constraint.
    """
    eq_valued = constraints.filter((F.col("comparison_operator") == 0) & F.col("attribute_value").isNotNull())
    eq_any = constraints.filter((F.col("comparison_operator") == 0) & F.col("attribute_value").isNull())
    ordered = constraints.filter(F.col("comparison_operator").isin(2, 3))
    s = snap.select("block", "bit", "attribute_name", F.col("attribute_value").alias("_mv"))

    a = eq_valued.join(s, (eq_valued.attribute_name == s.attribute_name) & (eq_valued.attribute_value == s._mv)).select(
        eq_valued.attribute_name, "comparison_operator", eq_valued.attribute_value, "block", "bit"
    )
    b = eq_any.join(s, "attribute_name").select(*CONSTRAINT, "block", "bit")
    cv = F.col("attribute_value").try_cast("bigint")
    mv = F.col("_mv").try_cast("bigint")
    c = (
        ordered.join(s, "attribute_name")
        .filter(
            ((F.col("comparison_operator") == 2) & (mv < cv)) | ((F.col("comparison_operator") == 3) & (mv > cv))
        )
        .select(*CONSTRAINT, "block", "bit")
    )
    return _masks(a.unionByName(b).unionByName(c))


def _violating(constraints: DataFrame, snap: DataFrame) -> DataFrame:
    """(constraint, block, mask) for "not equal" constraints: machines that
    have the attribute (NULL value) or have it with the equal value."""
    ne = constraints.filter(F.col("comparison_operator") == 1)
    valued, any_value = ne.filter(F.col("attribute_value").isNotNull()), ne.filter(F.col("attribute_value").isNull())
    equal = valued.join(snap, ["attribute_name", "attribute_value"]).select(*CONSTRAINT, "block", "bit")
    having = any_value.join(snap.drop("attribute_value"), "attribute_name").select(*CONSTRAINT, "block", "bit")
    return _masks(equal.unionByName(having))


def _alike(snap: DataFrame, constraints: DataFrame) -> DataFrame:
    """(machine_id, alike): of the machines equal in every attribute that some
    constraint names, the smallest id and how many they are."""
    named = snap.join(constraints.select("attribute_name").distinct(), "attribute_name", "left_semi")
    profile = F.sort_array(F.collect_list(F.struct("attribute_name", "attribute_value")))
    profiles = named.groupBy("machine_id").agg(profile.alias("profile"))
    return profiles.groupBy("profile").agg(F.min("machine_id").alias("machine_id"), F.count(F.lit(1)).alias("alike")).drop("profile")


def _in_blocks(alike: DataFrame) -> DataFrame:
    """`alike` with each machine's block and its bit there."""
    part = F.pmod(F.xxhash64("machine_id"), F.lit(MACHINE_LISTS))
    at = F.row_number().over(Window.partitionBy("_list").orderBy("machine_id")) - 1
    placed = alike.withColumn("_list", part).withColumn("_at", at)
    block = F.floor(F.col("_at") / 64) * MACHINE_LISTS + F.col("_list")
    return placed.select("machine_id", "alike", block.alias("block"), F.expr("shiftleft(1L, _at % 64)").alias("bit"))


def _count_machines(masks: DataFrame, blocks: DataFrame, name: str) -> DataFrame:
    """(set_id, `name`): the machines in the masks (set_id, block, mask), each
    with those alike. The numbers of alike machines are split into powers of
    two, so that a block takes one bit count per power."""
    power = F.explode(F.sequence(F.lit(0), F.length(F.bin("alike")) - 1))
    powers = blocks.select("block", "bit", "alike", power.alias("power")).filter("shiftright(alike, power) % 2 = 1")
    powers = powers.groupBy("block", "power").agg(F.bit_or("bit").alias("_held"))
    number = F.bit_count(F.col("mask").bitwiseAND(F.col("_held"))) * F.expr("shiftleft(1L, power)")
    return masks.join(powers, "block").groupBy("set_id").agg(F.sum(number).alias(name))


def _null_safe_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    cond = [left[c].eqNullSafe(right[c]) for c in CONSTRAINT]
    return left.join(right, cond, how)


def task_eligible_machines(
    tc: DataFrame, ma: DataFrame, me: DataFrame, at: int = SPAN_END
) -> DataFrame:
    """Per constrained task: its number of distinct constraints and the number
    of fleet machines meeting all of them at instant `at`. Machines alike in
    all constrained attributes are matched once and counted."""
    snap = _snapshot_on_fleet(ma, me, at)
    constraints = _distinct_constraints(tc)
    blocks = _in_blocks(_alike(snap, constraints))
    snap = snap.join(blocks, "machine_id")
    task_sets = (
        tc.select(*TASK, F.struct(*CONSTRAINT).alias("c"))
        .groupBy(*TASK)
        .agg(F.sort_array(F.collect_set("c")).alias("cset"))
    )
    sets = task_sets.select("cset").distinct().withColumn("set_id", F.xxhash64("cset"))
    members = sets.select("set_id", F.explode("cset").alias("c")).select("set_id", "c.*")
    sizes = members.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("num_constraints"),
        F.count_if(F.col("comparison_operator") != 1).alias("num_positive"),
    )
    sat = _satisfying(constraints, snap)
    viol = _violating(constraints, snap)

    def per_set(masks: DataFrame) -> DataFrame:
        j = _null_safe_join(members.alias("m"), masks.alias("p"))
        return j.select(F.col("m.set_id").alias("set_id"), "p.block", "p.mask").groupBy("set_id", "block")

    violators = per_set(viol).agg(F.bit_or("mask").alias("mask"))
    candidates = (
        per_set(sat)
        .agg(F.bit_and("mask").alias("mask"), F.count(F.lit(1)).alias("k"))
        .join(sizes, "set_id")
        .filter(F.col("k") == F.col("num_positive"))
        .join(violators.withColumnRenamed("mask", "_not"), ["set_id", "block"], "left")
        .select("set_id", "block", F.col("mask").bitwiseAND(F.bitwise_not(F.coalesce("_not", F.lit(0)))).alias("mask"))
    )
    positive_counts = _count_machines(candidates, blocks, "n_pos")
    violator_counts = _count_machines(violators, blocks, "n_viol")
    fleet_size = _fleet(me).agg(F.count(F.lit(1))).scalar()
    eligible = (
        sizes.join(positive_counts, "set_id", "left")
        .join(violator_counts, "set_id", "left")
        .select(
            "set_id",
            "num_constraints",
            F.when(F.col("num_positive") > 0, F.coalesce(F.col("n_pos"), F.lit(0)))
            .otherwise(fleet_size - F.coalesce(F.col("n_viol"), F.lit(0)))
            .cast("bigint")
            .alias("num_eligible_machines"),
        )
    )
    return (
        task_sets.withColumn("set_id", F.xxhash64("cset"))
        .join(eligible, "set_id")
        .select(*TASK, "num_constraints", "num_eligible_machines")
    )


def machines_meeting(constraints: DataFrame, snap: DataFrame, fleet_size: Column) -> DataFrame:
    """`constraints` with `num_machines`, how many machines meet each.

    Machines are counted per attribute value first. Thresholds and values then
    stand on one line per attribute, where a running sum tells how many
    machines are below and above, so no constraint meets a machine.
    """
    held = snap.groupBy("attribute_name", "attribute_value").agg(F.count(F.lit(1)).alias("equal"))
    named = held.groupBy("attribute_name").agg(F.sum("equal").alias("any"))
    number = F.col("attribute_value").try_cast("bigint").alias("number")
    thresholds = constraints.filter(F.col("comparison_operator").isin(2, 3)).select("attribute_name", number, F.lit(0).alias("equal"))
    points = held.select("attribute_name", number, "equal").unionByName(thresholds).filter(F.col("number").isNotNull())
    points = points.groupBy("attribute_name", "number").agg(F.sum("equal").alias("n"))
    line = Window.partitionBy("attribute_name")
    up_to = F.sum("n").over(line.orderBy("number"))
    ranked = points.select("attribute_name", "number", (up_to - F.col("n")).alias("less"), (F.sum("n").over(line) - up_to).alias("greater"))

    equal = F.when(F.col("attribute_value").isNull(), F.col("any")).otherwise(F.col("equal"))
    met = (
        F.when(F.col("comparison_operator") == 0, equal)
        .when(F.col("comparison_operator") == 1, fleet_size - F.coalesce(equal, F.lit(0)))
        .when(F.col("comparison_operator") == 2, F.col("less"))
        .when(F.col("comparison_operator") == 3, F.col("greater"))
    )
    found = constraints.withColumn("number", number).join(named, "attribute_name", "left")
    found = found.join(held, ["attribute_name", "attribute_value"], "left").join(ranked, ["attribute_name", "number"], "left")
    return found.select(*constraints.columns, F.coalesce(met, F.lit(0)).cast("bigint").alias("num_machines"))


def constraint_selectivity(tc: DataFrame, ma: DataFrame, me: DataFrame, at: int = SPAN_END) -> DataFrame:
    """Per distinct constraint: tasks carrying it, fleet machines meeting it,
    and the share of the fleet that meets it."""
    tasks = tc.groupBy(*CONSTRAINT).agg(F.count_distinct(*TASK).alias("num_tasks"))
    fleet_size = _fleet(me).agg(F.count(F.lit(1))).scalar()
    sized = tasks.withColumn("_fleet", fleet_size)
    found = machines_meeting(sized, _snapshot_on_fleet(ma, me, at), F.col("_fleet"))
    return found.select(*CONSTRAINT, "num_tasks", "num_machines", ratio("num_machines", "_fleet").alias("selectivity"))


def constrained_task_evictions(te: DataFrame, tc: DataFrame) -> DataFrame:
    """Eviction probability of tasks with placement constraints against tasks
    without. Both sides are reduced to one row per task before the join."""
    tasks = te.groupBy(*TASK).agg(F.bool_or(F.col("event_type") == EVICT).alias("evicted"))
    return (
        flag_exists(tasks, tc, TASK, "has_constraints")
        .groupBy("has_constraints")
        .agg(F.count(F.lit(1)).alias("total_tasks"), F.count_if(F.col("evicted")).alias("evicted_tasks"))
        .withColumn("eviction_probability", ratio("evicted_tasks", "total_tasks"))
    )


def _meets(op: F.Column, want: F.Column, present: F.Column, have: F.Column) -> F.Column:
    """Whether a machine state (attribute `present`, value `have`) meets a
    constraint (operator `op`, value `want`), under the rules of this module."""
    equal = have == want
    ints = have.try_cast("bigint"), want.try_cast("bigint")
    return F.coalesce(
        F.when(op == 0, present & (want.isNull() | equal))
        .when(op == 1, F.when(want.isNull(), ~present).otherwise(~present | ~F.coalesce(equal, F.lit(False))))
        .when(op == 2, present & (ints[0] < ints[1]))
        .when(op == 3, present & (ints[0] > ints[1])),
        F.lit(False),
    )


def attributes_as_of(requests: DataFrame, ma: DataFrame, bucket: int = HOUR) -> DataFrame:
    """As-of join: for each request row (machine_id, attribute_name, at, ...),
    the machine's attribute state at instant `at`: `present` and `value` from
    the last change with time <= at (ordered by time, a deletion after a set,
    then value with NULL first), absent when there is none or it is a
    deletion.

    Requests and changes are scanned together per (machine, attribute, hour);
    the last change of earlier hours is carried in from a summary with one row
    per (machine, attribute, hour), so a busy machine is spread over its
    hours instead of one task.
    """
    change = F.struct(F.col("time"), F.col("attribute_deleted"), F.col("attribute_value"))
    changes = ma.select(
        "machine_id",
        "attribute_name",
        F.col("time").alias("_t"),
        F.lit(0).alias("_kind"),
        change.alias("_c"),
    )
    asks = requests.withColumn("_t", F.col("at")).withColumn("_kind", F.lit(1)).withColumn(
        "_c", F.lit(None).cast(changes.schema["_c"].dataType)
    )
    both = changes.unionByName(asks, allowMissingColumns=True).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket)))
    within = Window.partitionBy("machine_id", "attribute_name", "_b").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    scanned = both.withColumn("_last", F.max("_c").over(within))
    per_bucket = both.groupBy("machine_id", "attribute_name", "_b").agg(F.max("_c").alias("_top"))
    earlier = Window.partitionBy("machine_id", "attribute_name").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_carry", F.max("_top").over(earlier)).drop("_top")
    state = F.greatest(F.col("_last"), F.col("_carry"))
    out = (
        scanned.filter(F.col("_kind") == 1)
        .join(carried, ["machine_id", "attribute_name", "_b"])
        .withColumn("_s", state)
    )
    present = F.col("_s").isNotNull() & ~F.coalesce(F.col("_s.attribute_deleted"), F.lit(False))
    return out.select(
        *requests.columns,
        present.alias("present"),
        F.when(present, F.col("_s.attribute_value")).alias("value"),
    )


def placement_constraint_violations(te: DataFrame, tc: DataFrame, ma: DataFrame) -> DataFrame:
    """Placements on machines that did not meet the task's constraints at the
    placement instant: per such placement (job_id, task_index, machine_id,
    start), the number of distinct constraints and how many were violated.

    Each placement is paired with its task's distinct constraints (a task has
    few), the machine's attributes are looked up as of the placement start,
    and the constraint rules are applied.
    """
    placements = task_placements_spans(te).select(*TASK, "machine_id", "start").distinct()
    constraints = tc.select(*TASK, *CONSTRAINT).distinct()
    requests = placements.join(constraints, TASK).select(
        *TASK,
        "machine_id",
        "start",
        "attribute_name",
        F.col("comparison_operator").alias("op"),
        F.col("attribute_value").alias("want"),
        F.col("start").alias("at"),
    )
    looked = attributes_as_of(requests, ma)
    ok = _meets(F.col("op"), F.col("want"), F.col("present"), F.col("value"))
    return (
        looked.groupBy(*TASK, "machine_id", "start")
        .agg(F.count(F.lit(1)).alias("num_constraints"), F.count_if(~ok).alias("num_violated"))
        .filter(F.col("num_violated") > 0)
    )


def attribute_churn(ma: DataFrame) -> DataFrame:
    """How stable each machine attribute is: per attribute_name, the machines
    that ever had it, the changes after their first row (new values set
    later, deletions included), the deletions, and changes per machine.
    Repeated rows count once; the per-(machine, attribute) step is a partial
    aggregate, so a machine with a long history is reduced map-side."""
    rows = ma.distinct()
    per_machine = rows.groupBy("machine_id", "attribute_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("attribute_deleted")).alias("_deleted")
    )
    return (
        per_machine.groupBy("attribute_name")
        .agg(
            F.count(F.lit(1)).alias("num_machines"),
            F.sum(F.col("_rows") - 1).cast("bigint").alias("num_changes"),
            F.sum("_deleted").cast("bigint").alias("num_deletions"),
        )
        .withColumn("changes_per_machine", ratio("num_changes", "num_machines"))
    )


def run_machine_attribute_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return machine_attribute_snapshot(read_table(spark, root, "machine_attributes"))


def run_task_eligible_machines(spark: SparkSession, root: str) -> DataFrame:
    return task_eligible_machines(
        read_table(spark, root, "task_constraints"),
        read_table(spark, root, "machine_attributes"),
        read_table(spark, root, "machine_events"),
    )


def run_constraint_selectivity(spark: SparkSession, root: str) -> DataFrame:
    return constraint_selectivity(
        read_table(spark, root, "task_constraints"),
        read_table(spark, root, "machine_attributes"),
        read_table(spark, root, "machine_events"),
    )


def run_constrained_task_evictions(spark: SparkSession, root: str) -> DataFrame:
    return constrained_task_evictions(read_table(spark, root, "task_events"), read_table(spark, root, "task_constraints"))


def run_placement_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return placement_constraint_violations(
        read_table(spark, root, "task_events"),
        read_table(spark, root, "task_constraints"),
        read_table(spark, root, "machine_attributes"),
    )


def run_attribute_churn(spark: SparkSession, root: str) -> DataFrame:
    return attribute_churn(read_table(spark, root, "machine_attributes"))

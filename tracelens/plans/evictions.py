"""Evictions against what did not happen: how long placements last before one,
and what the most similar placements without one used."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions import as_double
from tracelens.operators.running import totals_before
from tracelens.plans.placements import placements, task_classes
from tracelens.schemas import EVICT, SPAN_END, TASK_KEY, USAGE_WINDOW
from tracelens.session import materialize
from tracelens.sources.tables import read_table

TASK = list(TASK_KEY)


def _timed_placements(te: DataFrame) -> DataFrame:
    """Placements with a known start and their `duration`, up to the end of the
    span for those still open."""
    end = F.coalesce("end_time", F.greatest(F.lit(SPAN_END), "start_time"))
    return placements(te).filter(F.col("start_time") > 0).withColumn("duration", end - F.col("start_time"))


def eviction_survival(te: DataFrame) -> DataFrame:
    """Per scheduling class and duration at which a placement was evicted: the
    placements that lasted at least as long (`at_risk`), those `evicted` just
    then, and the share that survives eviction for longer (`survival`).

    This is the Kaplan-Meier estimate: placements that finished, failed or
    still run count for as long as they were watched, so long-lived tasks don't
    look safer or riskier than they are. Runs Spark jobs: durations are exact,
    so both running totals go over as many rows as there are placements.
    """
    watched = _timed_placements(te).join(task_classes(te), TASK, "left")
    counts = watched.groupBy("scheduling_class", (-F.col("duration")).alias("shorter")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == EVICT).alias("evicted")
    )
    at_risk = totals_before(counts, ["scheduling_class"], "shorter", sums=["n"]).filter("evicted > 0")
    at_risk = at_risk.select("scheduling_class", (-F.col("shorter")).alias("duration"), (F.col("n_before") + F.col("n")).alias("at_risk"), "evicted")
    # Only a class's last row can leave no survivor; its logarithm isn't needed.
    last = F.col("evicted") == F.col("at_risk")
    factor = F.when(last, 0.0).otherwise(F.log1p(-F.col("evicted") / F.col("at_risk")))
    factors = totals_before(at_risk.withColumn("factor", factor), ["scheduling_class"], "duration", sums=["factor"])
    survival = F.when(last, 0.0).otherwise(F.exp(F.col("factor_before") + F.col("factor")))
    return factors.select("scheduling_class", "duration", "at_risk", "evicted", survival.alias("survival"))


def last_reaching(values: np.ndarray, ends: np.ndarray, least: np.ndarray) -> np.ndarray:
    """For each query, the last place before `ends` whose value is at least
    `least`; -1 without one.

    Steps back over stretches that are too low, longest first, by the maxima of
    all stretches of a power of two.
    """
    maxima = [values]
    while len(maxima[-1]) > 2 ** (len(maxima) - 1):
        step = 2 ** (len(maxima) - 1)
        maxima.append(np.maximum(maxima[-1][:-step], maxima[-1][step:]))
    ends = ends.copy()
    for power in reversed(range(len(maxima))):
        start = ends - 2**power
        inside = np.flatnonzero(start >= 0)
        low = inside[maxima[power][start[inside]] < least[inside]] if len(inside) else inside
        ends[low] = start[low]
    return ends - 1


#: What identifies a placement in a group, in the order that decides ties.
PLACED = ["start_time", "job_id", "task_index", "machine_id"]


def _nearest(rows: pd.DataFrame) -> pd.DataFrame:
    """Matches from one range of a group: for each evicted placement sent here,
    the nearest others before and from its start on that last long enough."""
    asked = rows[rows["evicted"]]
    others = rows[~rows["evicted"]].sort_values(PLACED)
    found = []
    # Among equal starts, both directions meet the smallest job and task first.
    ahead = others.iloc[::-1]
    at = len(others) - np.searchsorted(others["start_time"].to_numpy(), asked["start_time"].to_numpy(), "left")
    found.append((ahead, last_reaching(ahead["duration"].to_numpy(), at, asked["duration"].to_numpy())))
    behind = others.sort_values(PLACED, ascending=[True, False, False, False])
    at = np.searchsorted(behind["start_time"].to_numpy(), asked["start_time"].to_numpy(), "left")
    found.append((behind, last_reaching(behind["duration"].to_numpy(), at, asked["duration"].to_numpy())))
    parts = []
    for line, place in found:
        hit = place >= 0
        match = line.iloc[place[hit]][PLACED].add_prefix("match_").reset_index(drop=True)
        parts.append(pd.concat([asked.loc[hit, PLACED].reset_index(drop=True), match], axis=1))
    return pd.concat(parts)


def nearest_matches(spans: DataFrame) -> DataFrame:
    """For each evicted placement of `spans` the most similar one that was not:
    of the same priority and request and at least as long, the one that began
    nearest in time; ties go to the earlier start, then the smaller job and
    task. (PLACED columns, and the same with `match_`.)

    Placements are stored in ranges by group and start. The longest placement
    per range tells which ranges before and after can hold a match, so an
    eviction is looked up in three ranges at most, however far its match is.
    Those maxima, one row per range and group, are all that the driver sees.
    """
    group = F.xxhash64("priority", "cpu_request").alias("group")
    spans = spans.select(group, *PLACED, "duration", (F.coalesce("outcome", F.lit(-1)) == EVICT).alias("evicted"))
    ranged = materialize(spans.repartitionByRange("group", "start_time").withColumn("range", F.spark_partition_id()), "placement-ranges")
    longest = ranged.filter("NOT evicted").groupBy("group", "range").agg(F.max("duration").alias("duration")).toPandas()
    lines = {g: line.sort_values("range") for g, line in longest.groupby("group")}

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sent = [batch]
            for g, asked in batch[batch["evicted"]].groupby("group"):
                if g not in lines:
                    continue
                ranges, durations = lines[g]["range"].to_numpy(), lines[g]["duration"].to_numpy()
                wanted = asked["duration"].to_numpy()
                before = last_reaching(durations, np.searchsorted(ranges, asked["range"].to_numpy(), "left"), wanted)
                after = last_reaching(durations[::-1], len(ranges) - np.searchsorted(ranges, asked["range"].to_numpy(), "right"), wanted)
                sent.append(asked[before >= 0].assign(range=ranges[before[before >= 0]]))
                sent.append(asked[after >= 0].assign(range=ranges[::-1][after[after >= 0]]))
            yield pd.concat(sent)

    kinds = ", ".join(f"{c} {t}" for c, t in spans.dtypes if c in PLACED)
    matches = ", ".join(f"match_{c} {t}" for c, t in spans.dtypes if c in PLACED)
    found = ranged.mapInPandas(send, ranged.schema).groupBy("group", "range").applyInPandas(_nearest, f"{kinds}, {matches}")
    apart = F.abs(F.col("match_start_time") - F.col("start_time")).alias("apart")
    best = F.min(F.struct(apart, *(f"match_{c}" for c in PLACED))).alias("best")
    return found.groupBy(*PLACED).agg(best).select(*PLACED, *(f"best.match_{c}" for c in PLACED))


def peaks(stretches: DataFrame, tu: DataFrame) -> DataFrame:
    """`stretches` (job_id, task_index, machine_id, since, until) with the
    task's largest CPU and memory use there, from usage rows that overlap them.

    Both sides are cut at the measurement windows' length, so a row meets only
    what is near it in time.
    """
    where = [*TASK, "machine_id", "slot"]

    def slots(since: str, until: str) -> F.Column:
        return F.explode(F.sequence(F.floor(F.col(since) / USAGE_WINDOW), F.floor((F.col(until) - 1) / USAGE_WINDOW))).alias("slot")

    used = tu.filter(F.col("end_time") > F.col("start_time")).select(
        *TASK, "machine_id", "start_time", "end_time", slots("start_time", "end_time"), as_double("maximum_cpu_usage").alias("cpu"), as_double("maximum_memory_usage").alias("memory")
    )
    cut = stretches.filter(F.col("until") > F.col("since")).distinct().select("*", slots("since", "until"))
    near = cut.join(used, where).filter((F.col("start_time") < F.col("until")) & (F.col("end_time") > F.col("since")))
    return near.groupBy(*stretches.columns).agg(F.max("cpu").alias("peak_cpu"), F.max("memory").alias("peak_memory"))


def matched_evictions(te: DataFrame, tu: DataFrame, window: int = USAGE_WINDOW) -> DataFrame:
    """Whether tasks peak before they are evicted: the largest CPU and memory
    use in the last `window` of each evicted placement, beside that of its match
    (:func:`nearest_matches`) at the same age.

    A match may serve several evictions; its columns are NULL without one.
    Peaks are NULL where nothing was measured. Runs Spark jobs.
    """
    spans = materialize(_timed_placements(te), "timed-placements")
    evicted = spans.filter(F.col("outcome") == EVICT).select(*PLACED, "duration").join(nearest_matches(spans), PLACED, "left")
    lead = F.greatest(F.col("duration") - window, F.lit(0))
    pairs = materialize(evicted.withColumn("lead", lead), "eviction-matches")

    def stretch(prefix: str) -> list:
        start = F.col(f"{prefix}start_time")
        names = [F.col(f"{prefix}{c}").alias(c) for c in (*TASK, "machine_id")]
        return [*names, (start + F.col("lead")).alias("since"), (start + F.col("duration")).alias("until")]

    found = peaks(pairs.select(*stretch("")).union(pairs.select(*stretch("match_"))), tu)
    for prefix in ("", "match_"):
        keys = [c.alias(f"{prefix}_{i}") for i, c in enumerate(found[c] for c in (*TASK, "machine_id", "since", "until"))]
        side = found.select(*keys, F.col("peak_cpu").alias(f"{prefix}peak_cpu"), F.col("peak_memory").alias(f"{prefix}peak_memory"))
        same = [wanted == side[f"{prefix}_{i}"] for i, wanted in enumerate(stretch(prefix))]
        pairs = pairs.join(side, same, "left")
    return pairs.select(
        *TASK, "start_time", "match_job_id", "match_task_index", "match_start_time", "peak_cpu", "match_peak_cpu", "peak_memory", "match_peak_memory"
    )


def run_eviction_survival(spark: SparkSession, root: str) -> DataFrame:
    return eviction_survival(read_table(spark, root, "task_events"))


def run_matched_evictions(spark: SparkSession, root: str) -> DataFrame:
    return matched_evictions(read_table(spark, root, "task_events"), read_table(spark, root, "task_usage"))

"""Readers and writers on small files the tests build: typed CSV scans,
flags, shard patterns, nested folders, manifests and line parsing. The rows
are made up for the test."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from tracelens.operators import flag_exists, sample_rows
from tracelens.sources import csv as raw
from tracelens.sources.convert import convert_trace_tables, read_converted
from tracelens.sources.lines import extract_fields
from tracelens.sources.manifest import read_with_manifest


def _gz(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as f:
        f.write("\n".join(lines) + "\n")


def test_flags_short_long_and_bad_fields(spark, scratch):
    # time, machine, event, platform, cpu, memory; then odd lines.
    _gz(
        f"{scratch}/me/part-00000.csv.gz",
        [
            "0,1,0,abc,0.5,0.25",
            "5,2,1",  # short line: padded with NULL
            "7,3,0,xyz,0.5,0.5,extra,fields",  # long line: extra fields dropped
            "x,4,0,p,not-a-number,",  # bad numbers: NULL
        ],
    )
    rows = sorted(raw.read_machine_events(spark, f"{scratch}/me").collect(), key=lambda r: (r.machine_id or 0))
    assert len(rows) == 4
    assert rows[1].platform_id is None and rows[1].cpu_capacity is None
    assert rows[2].memory_capacity == 0.5
    assert rows[3].time is None and rows[3].cpu_capacity is None


def test_flag_parsing(spark, scratch):
    base = "0,,1,0,1,1,u,0,0,0.5,0.5,0.1,"
    _gz(f"{scratch}/te/part-00000.csv.gz", [base + v for v in ("0", "1", "true", "FALSE", "", "maybe")])
    got = [r.different_machines_constraint for r in raw.read_task_events(spark, f"{scratch}/te").collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == [False, False, True, True, None, None]


def test_pattern_and_recursive(spark, scratch):
    line = "0,1,0,p,0.5,0.5"
    _gz(f"{scratch}/s/part-00235-of-00500.csv.gz", [line])
    _gz(f"{scratch}/s/part-00240-of-00500.csv.gz", [line, line])
    _gz(f"{scratch}/s/sub/part-00236-of-00500.csv.gz", [line, line, line])
    assert raw.read_machine_events(spark, f"{scratch}/s", pattern="part-0023*").count() == 1
    assert raw.read_machine_events(spark, f"{scratch}/s", pattern="part-0023*", recursive=True).count() == 4
    assert raw.read_machine_events(spark, f"{scratch}/s", recursive=True).count() == 6


def test_manifest_orders_fields_by_number(spark, scratch):
    _gz(f"{scratch}/t/task_constraints/part-00000-of-00001.csv.gz", ["5,10,2,1,attr,val", "6,11,3,0,attr,"])
    _gz(f"{scratch}/t/task_constraints/other.csv.gz", ["9,9,9,9,no,no"])
    manifest = f"{scratch}/manifest.csv"
    with open(manifest, "w") as f:
        f.write("file pattern,field number,content,format,mandatory\n")
        pattern = "task_constraints/part-?????-of-?????.csv.gz"
        for n, c, t, m in [
            (4, "comparison operator", "INTEGER", "YES"),
            (1, "time", "INTEGER", "YES"),
            (6, "attribute value", "STRING_HASH_OR_INTEGER", "NO"),
            (2, "job ID", "INTEGER", "YES"),
            (5, "attribute name", "STRING_HASH", "YES"),
            (3, "task index", "INTEGER", "YES"),
        ]:
            f.write(f"{pattern},{n},{c},{t},{m}\n")
    df = read_with_manifest(spark, f"{scratch}/t", manifest, "task_constraints")
    assert df.dtypes == [
        ("time", "bigint"),
        ("job_id", "bigint"),
        ("task_index", "int"),
        ("comparison_operator", "int"),
        ("attribute_name", "string"),
        ("attribute_value", "string"),
    ]
    assert sorted(tuple(r) for r in df.collect()) == [(5, 10, 2, 1, "attr", "val"), (6, 11, 3, 0, "attr", None)]


def test_extract_fields_drops_malformed_lines(spark):
    lines = spark.createDataFrame(
        [("1,2,3,4,5,0,a",), ("1,2,3",), ("1,2,3,4,5,,a",), ("1,2,3,4,5,x,a",), ("1,2,3,4,5,7,a",)], "value string"
    )
    got = extract_fields(lines, {"cls": (6, "int"), "key": (3, "string")}).collect()
    assert sorted((r.cls, r.key) for r in got) == [(0, "3"), (7, "3")]


def test_flag_exists_and_keyed_sample(spark):
    df = spark.range(100).select(F.col("id").alias("k"))
    other = spark.range(0, 100, 7).select(F.col("id").alias("k")).unionByName(spark.range(0, 100, 7).select(F.col("id").alias("k")))
    flagged = flag_exists(df, other, ["k"], "seen")
    assert flagged.count() == 100 and flagged.filter("seen").count() == 15
    a = sample_rows(df, 0.3, 42, ["k"])
    b = sample_rows(df.repartition(7), 0.3, 42, ["k"])
    assert sorted(r.k for r in a.collect()) == sorted(r.k for r in b.collect())


def test_conversion_shares_the_sorting_of_a_single_file(spark, scratch):
    _gz(f"{scratch}/one/machine_attributes/part-00000.csv.gz", [f"0,{i},a,b,0" for i in range(2000)])
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        convert_trace_tables(spark, f"{scratch}/one", f"{scratch}/out", ["machine_attributes"])
    finally:
        spark.conf.set(coalesce, before)
    got = read_converted(spark, f"{scratch}/out", "machine_attributes")
    assert sorted(r.machine_id for r in got.collect()) == list(range(2000))
    # All rows are of one day, yet no task wrote them all.
    assert max(r["count"] for r in got.groupBy(F.input_file_name()).count().collect()) < 100

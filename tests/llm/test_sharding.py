"""Shards have equal row counts, gapless slots and keep equal texts together."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from tracelens.llm.sharding import shard_documents


def placed(spark, rows, shards):
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    return shard_documents(docs, shards).collect()


def check_even(got, n, shards):
    counts = Counter(r.shard for r in got)
    assert len(got) == n
    assert all(n // shards <= counts.get(s, 0) <= -(-n // shards) for s in range(shards))
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_even_and_together(spark):
    rows = [(i, f"text {i if i < 600 else i // 4}", "clash") for i in range(1000)]
    got = placed(spark, rows, 7)
    check_even(got, 1000, 7)
    text = {i: t for i, t, _ in rows}
    homes = defaultdict(set)
    for r in got:
        assert r.text_crc32 == zlib.crc32(text[r.doc_id].encode()) and r.size == len(text[r.doc_id].encode()) + 8
        homes[text[r.doc_id]].add(r.shard)
    groups = [homes[t] for t, n in Counter(text.values()).items() if n > 1]
    assert sum(len(h) > 1 for h in groups) <= 0.2 * len(groups)


def test_hot_group_odd_rows_and_empty_table(spark):
    rows = [(i, "same", None) for i in range(200)] + [(300 + i, None, None) for i in range(3)]
    rows += [(None, "", None), (400, "é" * 100_000, None), (400, "é" * 100_000, None)] + [(500 + i, f"t{i}", None) for i in range(100)]
    got = placed(spark, rows, 8)
    check_even(got, len(rows), 8)
    assert {r.size for r in got if r.doc_id == 300} == {8}
    assert placed(spark, [], 5) == []
    check_even(placed(spark, rows[:3], 5), 3, 5)


def test_copies_stay_together_without_unlinked_rows(spark):
    pairs = [(i, f"text {i // 2}", None) for i in range(4000)]
    hot = [(10_000 + i, "same", None) for i in range(2000)]
    for rows in (pairs, pairs + hot):
        got = placed(spark, rows, 8)
        check_even(got, len(rows), 8)
        text = {i: t for i, t, _ in rows}
        homes = defaultdict(set)
        for r in got:
            homes[text[r.doc_id]].add(r.shard)
        assert sum(len(h) > 1 for h in homes.values()) <= 8

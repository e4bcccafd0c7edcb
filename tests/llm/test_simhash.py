"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from tracelens.llm.simhash import one_per_component, shared_groups, simhash_components, similar_fingerprints


def plain_print(text: str | None, n: int = 4) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [words[i : i + n] for i in range(len(words) - n + 1)] or [words]
    hashes = [xxhash.xxh64(b" ".join(g), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_matches_brute_force_with_odd_rows(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("the of and Über wörd cat dog sun") + str(rng.randrange(50)) for _ in range(120)) for _ in range(12)]
    texts = [*base, None, "", " \n\t", "one", "One", "two words", base[0], base[0].upper()]
    for b in base[:6]:
        words = b.split()
        words[rng.randrange(100)] = "changed"
        texts.append(" ".join(words))
    texts.append("very long " * 80_000)
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_components(docs).collect()}
    prints = {i: plain_print(t) for i, t in enumerate(texts)}
    groups = plain_groups(prints, 4)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    kept = one_per_component(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_more_fingerprints_share_more_groups():
    sizes = [shared_groups(10**n, 4) for n in range(3, 13)]
    assert sizes == sorted(sizes) and sizes[0] == 2 and sizes[-1] > 3


@pytest.mark.parametrize("shared", [None, 3, 5])
def test_links_connect_a_dense_ball_in_blocks(spark, shared):
    rng = random.Random(9)
    centre = rng.getrandbits(63)
    prints = {centre}
    while len(prints) < 300:
        prints.add(centre ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    while len(prints) < 600:
        prints.add(rng.getrandbits(63))
    ids = dict(enumerate(sorted(prints)))
    links = similar_fingerprints(spark.createDataFrame([(p,) for p in ids.values()], "fp long"), 4, block_rows=40, shared=shared).collect()
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    group = {p: p for p in prints}
    for _ in range(50):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    want = plain_groups(ids, 4)
    assert {p: group[p] for p in prints} == {ids[i]: ids[want[i]] for i in ids}
    assert len(links) < 20_000


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_components(empty).collect() == []
    twice = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash_components(twice).collect()) == [(0, 3), (3, 3), (3, 3)]

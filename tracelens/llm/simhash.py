"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles, so texts that share most shingles differ in few bits. Pairs are
found through the segment-popcount embedding: a fingerprint is cut into 32
segments of two bits, and the vector of their bit counts changes by at most as
much, in Manhattan distance, as fingerprints differ in bits. A range join on
that grid therefore finds every pair, and comparing the fingerprints of the
pairs it proposes is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.common import in_blocks, read_corpus
from tracelens.operators.graph import connected_components
from tracelens.session import materialize

SEED = 42
SEGMENTS = 32


def simhash(text: bytes | None, shingle: int) -> int:
    """Fingerprint of one UTF-8 text as an unsigned integer.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased;
    repeated shingles count as often as they occur. A text with fewer words
    than `shingle` has one shingle of all its words; one without words has
    fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    counts, total = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for start in range(0, total, 1 << 16):
        part = words[start : start + (1 << 16) + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, fp): the fingerprint of every text, as a signed 64-bit integer."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["id", "fp"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def _bucket_links(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> np.ndarray:
    """(n, 2) fingerprints at most `max_bits` apart within runs of equal keys,
    thinned to links that still connect the same fingerprints.

    Rows `step` apart are compared together, for growing steps, until no run
    is that long. A link between two rows that earlier links already connect
    is left out, so a dense run yields fewer links than it has rows.
    """
    root, out, step = np.arange(len(fps)), [], 1
    left = np.arange(len(fps))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    while True:
        left = left[left + step < len(fps)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            break
        near = left[np.bitwise_count(fps[left] ^ fps[left + step]) <= max_bits]
        near = near[root[near] != root[near + step]]
        for i in near.tolist():
            a, b = find(i), find(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                out.append((i, i + step))
        if len(near):
            while not np.array_equal(flat := root[root], root):
                root = flat
        step += 1
    at = np.array(out, np.int64).reshape(-1, 2)
    return fps[at]


def _grid_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links from rows (key, fp) that arrive sorted by key; a run of equal keys
    that a batch cuts is carried to the next batch."""
    keys, fps = np.empty(0, np.int64), np.empty(0, np.uint64)

    def links(k: np.ndarray, f: np.ndarray) -> pa.RecordBatch:
        found = _bucket_links(k, f, max_bits).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["left_fp", "right_fp"])

    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        fps = np.concatenate([fps, batch.column(1).to_numpy().view(np.uint64)])
        if len(keys) and keys[0] != keys[-1]:
            cut = int(np.argmax(keys == keys[-1]))
            yield links(keys[:cut], fps[:cut])
            keys, fps = keys[cut:], fps[cut:]
    if len(keys):
        yield links(keys, fps)


def shared_groups(prints: int, max_bits: int, cell: int = 100) -> int:
    """How many unchanged groups of segments to join on, so that `prints` random
    fingerprints come to about `cell` per cell of the grid at most.

    Two random segments have equal bit counts with probability 3/8, which is
    worth 1.4 bits. Joining on one more group makes more copies of each row,
    but cells smaller by several times.
    """
    worth = 1.4 * SEGMENTS
    return next((k for k in range(2, 7) if prints <= cell * 2 ** (worth * k / (max_bits + k))), 7)


def similar_fingerprints(distinct: DataFrame, max_bits: int = 4, block_rows: int = 2000, shared: int | None = None) -> DataFrame:
    """(left_fp, right_fp): links that connect the fingerprints in column `fp`
    of `distinct` exactly as all pairs at most `max_bits` apart would.

    The segments are split into `max_bits` + `shared` groups. A Manhattan
    distance of at most `max_bits` leaves at least `shared` groups unchanged, so
    rows are copied once for each choice of so many groups and joined on their
    bit counts, the cells of the grid. By default `shared` grows with the number
    of fingerprints (:func:`shared_groups`), which keeps cells small and changes
    no result. Cells with many rows are compared in blocks.
    """
    shared = shared or shared_groups(distinct.count(), max_bits)
    groups = np.array_split(np.arange(SEGMENTS), max_bits + shared)
    masks = [sum(3 << (2 * int(s)) for g in chosen for s in g) for chosen in combinations(groups, shared)]
    signed = [int(np.uint64(m).view(np.int64)) for m in masks]
    odd_bits = F.lit(0x5555555555555555)
    shifted = F.shiftrightunsigned("fp", 1)
    # Bit counts of all segments at once: the sum of a segment's two bits,
    # written in the same two bits.
    carry = F.shiftleft(F.col("fp").bitwiseAND(shifted).bitwiseAND(odd_bits), 1)
    vector = F.col("fp").bitwiseXOR(shifted).bitwiseAND(odd_bits).bitwiseOR(carry)
    cells = F.explode(F.array(*(F.xxhash64(F.lit(i), vector.bitwiseAND(F.lit(m))) for i, m in enumerate(signed))))
    dealt = in_blocks(distinct.select("fp", cells.alias("cell")), ["cell"], F.xxhash64("fp"), block_rows)
    keyed = dealt.select(F.xxhash64("cell", "_a", "_b").alias("key"), "fp")
    return (
        keyed.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _grid_links(batches, max_bits), "left_fp long, right_fp long")
        .distinct()
    )


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group.

    Returns one row per row of `docs`: `id_col`, `fingerprint` (16 lowercase
    hex digits) and `component_id`, the smallest id that links between
    fingerprints at most `max_bits` apart reach, the row's own id included.
    Null, empty and blank texts have fingerprint zero and link like any other.
    Repeated rows are returned as often as they occur. A null id is returned,
    but never names a group unless the group has no other id. Other columns of
    `docs` are ignored; an empty table gives an empty result.

    Documents are reduced to distinct fingerprints before any comparison, so a
    group of exact copies costs as much as one document.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle), "simhash")
    distinct = materialize(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "simhash-distinct")
    links = similar_fingerprints(distinct, max_bits)
    groups = connected_components(
        distinct.select(F.col("fp").alias("node")), links.toDF("src", "dst")
    ).withColumnRenamed("node", "fp")
    members = materialize(distinct.join(groups, "fp"), "simhash-groups")
    named = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = materialize(members.join(named, "component").select("fp", "component_id"), "simhash-classes")
    return prints.join(classes, "fp").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def one_per_component(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """`docs` (with `doc_id` and `text`) without near-duplicates: exactly one
    row of each group stays, with all its columns.

    It is the row with the smallest id; rows with a null id come last, and a
    hash of the whole row decides between equal ids. Of rows equal in all
    columns one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64(*docs.columns).alias("hash"))
    key = "_".join(["key", *docs.columns])  # no column has this name
    keyed = docs.withColumn(key, row)
    found = simhash_components(keyed, id_col=key, shingle=shingle, max_bits=max_bits)
    kept = found.filter(F.col(key) == F.col("component_id")).select(key).distinct()
    # Repeated rows are reduced before they are shuffled, however many there are.
    return keyed.dropDuplicates([key]).join(kept, key, "left_semi").select(*docs.columns)


def run_simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole document table, by 4-word shingles
    and at most 4 differing bits."""
    return simhash_components(read_corpus(spark, root, "documents"))

"""Near-duplicate vectors by an exact metric range join.

Pivots partition the unit vectors of a label into cells of the nearest pivot.
A vector is copied to another cell only if the triangle inequality lets a
vector there be close enough, and the cells are then joined independently. The
result equals a comparison of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.common import in_blocks, read_corpus
from tracelens.operators.graph import connected_components
from tracelens.session import materialize

CELL = ["label", "size", "cell"]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in double precision; scaling first keeps very
    large and very small components finite."""
    vectors = vectors.astype(float)
    vectors = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def cells_of(vector: np.ndarray, pivots: np.ndarray, reach: float) -> list[int]:
    """The nearest pivot's cell, then the earlier cells that may hold a vector
    within `reach`.

    Were y in cell j and within `reach` of x, then d(x, j) <= d(y, j) + reach
    <= d(y, home) + reach <= d(x, home) + 2 reach. Pairs are found in the
    earlier of their two home cells, so later cells need no copy.
    """
    away = np.linalg.norm(pivots - vector, axis=1)
    home = int(away.argmin())
    return [home, *np.flatnonzero(away[:home] <= away[home] + 2 * reach + 1e-9).tolist()]


def _deal(batches: Iterator[pa.RecordBatch], reach: float) -> Iterator[pa.RecordBatch]:
    """Rows (id, label, size, vector, pivots) copied to their cells."""
    for batch in batches:
        rows, cells, home = [], [], []
        for i, (vector, pivots) in enumerate(zip(batch.column(3), batch.column(4))):
            found = [0]
            if pivots.is_valid and len(pivots) > 1:
                found = cells_of(unit(vector.values.to_numpy()), unit(np.array(pivots.as_py())), reach)
            rows += [i] * len(found)
            cells += found
            home += [True] + [False] * (len(found) - 1)
        kept = batch.take(pa.array(rows, pa.int64())).columns[:4]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(cells, pa.int32()), pa.array(home, pa.bool_())], ["id", "label", "size", "vector", "cell", "home"])


def cell_links(vectors: np.ndarray, home: np.ndarray, block: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For unit vectors of one cell, or of two of its blocks: each one's number
    of links, and the first vector that links reach. Only vectors at home in
    the cell are compared with the others."""
    own, total = np.flatnonzero(home), len(vectors)
    near = np.zeros((len(own), total), bool)
    for i in range(0, len(own), 512):
        near[i : i + 512] = vectors[own[i : i + 512]] @ vectors.T >= least
    near[np.arange(len(own)), own] = False
    if total and block.min() != block.max():  # pairs inside a block are found elsewhere
        near &= block[own][:, None] != block[None, :]
    n = np.where(home, 0, near.sum(axis=0))
    n[own] = near.sum(axis=1)
    rows, columns = near.any(axis=1), near.any(axis=0)
    near, rows, columns = near[rows][:, columns], own[rows], np.flatnonzero(columns)
    root = np.arange(total)
    while len(rows):
        low = root.copy()
        low[rows] = np.minimum(low[rows], np.where(near, low[columns], total).min(axis=1))
        low[columns] = np.minimum(low[columns], np.where(near, low[rows][:, None], total).min(axis=0))
        low = low[low]
        if np.array_equal(low, root):
            break
        root = low
    return n, root


def _join(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """(id, n, root) from rows (key, check, id, home, _c, vector) sorted by key
    and check, which are equal in one cell or pair of blocks."""

    def links(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, home, block, flat = (np.concatenate(c) for c in zip(*parts))
        n, root = cell_links(unit(flat.reshape(len(ids), -1)), home, block, least)
        hit = n > 0
        return pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(n[hit].astype(np.int64)), pa.array(ids[root[hit]])], ["id", "n", "root"])

    parts: list[tuple[np.ndarray, ...]] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
            if parts and tuple(keys[a]) != current:
                yield links(parts)
                parts = []
            current = tuple(keys[a])
            part = batch.slice(a, b - a)
            parts.append((part.column(2).to_numpy(), part.column(3).to_numpy(zero_copy_only=False), part.column(4).to_numpy(), part.column(5).flatten().to_numpy()))
    if parts:
        yield links(parts)


def link_vectors(
    table: DataFrame, least: float = 0.93, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", pivots: int = 8, block_rows: int = 8000
) -> DataFrame:
    """One row per row of `table`: `id_col` (a whole number), `n_links` (other
    vectors of the same label with cosine similarity `least` or more),
    `component_id` (the smallest id that links reach, its own included) and
    `kept` (whether that is its own).

    Vectors link only with vectors of the same length. Those with a null label,
    and those that are null, empty, all zero or hold a null or non-finite
    component, have no links. Rows with equal ids are one vector, the smallest;
    a null id has no links and a null component. Every label gets up
    to `pivots` cells, and cells of more than `block_rows` vectors are compared
    in blocks. The pivots are a sample; every vector is compared.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = rows.dropna().filter(finite & F.exists("vector", lambda x: x != 0))
    usable = usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.label", F.size("v.vector").alias("size"), "v.vector")
    usable = materialize(usable, "vectors")
    counts = usable.groupBy("label", "size").agg(F.count(F.lit(1)).alias("n"))
    dice = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    near_few = usable.join(counts, ["label", "size"]).filter(dice.cast("double") * F.col("n") < F.lit(float(8 * pivots << 30)))
    chosen = F.slice(F.array_sort(F.collect_list(F.struct(dice.alias("dice"), "id", "vector"))), 1, pivots)
    sample = materialize(near_few.groupBy("label", "size").agg(F.transform(chosen, lambda s: s["vector"]).alias("pivots")), "vector-pivots")

    reach = math.sqrt(2 - 2 * least)
    dealt = usable.join(sample, ["label", "size"], "left").select("id", "label", "size", "vector", "pivots")
    dealt = materialize(dealt.mapInArrow(lambda b: _deal(b, reach), "id long, label string, size int, vector array<double>, cell int, home boolean"), "vector-cells")
    # Two hashes of different seeds name a cell's pair of blocks.
    pair = [*CELL, "_a", "_b"]
    keys = [F.xxhash64(*pair).alias("key"), F.xxhash64(F.lit(1), *pair).alias("check")]
    blocks = in_blocks(dealt, CELL, F.xxhash64("id"), block_rows).select(*keys, "id", "home", "_c", "vector")
    found = blocks.repartition("key").sortWithinPartitions("key", "check").mapInArrow(lambda b: _join(b, least), "id long, n long, root long")
    found = materialize(found, "vector-links")
    groups = connected_components(found.select(F.col("id").alias("node")), found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    linked = found.groupBy("id").agg(F.sum("n").alias("n_links")).join(groups.withColumnRenamed("node", "id"), "id")
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def run_link_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all embeddings, by cosine similarity 0.93."""
    return link_vectors(read_corpus(spark, root, "embeddings"))

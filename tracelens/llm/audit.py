"""How text filters overlap: what each removes, alone and after others.

Filters run one after another, so what one seems to remove depends on its
place. Every order of the filters is judged at once: a document leaves at the
first filter that it fails, the smallest position among its failed filters.
That is a min-plus product of the documents' failures with the filters'
positions. Only 2^5 combinations of failures exist, so documents are counted
per combination before any order is tried.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from tracelens.llm.common import read_corpus
from tracelens.session import materialize

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed_filters(text: bytes) -> int:
    """The filters A to D that a text fails, as bits: few words, few different
    words, many capitals, and symbols."""
    words = text.split()
    short = len(words) < 50
    monotonous = 100 * len(set(words)) < 65 * len(words)
    capitals = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    characters = len(text.translate(None, bytes(range(0x80, 0xC0))))  # all bytes but continuations
    loud = 100 * capitals > 5 * characters
    symbols = len(text.translate(None, b"#$%&*|")) < len(text)
    return short | monotonous << 1 | loud << 2 | symbols << 3


def removal_steps(orders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(steps, positions) for `orders`, one permutation of the filters per row.

    `positions[o, f]` is filter f's place in order o, and `steps[m, o]` the
    place at which a document failing the filters of bit mask m leaves; the
    number of filters if it stays.
    """
    n = orders.shape[1]
    positions = orders.argsort(axis=1)
    fails = np.arange(1 << n)[:, None] >> np.arange(n) & 1
    costs = np.where(fails, 0, n)
    return np.minimum((costs[:, None] + positions).min(axis=2), n), positions


def order_measures(counts: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """MEASURES for every part, order and step, from `counts`: per part and
    bit mask the documents, the good ones and the toxic ones."""
    parts, masks = counts.shape[:2]
    n = orders.shape[1]
    steps, positions = removal_steps(orders)
    every = np.arange(len(orders))
    gone = np.zeros((parts, len(orders), n + 1, 3), np.int64)
    redundant = np.zeros((parts, len(orders), n), np.int64)
    for mask in range(masks):
        gone[:, every, steps[mask]] += counts[:, mask, None]
        for f in range(n):
            if mask >> f & 1:
                late = every[steps[mask] < positions[:, f]]
                redundant[:, late, positions[late, f]] += counts[:, mask, :1]
    removed = gone[:, :, :n, 0]
    kept = counts[:, :, 0].sum(axis=1)[:, None, None] - removed.cumsum(axis=2)
    alone = counts[:, 1 << np.arange(n), 0][:, orders]
    by_filter = np.stack([removed[:, every, positions[:, f]].sum(axis=1) for f in range(n)], axis=1)[:, orders]
    return np.stack([kept, removed, redundant, alone, gone[:, :, :n, 1], gone[:, :, :n, 2], by_filter], axis=-1)


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """(part, mask, docs, good, toxic): documents per part and failed filters."""
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.coalesce(text_col, F.lit("")).alias("text")
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py().encode("utf-8", "replace") for t in batch.column(2)]
            new = [pa.array(map(failed_filters, texts), pa.int32()), pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *new], ["id", "part", "mask", "text_hash"])

    schema = StructType([rows.schema["id"], rows.schema["part"], StructField("mask", IntegerType()), StructField("text_hash", BinaryType())])
    judged = materialize(rows.mapInArrow(judge, schema), "filter-masks")
    # The first document of each text joins by its id as well, so a text that
    # very many documents share is still spread over all tasks.
    firsts = judged.groupBy("text_hash").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = judged.join(firsts, ["text_hash", "id"], "left").join(known, "id", "left")
    repeated = F.when(F.col("first").isNull() & F.col("id").isNotNull(), REPEATED).otherwise(0)
    return marked.groupBy("part", F.col("mask").bitwiseOR(repeated).alias("mask")).agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """What five text filters remove from each part of a corpus, in every order.

    A text fails A with under 50 words, B if under 65% of its words are
    different, C if over 5% of its characters are capitals from A to Z, D if it
    holds one of `#$%&*|`, and E if a document with a smaller id has the same
    text. One row per part, `filter_order` and `step` (1 to 5), with document
    counts: `kept` after the step, `removed` by it, `redundant` (fail its
    filter, but left earlier), `unique_fails` (fail no other filter), the
    `good_lost` and `toxic_lost` among the removed, and `shapley`, what the
    filter removes summed over all orders.

    `labels` holds doc_id, quality and toxic; a document labelled more than
    once has a label if any row gives it. A null text is empty and a null part
    is ''. Repeated rows count each; among them, E keeps all rows with the
    smallest id. A document without an id never fails E. Other columns are
    ignored, and an empty table gives an empty result.
    """
    counts = failure_counts(docs, labels, id_col, text_col, part_col)
    # At most one entry per combination of failures in a part's list.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("counts"))
    orders = np.array(list(permutations(range(len(FILTERS)))))
    names = ["".join(FILTERS[f] for f in order) for order in orders]
    steps = len(FILTERS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 100):
                part = batch.slice(start, 100)
                table = np.zeros((len(part), 1 << steps, 3), np.int64)
                for i, found in enumerate(part.column(1).to_pylist()):
                    for c in found:
                        table[i, c["mask"]] = c["docs"], c["good"], c["toxic"]
                found = order_measures(table, orders).reshape(-1, len(MEASURES))
                keys = [
                    part.column(0).take(pa.array(np.repeat(np.arange(len(part)), len(orders) * steps))),
                    pa.array(np.tile(np.repeat(names, steps), len(part)).tolist(), pa.string()),
                    pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(part) * len(orders))),
                ]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, np.ascontiguousarray(found.T))], ["part", "filter_order", "step", *MEASURES])

    return parts.mapInArrow(measure, "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES))


def run_audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """The filters' interactions over the whole document table, per source."""
    return audit_filters(read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels"))

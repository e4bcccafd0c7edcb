"""Ranked search of a corpus for a set of queries.

The index is split by documents: every task ranks its own documents with
statistics of the whole corpus, and the best of all tasks are ranked together.

A query is evaluated term at a time, rarest term first, with one running score
(an accumulator) per document met. Once the terms left cannot lift a new
document to the k-th best running score, no more accumulators are created; the
terms left only complete the scores of documents that have one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tracelens.llm.common import read_corpus
from tracelens.session import materialize

SCALE = 1_000_000_000
BLOCK_TERMS = 200_000  # terms of the queries searched for in one pass over the corpus
#: ASCII letters in lower case, digits and everything beyond ASCII; blanks for the rest.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower
    case."""
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


def index_terms(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """(id, length, terms, counts) per document (id, text) with a term: its
    number of terms, and the places in `vocabulary` and counts of those that
    stand there."""
    places = {term: i for i, term in enumerate(vocabulary)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1):
                terms = terms_of(text.as_py())
                lengths.append(len(terms))
                found.append(Counter([places[t] for t in terms if t in places]))
            arrays = [pa.array(lengths, pa.int64()), *(pa.array([list(f) for f in c], pa.list_(pa.int32())) for c in (found, map(Counter.values, found)))]
            rows = pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["id", "length", "terms", "counts"])
            yield rows.filter(pa.array([n > 0 for n in lengths], pa.bool_()))

    numbers = ArrayType(IntegerType())
    schema = StructType([docs.schema["id"], StructField("length", LongType()), StructField("terms", numbers), StructField("counts", numbers)])
    return docs.select("id", "text").mapInArrow(run, schema)


def rank_block(postings: list[tuple[np.ndarray, np.ndarray]], repeats: np.ndarray, size: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of the `k` best of `size` documents with a score of
    `floor` or more, earlier documents first among equals.

    `postings` holds, per term and rarest first, the documents with the term
    and what it adds to their scores, `repeats` how often the query names it.
    """
    most = np.array([gains.max(initial=0) for _, gains in postings], np.int64) * repeats
    left = most[::-1].cumsum()[::-1]  # the most that a term and all after it can add
    scores = np.zeros(size, np.int64)
    held = np.zeros(size, bool)
    open_ = True
    for (docs, gains), times, rest in zip(postings, repeats, left):
        if open_:
            running = scores[held]
            kth = np.partition(running, -k)[-k] if len(running) >= k else 0
            open_ = rest >= max(kth, floor)
        if not open_:
            known = held[docs]
            docs, gains = docs[known], gains[known]
        scores[docs] += gains * times
        held[docs] = True
    found = np.flatnonzero(scores >= max(floor, 1))
    best = found[np.argsort(-scores[found], kind="stable")[:k]]
    return best, scores[best]


def search_index(index: DataFrame, queries: list[Counter], weights: np.ndarray, total: int, terms: int, k: int) -> DataFrame:
    """(query, id, score): the `k` best documents per query and group of rows
    of `index`. `queries` hold their terms' counts, `weights` the terms'
    weights, `total` and `terms` the corpus's numbers of documents and terms."""
    plans = []
    for at, wanted in enumerate(queries):
        order = sorted(wanted, key=lambda t: (-weights[t], t))
        plans.append((at, order, np.array([wanted[t] for t in order], np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The k best scores so far in this task; lower ones are of no use.
        tops = np.zeros((len(queries), k), np.int64)
        for batch in batches:
            batch = batch.sort_by("id")  # nulls come last
            lists = batch.column(2)
            rows = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            named, counts = lists.flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
            damping = 25 + 75 * batch.column(1).to_numpy() * total // terms
            gains = weights[named] * (SCALE * counts // (1000 * counts + 8 * damping[rows]))
            order = named.argsort(kind="stable")
            cuts = np.searchsorted(named[order], np.arange(len(weights) + 1))
            rows, gains = rows[order], gains[order]
            found = []
            for at, wanted, repeats in plans:
                postings = [(rows[cuts[t] : cuts[t + 1]], gains[cuts[t] : cuts[t + 1]]) for t in wanted]
                best, scores = rank_block(postings, repeats, len(batch), k, int(tops[at].min()))
                tops[at] = np.sort(np.concatenate([tops[at], scores]))[-k:]
                found.append((np.full(len(best), at, np.int32), best, scores))
            query, best, scores = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(query), batch.column(0).take(pa.array(best)), pa.array(scores)], ["query", "id", "score"])

    schema = StructType([StructField("query", IntegerType()), index.schema["id"], StructField("score", LongType())])
    return index.mapInArrow(run, schema)


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The `k` documents that match each item's text best: (`item_col`, `rank`,
    `id_col`, `score`), with ranks from 1.

    Terms are runs of letters, digits and characters beyond ASCII. A term adds
    to a document's score by its rarity and its count there, less in a long
    document, and once for each time that the item names it. Only scores above
    0 count; equal scores are ranked by `id_col`, null last. All arithmetic is
    done in integers, so ranks don't depend on partitioning.

    A null text has no terms, and an item without matches no rows. Repeated
    documents are ranked one by one; of items with the same key each gets its
    own ranks. Other columns are ignored. Items are read in blocks of about
    `BLOCK_TERMS` terms, one pass over the documents each, so any number of
    them can be searched for.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keys = items.select(F.col(item_col).alias("key"), F.col(text_col).alias("text"))
    schema = StructType([keys.schema["key"], StructField("rank", IntegerType()), rows.schema["id"], StructField("score", LongType())])
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(keys):
        found = found.union(_search_block(rows, block, keys.schema["key"], k))
    return found.toDF(item_col, "rank", id_col, "score")


def _blocks(keys: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The queries (key, terms) in blocks of BLOCK_TERMS terms."""
    block, size = [], 0
    for key, text in keys.toLocalIterator():
        terms = terms_of(text)
        block.append((key, terms))
        size += len(terms)
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if size:
        yield block


def _search_block(rows: DataFrame, block: list[tuple[object, list[bytes]]], key: StructField, k: int) -> DataFrame:
    """(key, rank, id, score) for one block of queries (key, terms)."""
    spark = rows.sparkSession
    vocabulary = sorted({t for _, terms in block for t in terms})
    places = {term: i for i, term in enumerate(vocabulary)}
    index = materialize(index_terms(rows, vocabulary), "search-index")
    total, terms = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(1))).first()
    spread = np.zeros(len(vocabulary))
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        spread[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in spread], np.int64)
    queries = [Counter(places[t] for t in wanted) for _, wanted in block]
    found = search_index(index, queries, weights, total, terms, k)
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last()))
    ranked = found.withColumn("rank", best).filter(F.col("rank") <= k)
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], StructType([StructField("query", IntegerType()), key]))
    return ranked.join(names, "query").select("key", "rank", "id", "score")


def run_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))

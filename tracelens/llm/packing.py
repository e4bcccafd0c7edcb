"""Training batches with little padding.

Texts are cut into windows of at most the context length. Dynamic programming
over the global histogram of window lengths chooses the bucket bounds that
minimise padding, and each bucket is filled into batches of a token budget.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.common import dense_positions, read_corpus
from tracelens.session import materialize

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_counts(docs: DataFrame, id_col: str, text_col: str, ranks_path: str) -> DataFrame:
    """(id, tokens): the number of byte-level BPE tokens of every text; a null
    text has none. `ranks_path` is a rank file that every executor can open."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks_path).encode_ordinary
        for batch in batches:
            counts = [len(encode(t.as_py() or "")) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["id", "tokens"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, tokens long")


def optimal_bounds(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most `buckets` ascending bounds that minimise total padding when
    every length is padded to the smallest bound not below it."""
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    rows = np.concatenate([[0], np.cumsum([histogram[n] for n in lengths.tolist()])])
    # Padded size minus a constant: a bucket costs its bound times its rows.
    best = lengths * rows[1:]
    before = [np.zeros(len(lengths), np.int64)]
    for _ in range(min(buckets, len(lengths)) - 1):
        cost, cut = best.copy(), np.zeros(len(lengths), np.int64)
        for j in range(1, len(lengths)):
            options = best[:j] + lengths[j] * (rows[j + 1] - rows[1 : j + 1])
            i = int(options.argmin())
            if options[i] < cost[j]:
                cost[j], cut[j] = options[i], i + 1
        best = cost
        before.append(cut)
    bounds, j = [], len(lengths)
    for cut in reversed(before):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = int(cut[j - 1])
    return bounds[::-1]


def pack(
    lengths: DataFrame, context: int = 2048, budget: int = 65_536, buckets: int = 16, slice_rows: int = 4000
) -> DataFrame:
    """Batches for rows (id, tokens), which should be a stored table.

    Returns one row per window of at most `context` tokens: `id`, `piece` (from
    0), `start` (first token), `n_tokens`, `padded_tokens` (the bucket's
    bound), `batch` (from 0 in each bucket) and `slot` (from 0 in the batch).
    A batch holds at most `budget` tokens, padding included. A row without
    tokens, or with a null count, gives one window of length 0. Repeated rows
    are packed as often as they occur.
    """
    tokens = F.coalesce("tokens", F.lit(0))
    pieces = lengths.select(
        "id", tokens.alias("tokens"), F.explode(F.sequence(F.lit(0), F.floor(F.greatest(tokens - 1, F.lit(0)) / context))).alias("piece")
    ).select(
        "id",
        "piece",
        (F.col("piece") * context).alias("start"),
        F.least(F.col("tokens") - F.col("piece") * context, F.lit(context)).cast("int").alias("n_tokens"),
    )
    # One row per length, at most `context` + 1 of them.
    histogram = {r[0]: r[1] for r in pieces.groupBy("n_tokens").agg(F.count(F.lit(1))).collect()}
    bounds = optimal_bounds(histogram, buckets) or [context]
    bound = F.lit(bounds[-1])
    for b in reversed(bounds[:-1]):
        bound = F.when(F.col("n_tokens") <= b, F.lit(b)).otherwise(bound)
    placed = dense_positions(pieces.withColumn("padded_tokens", bound), ["padded_tokens"], ["id", "piece", "n_tokens"], "at", slice_rows)
    rows = F.greatest(F.floor(F.lit(budget) / F.greatest("padded_tokens", F.lit(1))), F.lit(1))
    return placed.withColumn("batch", F.floor(F.col("at") / rows)).withColumn("slot", F.col("at") % rows).drop("at")


def pack_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`pack` for every text of `docs`, measured in tokens of `ranks_path`;
    other columns are ignored and an empty table gives an empty result."""
    lengths = materialize(token_counts(docs, id_col, text_col, ranks_path), "token-counts")
    return pack(lengths).withColumnRenamed("id", id_col)


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Batches of 65,536 tokens over the whole document table."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return pack_documents(read_corpus(spark, root, "documents"), ranks)

"""Removal of long byte strings that a corpus holds more than once.

Strings of a fixed length are first dealt into cells that equal strings always
share: a string's cell is the smallest hash among its short pieces. Cells met
once hold no repeat and are dropped without moving any text. The text around
the others is brought together and put into suffix arrays, where equal strings
stand side by side.

A suffix array is built in two stages: suffixes not larger than their successor
are sorted directly, and the rest follow from their order by one scan over the
buckets of first bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tracelens.llm.common import read_corpus
from tracelens.session import materialize

PIECE = 32  # bytes per hashed piece, a power of two
CELL_ROWS = 1000
BATCH_BYTES = 1 << 18  # sorting takes some hundred times as much memory
BATCH_TEXTS = 500
ALIGNED = 16  # neighbouring strings that share a core
REPEATS = "text binary, first int, last int, core binary, strings array<struct<first:int,string:binary>>"
LETTERS = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)


def _piece_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the PIECE bytes from every position."""
    mixed, step = LETTERS[text], 1
    while step < PIECE:
        mixed = mixed[:-step] * np.uint64(0x9E3779B97F4A7C15) + mixed[step:]
        mixed ^= mixed >> np.uint64(29)
        step *= 2
    return mixed


def _running_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values."""
    n = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, values.max())).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def cell_runs(text: bytes, length: int) -> list[tuple[int, int, int, int]]:
    """(cell, first, last, pieces): runs of starts whose strings of `length`
    bytes share a cell, and how often the cell's piece occurs in the run."""
    if len(text) < length:
        return []
    hashes = _piece_hashes(np.frombuffer(text, np.uint8))
    width = length - PIECE + 1
    low = _running_min(hashes, width)
    first = np.append(0, np.flatnonzero(low[1:] != low[:-1]) + 1)
    last = np.append(first[1:] - 1, len(low) - 1)
    cells = low[first]
    pieces = [int(np.count_nonzero(hashes[a : b + width] == c)) for a, b, c in zip(first.tolist(), last.tolist(), cells)]
    return list(zip(cells.view(np.int64).tolist(), first.tolist(), last.tolist(), pieces))


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by at least their first `depth` bytes."""
    letters = np.frombuffer(text, np.uint8).astype(np.int64)
    follower = np.append(letters[1:], -1)
    direct = sorted(np.flatnonzero(letters <= follower).tolist(), key=lambda i: text[i : i + depth])
    direct = np.array(direct, np.int64)
    cuts = np.searchsorted(letters[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if len(letters):
        induced[letters[-1]].append(np.array([len(letters) - 1]))
    out = []
    for letter in range(256):
        # In a bucket, suffixes larger than their successor come first. Each
        # suffix here places the one before it, if that is larger, in a later
        # bucket.
        bucket = np.concatenate([*induced[letter], direct[cuts[letter] : cuts[letter + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[letters[before] > letter]
        order = letters[before].argsort(kind="stable")
        before = before[order]
        kinds, starts = np.unique(letters[before], return_index=True)
        for kind, group in zip(kinds.tolist(), np.split(before, starts[1:]) if len(kinds) else []):
            induced[kind].append(group)
    return np.concatenate(out).astype(np.int64)


def repeated_starts(blocks: list[bytes], length: int) -> list[np.ndarray]:
    """Per block, the starts of strings of `length` bytes that also start
    elsewhere in the blocks."""
    text = b"".join(blocks)
    ends = np.cumsum([len(b) for b in blocks])
    room = np.repeat(ends, [len(b) for b in blocks]) - np.arange(len(text)) >= length
    order = suffix_array(text, length)
    order = order[room[order]]
    words = np.frombuffer(text, np.uint8)
    left, right = order[:-1], order[1:]
    # Adjacent suffixes share `length` bytes or not; a glance at both ends
    # settles most pairs.
    at = np.flatnonzero((words[left] == words[right]) & (words[left + length - 1] == words[right + length - 1]) & (words[left + length // 2] == words[right + length // 2]))
    same = [i for i in at.tolist() if text[(a := int(left[i])) : a + length] == text[(b := int(right[i])) : b + length]]
    twice = np.zeros(len(text), bool)
    twice[left[same]] = twice[right[same]] = True
    return [np.flatnonzero(twice[e - len(b) : e]) for b, e in zip(blocks, ends.tolist())]


def string_digests(block: bytes, length: int, wanted: np.ndarray) -> Iterator[tuple[bytes, list[tuple[int, bytes]]]]:
    """Digests of the strings at the `wanted` starts of a cell's block, grouped
    by a core that neighbouring strings have in common.

    Strings are aligned by the first place of the cell's piece in them, so
    equal strings have equal cores wherever they stand. A core met once in the
    corpus thus settles a whole group.
    """
    hashes = _piece_hashes(np.frombuffer(block, np.uint8))
    places = np.flatnonzero(hashes == hashes.min())
    anchors = places[np.searchsorted(places, wanted)]
    groups: dict[int, list[int]] = {}
    for start, anchor in zip(wanted.tolist(), anchors.tolist()):
        groups.setdefault(anchor - (anchor - start) // ALIGNED * ALIGNED, []).append(start)
    for start, members in groups.items():
        core = xxhash.xxh3_128_digest(block[start : start - ALIGNED + 1 + length])
        yield core, [(i, xxhash.xxh3_128_digest(block[i : i + length])) for i in members]


def _cell_repeats(rows: list[tuple], length: int) -> Iterator[tuple]:
    """(text, first, last, core, strings) from rows (cell, split, text, first,
    block) of whole cells: the runs of starts of repeated strings.

    A split cell holds part of a very frequent piece's places, so a string not
    repeated here may still repeat in another part. Such strings are returned
    as digests, and so is, without a text, each string that repeats here.
    """
    cells: dict[int, dict[bytes, list]] = {}
    for cell, split, text, first, block in rows:
        cells.setdefault(cell, {}).setdefault(block, []).append((text, first, split))
    batch: list[tuple[bytes, list]] = []
    size = 0
    for last, blocks in enumerate(cells.values(), 1):
        batch += blocks.items()
        size += sum(map(len, blocks))
        if size < BATCH_BYTES and last < len(cells):
            continue
        found = repeated_starts([b for b, _ in batch], length)
        seen: set[bytes] = set()
        for (block, places), starts in zip(batch, found):
            text, first, split = places[0]
            inside = np.zeros(len(block) - length + 1, bool)
            inside[starts] = True
            if len(places) > 1:
                inside[:] = True
            if split:
                for core, strings in string_digests(block, length, np.flatnonzero(~inside)):
                    yield text, None, None, core, [{"first": first + i, "string": d} for i, d in strings]
                for core, strings in string_digests(block, length, np.flatnonzero(inside)):
                    if new := [{"first": None, "string": d} for _, d in strings if d not in seen]:
                        seen.update(s["string"] for s in new)
                        yield None, None, None, core, new
            edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))).reshape(-1, 2)
            for text, first, _ in places:
                for a, b in edges.tolist():
                    yield text, first + a, first + b - 1, None, None
        batch, size = [], 0


def _by_cell(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """`_cell_repeats` for rows sorted by cell, some whole cells at a time."""
    digests = pa.list_(pa.struct({"first": pa.int32(), "string": pa.binary()}))
    kinds = {"text": pa.binary(), "first": pa.int32(), "last": pa.int32(), "core": pa.binary(), "strings": digests}
    rows: list[tuple] = []
    size = 0

    def found(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*_cell_repeats(rows, length))) or [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= 8 * BATCH_BYTES and row[0] != rows[-1][0]:
                yield found(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[4])
    if rows:
        yield found(rows)


def repeated_spans(texts: DataFrame, length: int = 400, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(key, spans): for texts (key, text) with repeated strings, the runs
    (first, last) of the strings' starts. Equal texts have equal keys and count
    as one text here."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, BATCH_TEXTS) for b in batches for i in range(0, len(b), BATCH_TEXTS)):
            rows = [(key, *run) for key, text in zip(batch.column(0).to_pylist(), batch.column(1)) for run in cell_runs(text.as_py(), length)]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["key", "cell", "first", "last", "pieces"])

    found = materialize(texts.mapInArrow(runs, "key binary, cell long, first int, last int, pieces int").distinct(), "passage-runs")
    counts = found.groupBy("cell").agg(F.sum("pieces").alias("pieces"), F.count(F.lit(1)).alias("runs")).filter("pieces > 1")
    counts = materialize(counts.select("cell", F.ceil(F.col("runs") / cell_rows).alias("parts")), "passage-cells")
    part = F.pmod(F.xxhash64("key", "first"), "parts")
    wanted = found.join(counts, "cell").select(
        "key", F.struct("first", "last", F.xxhash64("cell", part).alias("cell"), (F.col("parts") > 1).alias("split")).alias("run")
    )
    # One copy of each text that holds such a run; its runs are as many as its
    # length allows.
    single = texts.groupBy("key").agg(F.first("text").alias("text"))
    held = single.join(wanted.groupBy("key").agg(F.collect_list("run").alias("runs")), "key")
    blocks = held.select("key", "text", F.explode("runs").alias("run")).select(
        F.col("run.cell").alias("cell"),
        F.col("run.split").alias("split"),
        "key",
        F.col("run.first").alias("first"),
        F.substring("text", F.col("run.first") + 1, F.col("run.last") - F.col("run.first") + length).alias("block"),
    )
    repeats = materialize(
        blocks.repartition("cell").sortWithinPartitions("cell").mapInArrow(lambda b: _by_cell(b, length), REPEATS), "passage-repeats"
    )
    # Strings of split cells: first the cores, then the strings met twice.
    digests = repeats.filter(F.col("core").isNotNull())
    cores = materialize(digests.groupBy("core").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("core"), "passage-cores")
    strings = materialize(digests.join(cores, "core").select("text", F.inline("strings")), "passage-strings")
    again = materialize(strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("string"), "passage-again")
    late = strings.filter(F.col("text").isNotNull()).join(again, "string").select("text", "first", F.col("first").alias("last"))
    spans = repeats.filter(F.col("core").isNull()).select("text", "first", "last").unionByName(late)
    return spans.groupBy(F.col("text").alias("key")).agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def cut_spans(text: bytes, spans: list[tuple[int, int]], length: int) -> tuple[bytes, int]:
    """`text` without the strings of `length` bytes that start in `spans`, and
    the number of separate stretches removed."""
    kept, at, cuts = [], 0, 0
    for first, last in sorted(spans):
        if first > at or not cuts:
            kept.append(text[at:first])
            cuts += 1
        at = max(at, last + length)
    return b"".join([*kept, text[at:]]), cuts


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, cell_rows: int = CELL_ROWS) -> DataFrame:
    """One row per row of `docs`: `id_col`, `n_bytes`, `n_removed`, `n_spans`
    (separate stretches removed) and `kept`, the bytes left of the text.

    Every byte covered by a string of `length` bytes that also starts anywhere
    else in the corpus, the same text included, is removed. All copies go, and
    strings are judged on the input, not on what is left. Strings never cross
    texts. A null text is empty. Repeated rows count as copies; null ids and
    other columns do not matter.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text)).alias("key"), text.alias("text"))
    spans = repeated_spans(rows.select("key", "text").filter(F.length("text") >= length), length, cell_rows)
    copies = rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    marks = materialize(copies.join(spans, "key", "full_outer"), "passage-marks")
    names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, copies, spans in zip(*(batch.column(i) for i in (1, 2, 3))):
                text = text.as_py()
                whole = copies.as_py() is not None and len(text) >= length
                found = [(0, len(text) - length)] if whole else [(s["first"], s["last"]) for s in spans.as_py() or []]
                kept, cuts = cut_spans(text, found, length)
                out.append((len(text), len(text) - len(kept), cuts, kept))
            columns = list(zip(*out)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    schema = StructType([rows.schema["id"], *(StructField(n, LongType()) for n in names[1:4]), StructField("kept", BinaryType())])
    joined = rows.join(marks, "key", "left").select("id", "text", "copies", "spans")
    return joined.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """`docs` (with `text`) with repeated strings of `length` bytes removed from
    `text`, all other columns as they are. Halves of characters that a removal
    leaves are dropped. Documents of which nothing is left go; documents
    without a text before stay."""
    found = remove_repeats(docs.select(F.struct(*docs.columns).alias("row"), "text"), id_col="row", length=length)
    kept = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, kept).otherwise(F.col("row.text"))
    left = found.filter((F.length("kept") > 0) | (F.col("n_bytes") == 0))
    return left.select(*(text.alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def run_remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated 400-byte strings leaves of every document."""
    found = remove_repeats(read_corpus(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Quality of a text from counts and from its share of content lines.

A linear-chain conditional random field labels every line as content or
boilerplate; Viterbi decoding picks the most likely sequence, so a doubtful
line follows its neighbours. Texts with too little content are dropped, beside
those that fail plain limits on length and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.common import read_corpus

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
MARKS = b"!?;:{}[]()=/\\_~^+@"
INSIDE = bytes(range(0x80, 0xC0))  # UTF-8 bytes that continue a character
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _number(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words covered by a window of `window` words that occurs twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = (mixed ^ ids[i : i + n].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    mixed.sort()
    if not (mixed[1:] == mixed[:-1]).any():
        return 0
    # Equal hashes may be chance: number the windows exactly, by pairs of
    # halves (of `window` = 2, 4, 8 ... words).
    size = 1
    while size < window:
        pairs = ids[:-size] * (int(ids.max()) + 1) + ids[size:]
        ids = np.unique(pairs, return_inverse=True)[1]
        size *= 2
    twice = np.bincount(ids)[ids] > 1
    edge = np.zeros(len(words) + 1, np.int64)
    edge[:n] += twice
    edge[window : window + n] -= twice
    return int(np.count_nonzero(np.cumsum(edge)[:-1]))


def line_features(lines: list[bytes]) -> tuple[np.ndarray, int]:
    """One row of features per line that has a word, its size last, and the
    number of such lines equal to an earlier one."""
    seen: set[bytes] = set()
    rows = []
    for line in lines:
        words = len(line.split())
        if words:
            size = len(line) - line.count(b" ")
            again = line in seen
            seen.add(line)
            rows.append(
                (1.0, min(1.0, _number(line, SYMBOLS) / words), _number(line, CAPITALS) / size, min(1.0, _number(line, MARKS) / words), float(again), float(words < 3), size)
            )
    return np.array(rows, float).reshape(-1, 7), sum(r[4] > 0 for r in rows)


@dataclass(frozen=True)
class LineModel:
    """Log-odds weights of content per feature, and scores of a step from one
    label to the next (0 boilerplate, 1 content)."""

    weights: np.ndarray
    steps: np.ndarray

    def content_share(self, features: np.ndarray) -> float:
        """Share of the text, by size, in lines that Viterbi decoding labels
        as content; 0 without lines."""
        if not len(features):
            return 0.0
        odds = (features[:, :-1] @ self.weights).tolist()
        (s00, s01), (s10, s11) = self.steps.tolist()
        no, yes, back = 0.0, odds[0], []
        for score in odds[1:]:
            to_no, to_yes = no + s00 >= yes + s10, no + s01 >= yes + s11
            back.append((to_no, to_yes))
            no, yes = max(no + s00, yes + s10), max(no + s01, yes + s11) + score
        label, labels = int(yes > no), []
        for to_no, to_yes in reversed(back):
            labels.append(label)
            label = 1 - int(to_yes if label else to_no)
        labels.append(label)
        sizes = features[:, -1]
        return float(sizes[np.array(labels[::-1]) == 1].sum() / sizes.sum())


def fit_line_model(texts: list[np.ndarray], good: list[bool], steps: int = 200, rate: float = 0.2, segment: int = 32) -> LineModel:
    """Fit the field by Adam steps on the mean likelihood of the line labels.

    `texts` holds line features; every line takes the label of its text. Long
    texts are cut into segments, all of which are used, and a small penalty
    keeps weights finite.
    """
    parts = [(t[i : i + segment, :-1], g) for t, g in zip(texts, good) for i in range(0, len(t), segment)]
    width = 6
    weights, moves = np.zeros(width), np.zeros((2, 2))
    if not parts or len({g for _, g in parts}) < 2:
        weights[0] = 1.0  # nothing to tell apart: all lines are content
        return LineModel(weights, moves)
    longest = max(len(p) for p, _ in parts)
    x = np.zeros((len(parts), longest, width))
    real = np.zeros((len(parts), longest))
    y = np.array([float(g) for _, g in parts])
    for i, (p, _) in enumerate(parts):
        x[i, : len(p)], real[i, : len(p)] = p, 1
    each = 1 / len(parts)
    mean, spread = np.zeros(width + 4), np.zeros(width + 4)
    for turn in range(1, steps + 1):
        odds = x @ weights
        ahead = np.zeros((longest, len(parts), 2))
        behind = np.zeros_like(ahead)
        ahead[0, :, 1] = odds[:, 0]
        for t in range(1, longest):
            new = np.logaddexp(ahead[t - 1, :, :1] + moves[0], ahead[t - 1, :, 1:] + moves[1])
            new[:, 1] += odds[:, t]
            ahead[t] = np.where(real[:, t, None] > 0, new, ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            after = behind[t + 1].copy()
            after[:, 1] += odds[:, t + 1]
            new = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
            behind[t] = np.where(real[:, t + 1, None] > 0, new, 0)
        total = np.logaddexp(ahead[-1, :, 0], ahead[-1, :, 1])
        content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total).T * real
        change = [each * np.einsum("it,itf->f", y[:, None] * real - content, x) - 1e-3 * weights]
        for a, b in ((0, 0), (0, 1), (1, 0), (1, 1)):
            pair = ahead[:-1, :, a] + moves[a, b] + behind[1:, :, b] + b * odds[:, 1:].T - total
            seen = ((y == a) & (y == b))[:, None] - np.exp(np.minimum(pair.T, 0))
            change.append([each * np.sum(real[:, 1:] * seen) - 1e-3 * moves[a, b]])
        slope = np.concatenate(change)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        step = rate * mean / (1 - 0.9**turn) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
        weights, moves = weights + step[:width], moves + step[width:].reshape(2, 2)
    return LineModel(weights, moves)


def learn_line_model(docs: DataFrame, labels: DataFrame, rows: int = 1000) -> LineModel:
    """Fit on the texts that `labels` (doc_id, quality 0 or 1) covers: at most
    about `rows` of each quality, chosen by a hash of the id. Only their line
    features reach the driver."""
    known = labels.select("doc_id", "quality").dropna()
    sizes = {r[0]: r[1] for r in known.filter(F.col("quality").isin(0, 1)).groupBy("quality").agg(F.count(F.lit(1))).collect()}
    dice = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.when(F.col("quality") == 1, rows / max(rows, sizes.get(1, 0))).when(F.col("quality") == 0, rows / max(rows, sizes.get(0, 0)))
    # A bounded list of ids: broadcasting it spares a shuffle of all texts.
    chosen = known.filter(dice < share).limit(4 * rows)
    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features((t.as_py() or b"").split(b"\n"))[0].astype(np.float32).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["lines", "quality"])

    got = sample.select("text", F.col("quality").cast("int")).mapInArrow(run, "lines binary, quality int").collect()
    got.sort(key=lambda r: (r.quality, bytes(r.lines)))
    return fit_line_model([np.frombuffer(r.lines, np.float32).reshape(-1, 7).astype(float) for r in got], [r.quality == 1 for r in got])


def measure(text: bytes | None, model: LineModel) -> tuple[int, int, int, int, int, float]:
    """The counts of COUNTS and the content share of one UTF-8 text."""
    text = text or b""
    words = text.split()
    features, again = line_features(text.split(b"\n"))
    chars = len(text.translate(None, SPACE + INSIDE))
    return len(words), chars, _number(text, SYMBOLS), again, repeated_words(words), model.content_share(features)


def judge_quality(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text", min_content: float = 0.5) -> DataFrame:
    """One row per row of `docs` with its counts and verdict.

    `n_words`, `word_chars` (code points in words), `n_symbols` (characters of
    `#*$%&|<>`), `n_dup_lines` (lines with a word that equal an earlier line),
    `n_repeat_words` (words in 8-word windows that occur twice or more),
    `base_failed` (fewer than 20 words, or over 30% of them repeated), `kept`
    and `content_share`. A text is kept if it does not fail and at least
    `min_content` of it is content. A null text has no words and fails. Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    names = ["id", *COUNTS, "content_share"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(measure(t.as_py(), model) for t in batch.column(1)))) or [[]] * 6
            counts = [pa.array(c, pa.int64()) for c in found[:5]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(found[5], pa.float64())], names)

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, content_share double")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select(
        F.col("id").alias(id_col),
        *COUNTS,
        failed.alias("base_failed"),
        (~failed & (F.col("content_share") >= min_content)).alias("kept"),
        "content_share",
    )


def run_judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for the whole document table; the line model is
    learnt from the documents with a quality label."""
    docs = read_corpus(spark, root, "documents")
    return judge_quality(docs, learn_line_model(docs, read_corpus(spark, root, "labels")))

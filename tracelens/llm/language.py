"""Language of a text by n-gram filters.

One Bloom filter per known language holds the n-grams that are frequent in it.
The filters are stored bit-sliced: a table slot has a bit per language, in as
many integers as it takes, so two look-ups and an AND return all languages that
contain an n-gram. The hits of each language, corrected for its filter's false positives,
decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tracelens.llm.common import read_corpus

UNDETERMINED = "und"
GRAM = 4
BLOCK = 1 << 20


@cache
def _folded() -> np.ndarray:
    """Every code point's lower-case letter; 0 for what is no letter."""
    points = map(chr, range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in points], np.uint32)


def gram_hashes(text: str) -> Iterator[np.ndarray]:
    """64-bit hashes of the text's n-grams, in blocks. Runs of other characters
    between letters count as one blank; blanks are part of n-grams, and two follow
    the last letter, so a single letter makes one."""
    for start in range(0, len(text), BLOCK):
        part = text[start : start + BLOCK + GRAM - 1].encode("utf-32-le", "replace")
        points = _folded()[np.frombuffer(part, "<u4")]
        if not points.any():
            continue
        letter = points > 0
        letter[1:] |= letter[:-1]
        points = np.concatenate([[0], points[letter], [0, 0]]).astype(np.uint64)
        mixed = np.zeros(max(0, len(points) - GRAM + 1), np.uint64)
        for i in range(GRAM):
            mixed = (mixed ^ points[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        yield mixed


@dataclass(frozen=True)
class LanguageModel:
    """Each row of `slots` has a bit per language of `languages`, 64 to an
    integer; `false_hits` is the chance that a language's filter claims an
    n-gram it does not hold."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_hits: np.ndarray

    def addresses(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = np.uint64(len(self.slots) - 1)
        return (hashes & size).astype(np.int64), ((hashes >> np.uint64(32)) & size).astype(np.int64)

    def shares(self, text: str | None) -> tuple[np.ndarray, int]:
        """Each language's corrected share of known n-grams, and the number of
        n-grams."""
        hits, total = np.zeros(len(self.languages)), 0
        for hashes in gram_hashes(text or ""):
            first, second = self.addresses(hashes)
            masks = self.slots[first] & self.slots[second]
            hits += [np.count_nonzero(masks[:, i // 64] & np.uint64(1 << i % 64)) for i in range(len(hits))]
            total += len(hashes)
        return np.clip((hits / max(total, 1) - self.false_hits) / (1 - self.false_hits), 0, 1), total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the largest corrected share of known n-grams, and
        that share; the first by name on a tie."""
        share, total = self.shares(text)
        if not total or not len(share):
            return UNDETERMINED, 0.0
        return self.languages[int(share.argmax())], float(share.max())


def fit_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", grams: int = 4000, bits: int = 17
) -> LanguageModel:
    """Learn the filters from texts with a known language.

    The n-grams of all texts are counted; each language keeps its `grams` most
    frequent ones, so the model grows with the number of languages alone. Rows
    with a null text or language are left out, and so are languages without a
    letter.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()

    def totals(held: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for lang, hashes in held.items():
            found, n = np.unique(np.concatenate(hashes).view(np.int64), return_counts=True)
            langs = pa.array([lang] * len(found), pa.string())
            yield pa.RecordBatch.from_arrays([langs, pa.array(found), pa.array(n)], ["lang", "gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Many texts are counted at once, since they share most n-grams.
        held, size = {}, 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for hashes in gram_hashes(text.as_py()):
                    held.setdefault(lang, []).append(hashes)
                    size += len(hashes)
                    if size >= BLOCK:
                        yield from totals(held)
                        held, size = {}, 0
        yield from totals(held)

    top = rows.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # The most frequent of each part first, so that no task sorts a whole language.
    for part in ([F.pmod("gram", F.lit(64))], []):
        order = Window.partitionBy("lang", *part).orderBy(F.col("n").desc(), "gram")
        top = top.withColumn("at", F.row_number().over(order)).filter(F.col("at") <= grams).drop("at")
    # At most `grams` rows per language reach the driver.
    top = top.select("lang", "gram").toPandas()
    names = tuple(sorted(top["lang"].unique()))
    model = LanguageModel(names, np.zeros((1 << bits, -(-len(names) // 64)), np.uint64), np.zeros(len(names)))
    for i, name in enumerate(names):
        for at in model.addresses(top.loc[top["lang"] == name, "gram"].to_numpy().view(np.uint64)):
            model.slots[at, i // 64] |= np.uint64(1 << i % 64)
        model.false_hits[i] = np.mean(model.slots[:, i // 64] & np.uint64(1 << i % 64) > 0) ** 2
    return model


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `score` (0 to 1) after its other columns.

    Both depend on the text alone. A text that is null or has no letter is
    `und` with score 0, as is every text if the model knows no language. Input
    columns named like the new ones are replaced.
    """
    rows = docs.drop("lang_pred", "score")
    schema = StructType([*rows.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    names, at = schema.names, rows.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(at)]
            new = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names)

    return rows.mapInArrow(run, schema)


def _margin(total: int) -> float:
    """Two standard errors, at most, of a share among `total` n-grams, of which
    GRAM neighbours count as one."""
    return (GRAM / max(total, 1)) ** 0.5


def language_limits(docs: DataFrame) -> dict[str, float]:
    """The share of known n-grams from which a text is in a language.

    A model learnt from three quarters of the texts judges all the others. A
    language's limit lies midway between what nearly all its own texts reach
    and what nearly no text of another language does, but never above the
    former. Languages without a text to judge have no limit.
    """
    rows = docs.select("text", "lang").dropna()
    apart = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)) == 0
    model = fit_languages(rows.filter(~apart))
    names = model.languages
    if not names:
        return {}
    judged = rows.filter(apart).select("lang", "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                share, total = model.shares(text.as_py())
                if total:
                    out += [(name, name == lang, float(x) + _margin(total) * (name == lang)) for name, x in zip(names, share)]
            columns = list(zip(*out)) or [[]] * 3
            kinds = [pa.string(), pa.bool_(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "own", "share"])

    own, other = F.when(F.col("own"), F.col("share")), F.when(~F.col("own"), F.col("share"))
    found = judged.mapInArrow(score, "lang string, own boolean, share double").groupBy("lang")
    limits = found.agg(F.percentile_approx(own, 0.005).alias("low"), F.percentile_approx(other, 0.995).alias("high")).collect()
    return {r.lang: min(r.low, (r.low + (r.high or 0.0)) / 2) for r in limits if r.low is not None}


def in_known_language(docs: DataFrame) -> DataFrame:
    """`docs` (with `text` and `lang`) without the rows whose text is in none
    of the languages that `lang` names: null texts, texts without letters, and texts that
    miss the limit of the language they are nearest to (`language_limits`) by
    more than chance explains at their length. A language too rare for a limit
    of its own has the lowest of the others. All columns stay."""
    model = fit_languages(docs)
    if not model.languages:
        return docs
    limits = language_limits(docs)
    lowest = min(limits.values(), default=0.0)
    bounds = np.array([limits.get(name, lowest) for name in model.languages])
    at = docs.columns.index("text")

    def known(text: str | None) -> bool:
        share, total = model.shares(text)
        return total > 0 and bool(share.max() + _margin(total) >= bounds[share.argmax()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([known(t.as_py()) for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str) -> Column:
    """A fixed quarter of the documents, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def run_predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from those not held out."""
    docs = read_corpus(spark, root, "documents")
    model = fit_languages(docs.filter(~held_out("doc_id")))
    found = predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")

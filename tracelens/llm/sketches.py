"""Fingerprints of documents that tell which paragraphs two versions don't
share.

A fingerprint is an invertible Bloom lookup sketch: each paragraph's digest is
added to three of its cells, which hold a count, the XOR of the digests and the
XOR of their checksums. Subtracting two sketches cancels what both texts hold.
A cell left with a single digest gives it away; taking that one out of its
other cells frees more digests, until nothing is left. If the texts differ in
more paragraphs than the cells can resolve, they are compared again with four
times the cells: four sketches, each for a quarter of the digests.

All steps are built-in functions on columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.llm.common import read_corpus
from tracelens.session import materialize

#: A line, or of a long one, 150 characters and the rest of their last sentence.
PARAGRAPH = r"[^\n]{150}[^\n.!?]*[.!?]*|[^\n]+"
WIDTH = 16  # cells per table; a sketch has three tables
ROUNDS = 6  # of taking out digests, before a sketch counts as too small
PARTS = 4096  # ranges of ids that neighbours are looked up in


def paragraph_digests(text: Column) -> Column:
    """64-bit digests of the different paragraphs of `text`. Long lines count
    as several, so that one-line texts can be compared."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def places(digest: str, level: int) -> list[str]:
    """SQL for the cell of a digest in each table. Other levels read other bits,
    so digests that share all their cells once don't share them again."""
    return [f"(shiftrightunsigned({digest}, {14 * t + level}) & {WIDTH - 1})" for t in range(3)]


def sketch(digests: str, level: int = 0) -> Column:
    """The cells (n, key, check) of the digests in column `digests`, table by
    table."""
    tables = [f"transform(sequence(0, {WIDTH - 1}), i -> filter({digests}, d -> {at} = i))" for at in places("d", level)]
    return F.expr(f"""
        transform(concat({", ".join(tables)}), held -> struct(
            size(held) AS n,
            aggregate(held, 0L, (x, d) -> x ^ d) AS key,
            aggregate(held, 0, (x, d) -> x ^ hash(d)) AS check))""")


def sketch_text(cells: str) -> Column:
    """The sketch in column `cells` as text: n:key:check in hexadecimal per
    cell, nothing for an empty one."""
    return F.expr(f"array_join(transform({cells}, c -> if(c.n = 0, '', concat_ws(':', hex(c.n), hex(c.key), hex(c.check & 4294967295L)))), ',')")


def differing(left: str, right: str, level: int = 0) -> Column:
    """(found, resolved): the number of digests that only one of two sketches
    holds, and whether these are all."""
    subtracted = f"zip_with({left}, {right}, (a, b) -> struct(a.n - b.n AS n, a.key ^ b.key AS key, a.check ^ b.check AS check))"
    cells = ", ".join(f"{at} + {WIDTH * t} AS at{t}" for t, at in enumerate(places("c.key", level)))
    alone = f"array_distinct(transform(filter(state.cells, c -> abs(c.n) = 1 AND hash(c.key) = c.check), c -> struct(c.n AS n, c.key AS key, {cells})))"
    taken = """transform(state.cells, (cell, i) -> aggregate(alone, cell, (c, a) ->
        if(a.at0 = i OR a.at1 = i OR a.at2 = i, struct(c.n - a.n AS n, c.key ^ a.key AS key, c.check ^ hash(a.key) AS check), c)))"""
    return F.expr(f"""
        aggregate(sequence(1, {ROUNDS}), struct({subtracted} AS cells, 0 AS found),
          (state, round) -> transform(array({alone}), alone -> if(size(alone) = 0, state, struct({taken} AS cells, state.found + size(alone) AS found)))[0],
          state -> struct(state.found AS found, forall(state.cells, c -> c.n = 0 AND c.key = 0) AS resolved))""")


def differences(pairs: DataFrame) -> DataFrame:
    """(pair, found): for pairs (pair, a, b) of digest sets with more
    differences than one sketch each can resolve, the number of digests in only
    one of the two. `pairs` should be a stored table."""
    counts, level = pairs.select("pair", F.lit(0).alias("found")), 0
    while not pairs.isEmpty():
        level += 1
        # Two bits per level, from the top, deal digests into quarters.
        quarter = f"(shiftrightunsigned(d, {64 - 2 * level}) & 3) = q"
        parts = pairs.select("pair", F.expr(f"inline(transform(sequence(0, 3), q -> struct(filter(a, d -> {quarter}) AS a, filter(b, d -> {quarter}) AS b)))"))
        cells = parts.withColumn("cells_a", sketch("a", level)).withColumn("cells_b", sketch("b", level))
        tried = materialize(cells.select("pair", "a", "b", differing("cells_a", "cells_b", level).alias("out")), "sketch-differences")
        counts = counts.union(tried.filter("out.resolved").select("pair", "out.found"))
        pairs = tried.filter("NOT out.resolved").select("pair", "a", "b")
    return counts.groupBy("pair").agg(F.sum("found").alias("found"))


def with_following(rows: DataFrame) -> DataFrame:
    """`rows` (id, text) with `following`, the text of the next row by
    descending id; the first row follows the last.

    Ids are dealt into PARTS ranges of about equal row counts, each sorted on
    its own. The first row of each range is copied to the end of the one
    before it, so no join moves the texts a second time. Equal ids are ordered
    by a hash of their texts; null ids come last.
    """
    bits = PARTS.bit_length() - 1
    bounds = rows.agg(F.percentile_approx("id", [i / PARTS for i in range(1, PARTS)], 100 * PARTS)).first()[0]
    keyed = rows.withColumn("key", F.xxhash64("text"))
    if bounds:
        # Binary search for the number of bounds up to the id.
        search = f"aggregate(sequence({bits - 1}, 0, -1), 0, (at, b) -> if(cast(split('{",".join(map(str, bounds))}', ',') AS array<bigint>)[at + shiftleft(1, b) - 1] <= id, at + shiftleft(1, b), at))"
        keyed = keyed.withColumn("part", F.coalesce(F.expr(search), F.lit(0)))
    else:
        keyed = keyed.withColumn("part", F.lit(0))
    # One row per range.
    heads = keyed.groupBy(F.col("part").alias("range")).agg(F.max(F.struct("id", "key")).alias("head"))
    above = F.lead("range").over(Window.orderBy("range"))
    heads = heads.withColumn("before", F.coalesce(above, F.min("range").over(Window.partitionBy())))
    copied = F.when(F.struct("id", "key").eqNullSafe(F.col("head")), F.struct(F.col("before").alias("part"), F.lit(True).alias("copy")))
    places = F.array_compact(F.array(F.struct("part", F.lit(False).alias("copy")), copied))
    # From a plain equality Spark would derive a filter on `range` that needs `id`.
    dealt = keyed.join(F.broadcast(heads), F.col("part").eqNullSafe(F.col("range"))).select("id", "text", "key", F.explode(places).alias("place"))
    order = Window.partitionBy("place.part").orderBy("place.copy", F.col("id").desc_nulls_last(), F.col("key").desc())
    return dealt.withColumn("following", F.lead("text").over(order)).filter("NOT place.copy").select("id", "text", "following")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare.

    The edited text has the document's last half (rounded down, in characters)
    replaced by as many characters from the start of the next document by
    descending `id_col`, or by all of it if it is shorter; the first document
    follows the last. Returns `id_col`, `n_chars`, `edited_sha256`,
    `fingerprint`, `edited_fingerprint`, and the likeness of the document's
    fingerprint to that of the edited text (`near_edited`) and of the next
    document (`near_next`): the share of their different paragraphs that both
    hold, 1 if neither has any.

    A null text counts as empty. Repeated rows follow each other like any
    other documents, other columns are ignored, and an empty table gives an
    empty result. Texts with the same set of paragraphs have equal fingerprints.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("following", F.lit(1), half))
    made = with_following(rows).withColumn("edited", edited)
    digests = made.select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        *(paragraph_digests(F.col(c)).alias(c) for c in ("text", "edited", "following")),
    )
    cells = digests.select("*", *(sketch(c).alias(f"{c}_cells") for c in ("text", "edited", "following")))
    compared = cells.select("*", *(differing("text_cells", f"{c}_cells").alias(f"to_{c}") for c in ("edited", "following")))
    unresolved = F.expr("""filter(array(
        struct(0 AS version, text AS a, edited AS b, to_edited.resolved AS resolved),
        struct(1 AS version, text AS a, following AS b, to_following.resolved AS resolved)), p -> NOT p.resolved)""")
    stored = materialize(
        compared.select(
            "row",
            F.col("id").alias(id_col),
            "n_chars",
            "edited_sha256",
            sketch_text("text_cells").alias("fingerprint"),
            sketch_text("edited_cells").alias("edited_fingerprint"),
            *(F.size(c).alias(c) for c in ("text", "edited", "following")),
            "to_edited",
            "to_following",
            unresolved.alias("unresolved"),
        ),
        "sketches",
    )
    pairs = stored.select("row", F.inline("unresolved")).select(F.struct("row", "version").alias("pair"), "a", "b")
    retried = differences(pairs).groupBy("pair.row").agg(*(F.max(F.when(F.col("pair.version") == i, F.col("found"))).alias(f"retried_{i}") for i in (0, 1)))

    def likeness(other: str, version: int) -> Column:
        both = F.col("text") + F.col(other)
        apart = F.when(F.col(f"to_{other}.resolved"), F.col(f"to_{other}.found")).otherwise(F.col(f"retried_{version}"))
        return F.when(both == 0, 1.0).otherwise((both - apart) / (both + apart))

    return stored.join(retried, "row", "left").select(
        id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", likeness("edited", 0).alias("near_edited"), likeness("following", 1).alias("near_next")
    )


def run_fingerprint_edits(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited version."""
    return fingerprint_edits(read_corpus(spark, root, "documents"))

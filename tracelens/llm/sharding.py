"""Even shards that keep linked documents together, by label propagation.

Every document starts in a shard given by its id. In each round, linked
documents that are still apart ask for the shard where most of them are, among
those with enough room, and each shard takes groups until its quota is reached.
Documents that ask leave their places, so these count as room. What finds no
shard as a whole, and documents without links, fill the rest up to equal row
counts. All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.llm.common import dense_positions, read_corpus
from tracelens.session import materialize

KEY = ["key", "text_crc32", "size"]
BINS = 1000


def on_a_line(parts: DataFrame, slices: int) -> DataFrame:
    """Add `at`, the number of rows before each part (KEY, part, alone, n), to
    `parts`: linked parts come first, and the parts of a group are neighbours.

    Groups are dealt into `slices`, summed up inside them, and shifted by the
    rows of earlier slices. `parts` should be a stored table.
    """
    dealt = parts.withColumn("slice", F.pmod(F.xxhash64("key"), F.lit(slices)))
    earlier = Window.orderBy("alone", "slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("alone", "slice").agg(F.sum("n").alias("rows"))
    before = totals.select("alone", "slice", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("alone", "slice").orderBy(*KEY, "part").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("before") + F.coalesce("inside", F.lit(0))
    return dealt.withColumn("inside", F.sum("n").over(inside)).join(before, ["alone", "slice"]).select(*KEY, "part", "alone", at.alias("at"))


def propagate_labels(groups: DataFrame, room: list[int], rounds: int) -> tuple[DataFrame, list[int]]:
    """(KEY, piece, shard) of the groups that found a shard, and the rows that
    each shard still has room for.

    `groups` (KEY, piece, n, homes) hold their numbers of rows, in total and as
    (n, shard) per present shard. A shard takes groups in the order of a hash,
    which changes every round, in BINS portions; so only its portions' sizes
    are added up, never all its groups.
    """
    asking, settled = groups, []
    for turn in range(rounds):
        free = F.array(*map(F.lit, room))
        fits = F.filter(F.sequence(F.lit(0), F.lit(len(room) - 1)), lambda s: F.get(free, s) >= F.col("n"))
        near = F.array_max(F.filter("homes", lambda h: F.get(free, h["shard"]) >= F.col("n")))["shard"]
        dice = F.xxhash64(*KEY, "piece", F.lit(turn))
        any_ = F.get("fits", F.pmod(dice, F.greatest(F.size("fits"), F.lit(1))).cast("int"))
        wishes = asking.withColumn("fits", fits).withColumn("shard", F.coalesce(near, any_)).drop("fits")
        wishes = wishes.withColumn("bin", F.pmod(F.shiftright(dice, 16), F.lit(BINS)))
        so_far = F.sum("n").over(Window.partitionBy("shard").orderBy("bin"))
        portions = wishes.filter("shard IS NOT NULL").groupBy("shard", "bin").agg(F.sum("n").alias("n"))
        taken = portions.withColumn("so_far", so_far).filter(F.col("so_far") <= F.get(free, F.col("shard")))
        # At most BINS rows per shard.
        taken = F.broadcast(taken.select("shard", "bin", F.lit(True).alias("taken")))
        asked = materialize(wishes.join(taken, ["shard", "bin"], "left"), "shard-wishes")
        settled.append(asked.filter("taken").select(*KEY, "piece", "shard"))
        for shard, n in asked.filter("taken").groupBy("shard").agg(F.sum("n")).collect():
            room[shard] -= n
        asking = asked.filter("taken IS NULL").select(groups.columns)
        if asked.filter("taken IS NULL AND shard IS NOT NULL").isEmpty():
            break
    return reduce(DataFrame.union, settled), room


def shard_documents(
    docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text", part_rows: int = 4000, rounds: int = 12
) -> DataFrame:
    """One row per row of `docs` with its shard from 0 to `shards` - 1.

    Documents with equal texts are linked and share a shard, except for groups
    larger than a shard and those that no shard has room for at the end, usually
    fewer than one per shard; the numbers of rows in two shards differ by one at
    most (`law` is `rows`). Returns `id_col`, `size` (UTF-8 bytes of the text
    plus 8 for the id), `text_crc32`, `law`, `shard`, `slot` (position in the
    shard, from 0 without gaps) and `grown_shard`, which is null because this
    law promises nothing for another number of shards. A null text counts as
    empty. Null ids and repeated rows are placed like any other; other columns
    are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "shard-rows",
    )
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    # Groups larger than a shard are dealt into pieces of a quarter shard. There
    # are fewer of them than shards.
    large = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > max(quotas))
    large = F.broadcast(large.select(*KEY, F.ceil(F.col("rows") * 4 / max(total // shards, 1)).alias("pieces")))
    dice = F.xxhash64("id", "key")
    rows = rows.join(large, KEY, "left").withColumn("piece", F.coalesce(F.pmod(dice, F.col("pieces")), F.lit(0)))
    rows = materialize(rows.withColumn("home", F.pmod(F.shiftright(dice, 20), F.lit(shards)).cast("int")), "shard-homes")

    groups = rows.groupBy(*KEY, "piece", "pieces", "home").agg(F.count(F.lit(1)).alias("n")).groupBy(*KEY, "piece", "pieces")
    groups = groups.agg(F.sum("n").alias("n"), F.collect_list(F.struct("n", F.col("home").alias("shard"))).alias("homes"))
    groups = materialize(groups.filter("n > 1"), "shard-groups")
    first, room = propagate_labels(groups.filter("pieces IS NOT NULL").drop("pieces"), quotas, rounds)
    then, room = propagate_labels(groups.filter("pieces IS NULL").drop("pieces"), room, rounds)
    labelled = materialize(rows.join(first.union(then), [*KEY, "piece"], "left"), "shard-labels")

    # The rest stands on one line, which the shards' rooms cut.
    slices = max(1, -(-total // part_rows))
    rest = labelled.filter("shard IS NULL").withColumn("part", F.pmod(dice, F.lit(slices)))
    parts = materialize(rest.groupBy(*KEY, "part").agg(F.count(F.lit(1)).alias("n")), "shard-parts")
    alone = parts.groupBy(*KEY).agg((F.sum("n") == 1).alias("alone"))
    line = on_a_line(materialize(parts.join(alone, KEY), "shard-rest"), slices)
    inside = F.row_number().over(Window.partitionBy(*KEY, "part").orderBy("id"))
    at = F.col("at") + inside - 1
    ends = list(accumulate(room))
    place = reduce(lambda found, s: F.when(at < ends[s], s).otherwise(found), reversed(range(shards)), F.lit(None).cast("int"))
    columns = ["id", "size", "text_crc32", "key"]
    filled = rest.join(line.select(*KEY, "part", "at"), [*KEY, "part"]).select(*columns, place.alias("shard"))
    placed = materialize(labelled.filter("shard IS NOT NULL").select(*columns, "shard").union(filled), "shard-places")
    return dense_positions(placed, ["shard"], columns, "slot", part_rows).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def run_shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole document table in 24 shards of equal row counts."""
    return shard_documents(read_corpus(spark, root, "documents"))

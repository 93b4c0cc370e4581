"""Mix documents so that every source gives a target number of words.

Each document should be taken target / size-of-its-source times, which is
rarely a whole number. Pivotal rounding settles the fractions: two documents
trade words until one of them is taken a whole number of times, at random but
without changing the sum or any document's expected share. Groups of bounded
size are settled first; the one document that each leaves open moves up a tree
of groups until one remains per source.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.llm.frames import count_words, read_table
from payrisk.sources.steps import settle

WEIGHTS = (5, 2, 1)
MOST = 3
GROUP_ROWS = 2_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST) -> DataFrame:
    """source, source_size, rows and target for sizes (source, size).

    Sources in code point order, null last, weigh `weights` in turn and share
    the sum of all sizes. A target stops at `most` times its source's size; the
    excess goes to the others by weight until none is above. Sorted by the level
    at which each source stops, the common level follows from running sums, so
    no repetition is needed. The windows hold one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    totals = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    totals = totals.withColumn("level", level)
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    totals = totals.withColumn("level", F.max(open_level).over(everything))
    target = F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit"))
    return totals.select("source", "source_size", "rows", target.alias("target"))


def pivotal_rounding(size: np.ndarray, part: np.ndarray, random: np.random.Generator) -> int:
    """Settle fractions `part` of documents of these sizes in place to 0 or 1, all but one at most.

    The open document trades words with the next one until one of the two
    fractions is whole. Large documents go first, so that the one left open at
    the end is small. Returns its index, or -1.
    """
    held = -1
    chance = random.random(len(part)).tolist()
    sizes, parts = size.tolist(), part.tolist()
    for i in np.argsort(-size, kind="stable").tolist():
        if not 0 < parts[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        up = min((1 - parts[held]) * sizes[held], parts[i] * sizes[i])
        down = min(parts[held] * sizes[held], (1 - parts[i]) * sizes[i])
        words = up if chance[i] * (up + down) < down else -down
        for k, change in ((held, words), (i, -words)):
            moved = parts[k] + change / sizes[k]
            parts[k] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        still = [k for k in (held, i) if 0 < parts[k] < 1]
        held = still[0] if still else -1
    part[:] = parts
    return held


ITEM = "key1 long, key2 long, place long, bucket long, size double, part double, open boolean"


def _settle_groups(seed: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key1", "ascending"), ("key2", "ascending")])
        size, part = table["size"].to_numpy(), table["part"].to_numpy().copy()
        marks = [int(table[c][0].as_py()) & 0xFFFFFFFF for c in ("place", "bucket")]
        random = np.random.default_rng([seed, *marks])
        rest = pivotal_rounding(size, part, random)
        if rest >= 0 and last:
            part[rest], rest = float(random.random() < part[rest]), -1
        is_open = np.zeros(len(part), bool)
        if rest >= 0:
            is_open[rest] = True
        return table.set_column(5, "part", pa.array(part)).set_column(6, "open", pa.array(is_open))

    return run


def copies_of_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """docs plus size, source_size, target and copies: how often the mix takes each document.

    size is the number of words, 0 for a null text. Rows that agree in doc_id,
    source and text are rounded together and get the same copies. The columns
    replace columns of the same names. The same rows and seed give the same mix.
    """
    mix = _with_copies(docs.drop("size", "source_size", "target", "copies"), seed)
    return mix.select("row.*", *MIX_COLUMNS)


MIX_COLUMNS = ["size", "source_size", "target", "copies"]


def _with_copies(docs: DataFrame, seed: int) -> DataFrame:
    """row (a struct of all columns of docs) and the four columns of the mix."""
    text, source = docs["text"].cast("string"), docs["source"].cast("string")
    keys = [F.xxhash64(docs["doc_id"], text).alias("key1"), F.xxhash64(F.lit(seed), source.isNull(), source, text, docs["doc_id"]).alias("key2")]
    rows = settle(docs.select(*keys, source.alias("source"), count_words(text).alias("size")))
    targets = settle(source_targets(rows).withColumn("place", F.xxhash64(F.col("source").isNull(), "source")))

    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(MOST)))).otherwise(F.lit(0.0))
    items = rows.groupBy("key1", "key2", "source").agg(F.sum("size").cast("double").alias("size"))
    items = items.join(F.broadcast(targets) if targets.count() <= 10_000 else targets, items["source"].eqNullSafe(targets["source"]))
    groups = F.ceil(F.col("rows") / GROUP_ROWS)
    items = items.select(
        "key1", "key2", "place", F.pmod(F.col("key2"), groups).alias("bucket"), "size",
        F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(F.lit(0.0)).alias("part"), F.lit(False).alias("open"),
    )
    width = targets.agg(F.max(F.ceil(F.col("rows") / GROUP_ROWS))).first()[0] or 1
    settled = []
    for level in range(64):
        done = settle(items.groupBy("place", "bucket").applyInArrow(_settle_groups(seed + level, width == 1), ITEM))
        settled.append(done.where("not open"))
        if width == 1:
            break
        items = done.where("open").withColumn("bucket", F.floor(F.col("bucket") / GROUP_ROWS))
        width = -(-width // GROUP_ROWS)
    choice = settled[0]
    for more in settled[1:]:
        choice = choice.union(more)
    choice = choice.select("key1", "key2", "part")

    marked = docs.select(F.struct(*map(docs.__getitem__, docs.columns)).alias("row"), *keys, source.alias("source"), count_words(text).alias("size"))
    joined = marked.join(choice, ["key1", "key2"], "left")
    joined = joined.join(F.broadcast(targets) if targets.count() <= 10_000 else targets, joined["source"].eqNullSafe(targets["source"]), "left")
    copies = (F.floor(rate) + F.coalesce("part", F.lit(0.0))).cast("long")
    return joined.select("row", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents that the mix takes, with all their columns and the number of copies.

    The number replaces a column `copies`. A null text has no words and is never
    taken; repeated rows are taken equally often.
    """
    taken = _with_copies(docs, seed).where("copies > 0 and size > 0")
    own = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "copies"]
    return taken.select(*own, "copies")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its size, its source's size and target, and the words the mix takes of it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mix = copies_of_documents(docs)
    return mix.select(F.col("doc_id").cast("long"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

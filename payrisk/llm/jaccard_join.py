"""Groups of near-duplicate documents by an exact Jaccard join on word n-grams.

Two documents link when their sets of word n-grams overlap enough. Any pair
that does must share an n-gram among the few that come first in each set, under
one order of all n-grams that puts the rarest first. Only those prefixes are
joined; lengths, positions and the spread of the whole sets rule out most of
the pairs that meet, and each remaining pair is compared once on its full sets.

Groups of near copies are not expanded into all pairs. Each shared n-gram first
links its documents to one hub; only documents that this leaves in different
groups are compared further. Every link between groups is still found, so the
components are those of the complete set of links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import text_arrays as ta
from payrisk.llm.frames import ids_and_texts, read_table, spare_name
from payrisk.llm.table_sums import SCHEMA, blocks_of, total_table
from payrisk.operators.components import connected_components
from payrisk.sources.steps import settle, spread

COUNTERS = 1 << 20
REPEATED = 1 << 20
GRAM_SHIFT = np.uint64(24)
SPREAD = 64


def _texts(part: ta.Slice, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text of a slice: its words' hashes and its n-grams' hashes, in text order."""
    found = ta.words(part)
    codes = ta.word_hashes(part, found)
    grams = ta.gram_hashes(codes, n)
    for a, b in zip(found.cuts[:-1].tolist(), found.cuts[1:].tolist()):
        yield codes[a:b], grams[a : b - n + 1] if b - a >= n else ta.gram_hashes(codes[a:b], max(1, b - a))


def _sets(column: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for part in ta.slices(column, lower=True):
        yield from _texts(part, n)


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


@dataclass
class Frequencies:
    """What orders n-grams from rare to frequent: logarithms of frequencies, small enough for every task."""

    words: np.ndarray
    repeated: np.ndarray
    times: np.ndarray

    def of(self, words: np.ndarray, grams: np.ndarray, n: int) -> np.ndarray:
        """By chance, from a text's words, or as counted where an n-gram is known to repeat."""
        by_word = self.words[_slots(words)]
        often = np.zeros(len(grams), np.float32)
        for j in range(min(n, len(words))):
            often += by_word[j : j + len(grams)]
        if len(self.repeated):
            codes = (grams >> GRAM_SHIFT).view(np.int64)
            at = np.minimum(np.searchsorted(self.repeated, codes), len(self.repeated) - 1)
            often = np.where(self.repeated[at] == codes, np.maximum(often, self.times[at]), often)
        return often


def word_frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """Logarithms by word hash, over all documents; those of an n-gram's words add up to its frequency by chance."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for part in ta.slices(batch.column(0), lower=True):
                np.add.at(totals, _slots(ta.word_hashes(part, ta.words(part))), 1)
        yield from blocks_of(totals)

    totals = total_table(docs.select("text").mapInArrow(count, SCHEMA), (COUNTERS,))
    words = max(totals.sum(), 2)
    return (np.log2(np.maximum(totals, 1) / words) + np.log2(words) / n).astype(np.float32)


def repeated_grams(docs: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes, in rising order, and logarithms of the counts of the most frequent n-grams over all documents.

    All n-grams are counted. At most REPEATED of them are returned: those that
    occur at least 2^k times, for the smallest k that leaves few enough.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch.column(0), lower=True):
                codes = np.sort(np.concatenate([grams for _, grams in _texts(part, n)]) >> GRAM_SHIFT)
                if len(codes):
                    cuts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1], [True])))
                    yield pa.RecordBatch.from_arrays([pa.array(codes[cuts[:-1]].view(np.int64)), pa.array(np.diff(cuts))], names=["code", "times"])

    counts = docs.select("text").mapInArrow(count, "code long, times long").groupBy("code").agg(F.sum("times").alias("times"))
    counts = settle(counts.where(F.col("times") >= 4).withColumn("power", F.floor(F.log2("times"))))
    sizes = {row["power"]: row["count"] for row in counts.groupBy("power").count().collect()}
    least, total = max(sizes, default=0) + 1, 0
    while sizes.get(least - 1, 0) + total <= REPEATED and least > 2:
        least -= 1
        total += sizes.get(least, 0)
    found = counts.where(F.col("power") >= least).select("code", "times").toArrow()
    codes, times = (found[c].to_numpy() for c in ("code", "times"))
    order = np.argsort(codes)
    return codes[order], np.log2(np.maximum(times[order], 1)).astype(np.float32)


def frequencies(docs: DataFrame, n: int) -> Frequencies:
    """Frequencies over all documents. Colliding hashes only blur the order; the join is right under any."""
    return Frequencies(word_frequencies(docs, n), *repeated_grams(docs, n))


def _order_keys(words: np.ndarray, grams: np.ndarray, n: int, known: Frequencies) -> np.ndarray:
    """Keys of the distinct n-grams, rarest first: the top 11 bits hold the logarithm of an n-gram's frequency."""
    often = np.clip((known.of(words, grams, n) + 64) * 16, 0, 2047).astype(np.uint64)
    return ta.distinct((often << np.uint64(53)) | (grams >> np.uint64(11)))


SUMMARY = "doc_id long, n_shingles long, sum1 long, sum2 long, prefix array<long>, spread binary"


def summarise(docs: DataFrame, n: int, percent: int, known: Frequencies) -> DataFrame:
    """Per row: set size, two hashes of the whole set, its rarest-first prefix and the sizes of 64 parts of the set."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sum1, sum2, prefixes, spreads = [], [], [], [], []
            for words, grams in _sets(batch.column(1), n):
                keys = _order_keys(words, grams, n, shared.value)
                size = len(keys)
                sizes.append(size)
                sum1.append(ta.mix(keys).sum(dtype=np.uint64))
                sum2.append(ta.mix(keys ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                prefixes.append(keys[: size - -(-percent * size // 100) + 1].view(np.int64) if size else keys.view(np.int64))
                parts = np.bincount((keys & np.uint64(SPREAD - 1)).astype(np.int64), minlength=SPREAD)
                spreads.append(np.minimum(parts, 65535).astype(np.uint16).tobytes())
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(sum1, np.uint64).view(np.int64)),
                    pa.array(np.array(sum2, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                    pa.array(spreads, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "sum1", "sum2", "prefix", "spread"],
            )

    return docs.mapInArrow(run, SUMMARY)


def _needed(percent: int, n1: Column, n2: Column) -> Column:
    """The overlap that two sets of these sizes need to link."""
    return F.ceil(F.lit(percent) * (n1 + n2) / F.lit(100 + percent))


def _may_link(percent: int, n1: Column, pos1: Column, n2: Column, pos2: Column) -> Column:
    """Length filter, and position filter for the first n-gram that two sets share."""
    return (F.least(n1, n2) * 100 >= F.greatest(n1, n2) * percent) & (F.least(n1 - pos1, n2 - pos2) >= _needed(percent, n1, n2))


def _similar_spread(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose sets differ too much in the sizes of their parts to link (suffix filter)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, SPREAD).astype(np.int64) for i in (2, 3))
            total = batch.column(4).to_numpy()
            apart = total - 2 * -(-percent * total // (100 + percent))
            keep = np.abs(x - y).sum(axis=1) <= apart
            yield batch.select([0, 1]).filter(pa.array(keep))

    left = sets.select(F.col("doc_id").alias("a"), F.col("spread").alias("x"), F.col("n_shingles").alias("n1"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("spread").alias("y"), F.col("n_shingles").alias("n2"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y", (F.col("n1") + F.col("n2")).alias("total"))
    return both.mapInArrow(run, "a long, b long").distinct()


def verify(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of doc_ids whose full n-gram sets overlap enough."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ta.distinct(grams).tobytes() for _, grams in _sets(batch.column(1), n)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.large_binary()).cast(pa.binary())], names=["doc_id", "codes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = np.sort(np.concatenate((x, y)))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    wanted = spread(settle(wanted))
    sets = docs.join(wanted, "doc_id", "left_semi").mapInArrow(full_sets, "doc_id long, codes binary")
    left = sets.select(F.col("doc_id").alias("a"), F.col("codes").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("codes").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per row of docs: doc_id, n_shingles (size of its set of word n-grams) and component_id.

    Two documents link when 100 * intersection >= percent * union of their
    sets. component_id is the smallest doc_id that can be reached by links, the
    document itself included. A text with fewer than n words has one shingle,
    its whole word sequence; a null text or one without words has none and
    links with nothing. Rows that share a doc_id count as one document; a row
    without doc_id links with nothing and gets a null component_id.
    """
    docs = ids_and_texts(docs)
    rows = settle(summarise(docs, n, percent, frequencies(docs, n)))

    known = rows.where("doc_id is not null and n_shingles > 0")
    same = ["sum1", "sum2", "n_shingles"]
    classes = settle(known.groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.first("prefix").alias("prefix"), F.first("spread").alias("spread")))

    entries = classes.select("doc_id", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("pos", "token"))
    # Most n-grams occur once; only the others go on to the shuffles with whole rows.
    common = entries.groupBy("token").agg(F.count("*").alias("many")).where("many > 1").select("token")
    entries = settle(entries.join(spread(settle(common)), "token", "left_semi"))
    hubs = entries.groupBy("token").agg(F.min(F.struct("pos", "n", "doc_id")).alias("hub"))
    shared = settle(entries.join(hubs, "token"))
    near = _may_link(percent, F.col("n"), F.col("pos"), F.col("hub.n"), F.col("hub.pos"))
    first = shared.where(near & (F.col("doc_id") != F.col("hub.doc_id")))
    first = first.select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).distinct()
    tried = settle(_similar_spread(first, classes, percent))
    links = settle(verify(tried, docs, n, percent))

    groups = connected_components(links)
    label = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("part", F.coalesce("component", "doc_id"))
    hubs = groups.select(F.col("node").alias("hub_id"), F.col("component").alias("hub_part"))
    label = label.select("token", "doc_id", "n", "pos", "part", F.col("hub.doc_id").alias("hub_id")).join(hubs, "hub_id", "left")
    label = settle(label.withColumn("hub_part", F.coalesce("hub_part", "hub_id")))
    x = label.where("part != hub_part").select("token", *(F.col(c).alias(f"{c}1") for c in ("doc_id", "n", "pos", "part")))
    y = label.select("token", *(F.col(c).alias(f"{c}2") for c in ("doc_id", "n", "pos", "part")))
    near = _may_link(percent, F.col("n1"), F.col("pos1"), F.col("n2"), F.col("pos2"))
    rest = x.join(y, "token").where((F.col("part1") != F.col("part2")) & near)
    rest = rest.select(F.least("doc_id1", "doc_id2").alias("a"), F.greatest("doc_id1", "doc_id2").alias("b")).distinct()
    rest = settle(_similar_spread(rest.join(tried, ["a", "b"], "left_anti"), classes, percent))
    more = verify(rest, docs, n, percent)

    copies = known.join(classes.select(*same, F.col("doc_id").alias("b")), same).select(F.col("doc_id").alias("a"), "b").where("a != b")
    groups = connected_components(links.union(more).union(copies)).withColumnRenamed("node", "doc_id")
    out = rows.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near-duplicates: that of its smallest doc_id.

    Rows that share a doc_id count as one document, of which the text with the
    smallest hash stays. Rows without doc_id count as one document if their
    texts are equal; they stay only if no row with a doc_id is in their group.
    Documents whose text is null or without words are in no group and stay.
    """
    key, code, row = (spare_name(docs, f"_{x}") for x in ("key", "code", "row"))
    hashed = F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit("")))
    unnamed = F.lit(1 << 62) + F.shiftrightunsigned(hashed, 2)
    keyed = docs.withColumn(code, hashed).withColumn(key, F.coalesce(docs["doc_id"].cast("long"), unnamed))
    groups = near_duplicate_groups(keyed.select(F.col(key).alias("doc_id"), docs["text"]), n, percent)
    gone = groups.where("component_id != doc_id").select(F.col("doc_id").alias("gone_id")).distinct()
    kept = keyed.join(gone, F.col(key) == gone["gone_id"], "left_anti")
    # Few keys occur more than once; only their rows are brought together.
    repeated = spread(settle(keyed.groupBy(key).agg(F.count("*").alias(row)).where(F.col(row) > 1).select(key)))
    one = F.min_by(F.struct(*map(F.col, docs.columns)), F.col(code)).alias(row)
    merged = kept.join(repeated, key, "left_semi").groupBy(key).agg(one).select(f"{row}.*")
    return kept.join(repeated, key, "left_anti").select(*docs.columns).unionByName(merged)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are at least 85% alike."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), n=4, percent=85)

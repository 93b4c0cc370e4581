"""Remove every byte that lies in a long string seen earlier in the corpus.

Suffixes are indexed at anchors: of all 40-byte strings inside a 100-byte
string, the one with the smallest hash marks its anchor, so equal strings have
equal anchors wherever they stand, and one suffix in about thirty is enough.
All strings with one anchor form a run. Hashed anchors take the place of suffix
order: a suffix array over every byte would need several times the text's size.
Each shard of the index takes its anchors in document order. Every batch is
sorted by the anchors' 64-bit hashes and looked up in the sorted hashes of
earlier batches; arrays of like size are merged, so there are never more than a
logarithmic number of them.

A run that equals the only earlier run of its anchor goes as a whole. Where an
anchor stands in different surroundings, the strings of its runs are looked up
one by one in the same kind of index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import text_arrays as ta
from payrisk.llm.frames import read_table
from payrisk.sources.steps import BROADCAST_ROWS, settle, spread

LENGTH = 100
ANCHOR = 40
REMEMBERED = 1 << 22
LAST_ID = (1 << 63) - 1
# A place packs 20 bits that tell texts with one doc_id apart, 36 bits of start and 7 bits of length.
START_BITS, SIZE_BITS = 36, 7


class SuffixLevels:
    """Sorted arrays of (code, run, doc, place, mixed), at most a logarithmic number of them."""

    def __init__(self) -> None:
        self.levels: list[list[np.ndarray]] = []

    def size(self) -> int:
        return sum(len(columns[0]) for columns in self.levels)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Level and index of each code, level -1 if it is new."""
        level, index = np.full(len(codes), -1), np.zeros(len(codes), np.int64)
        for number, columns in enumerate(self.levels):
            at = np.minimum(np.searchsorted(columns[0], codes), len(columns[0]) - 1)
            hit = columns[0][at] == codes
            level[hit], index[hit] = number, at[hit]
        return level, index

    def add(self, columns: list[np.ndarray]) -> None:
        """Add a batch sorted by code, then merge levels until each is over twice as large as the next."""
        if not len(columns[0]):
            return
        self.levels.append(columns)
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            small, large = self.levels.pop(), self.levels.pop()
            order = np.argsort(np.concatenate((large[0], small[0])), kind="stable")
            self.levels.append([np.concatenate(pair)[order] for pair in zip(large, small)])


FOUND = "doc long, place long, whole boolean"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (code, run, doc, place) in document order to repeats: whole, or to be looked up string by string."""
    index, contents = SuffixLevels(), SuffixLevels()
    last = (None, None)
    for batch in batches:
        code, run, doc, place = (batch.column(i).to_numpy() for i in range(4))
        if not len(code):
            continue
        # Repeated rows of one document stand next to each other and count once.
        own = np.concatenate(([(doc[0], place[0]) != last], (doc[1:] != doc[:-1]) | (place[1:] != place[:-1])))
        last = (doc[-1], place[-1])
        code, run, doc, place = code[own], run[own], doc[own], place[own]
        order = np.argsort(code, kind="stable")
        code, run, doc, place = code[order], run[order], doc[order], place[order]
        begins = np.flatnonzero(np.concatenate(([True], code[1:] != code[:-1]))) if len(code) else np.zeros(0, np.int64)
        group = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(code))))
        level, at = index.find(code[begins])
        fresh = level < 0
        # What each group is compared with: the indexed suffix, or the group's own first.
        known = [c[begins].copy() for c in (run, doc, place)] + [np.zeros(len(begins), bool)]
        for number, columns in enumerate(index.levels):
            own = level == number
            for target, column in zip(known, columns[1:]):
                target[own] = column[at[own]]
        same = run == known[0][group]
        mixed = known[3] | (np.bincount(group, ~same, minlength=len(begins)) > 0)
        newly = mixed & ~known[3]
        for number, columns in enumerate(index.levels):
            columns[4][at[(level == number) & newly]] = True
        first = np.zeros(len(code), bool)
        first[begins[fresh]] = True
        whole = same & ~first
        apart = np.flatnonzero(~same)
        if len(apart):
            # Runs in other surroundings may equal each other; what is not remembered is looked up by its strings.
            _, firsts = np.unique(run[apart], return_index=True)
            again = contents.find(run[apart])[0] >= 0
            fresh_runs = firsts[~again[firsts]]
            if contents.size() < REMEMBERED:
                contents.add([run[apart[fresh_runs]]])
                again |= ~np.isin(np.arange(len(apart)), firsts)
            whole[apart[again]] = True
            apart = apart[~again]
        docs = np.concatenate((doc[whole], doc[apart], known[1][newly]))
        places = np.concatenate((place[whole], place[apart], known[2][newly]))
        flags = np.arange(len(docs)) < whole.sum()
        yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(places), pa.array(flags)], names=["doc", "place", "whole"])
        index.add([code[begins[fresh]], run[begins[fresh]], doc[begins[fresh]], place[begins[fresh]], mixed[fresh]])


def _runs(part: ta.Slice) -> tuple[np.ndarray, ...]:
    """Text, start, size, anchor hash and content hash of every run of a slice, and the running hash of its bytes."""
    running = ta.prefix_hashes(part.data)
    starts = len(part.data) - LENGTH + 1
    if starts < 1:
        return (*(np.zeros(0, np.int64) for _ in range(3)), *(np.zeros(0, np.uint64) for _ in range(2)), running)
    at = np.arange(len(part.data) - ANCHOR + 1)
    codes = ta.span_hashes(running, at, at + ANCHOR)
    span = LENGTH - ANCHOR + 1
    bits = np.uint64(max(21, int(len(at)).bit_length()))
    ranked = (codes >> bits << bits) | at.astype(np.uint64)
    padded = np.full(-(-len(ranked) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, span)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:starts]
    before = np.minimum.accumulate(blocks, axis=1).ravel()[span - 1 : span - 1 + starts]
    anchor = (np.minimum(after, before) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))
    inside = text[:starts] == text[LENGTH - 1 :]
    change = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:starts] != text[: starts - 1]) | (inside[1:] != inside[:-1])))
    start = np.flatnonzero(change)
    end = np.append(start[1:], starts)
    start, end = start[inside[start]], end[inside[start]]
    anchor = anchor[start]
    content = ta.mix(ta.span_hashes(running, start, end + LENGTH - 1) + (anchor - start).astype(np.uint64))
    return text[start], start - part.bounds[text[start]], end - start, codes[anchor], content, running


def _pack(tie: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    return (tie << (START_BITS + SIZE_BITS)) | (start << SIZE_BITS) | size


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, tie = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for part in ta.slices(batch.column(2)):
            text, start, size, code, content, _ = _runs(part)
            text = text + part.first
            columns = [code.view(np.int64), content.view(np.int64), doc[text], _pack(tie[text], start, size)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["code", "run", "doc", "place"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single 100-byte strings of the listed runs of each text, as suffixes with runs of one string."""
    for batch in batches:
        for row in range(batch.num_rows):
            part = next(ta.slices(batch.column(2).slice(row, 1), limit=1 << 62))
            runs = np.sort(batch.column(3)[row].values.to_numpy())
            start = runs >> SIZE_BITS & ((1 << START_BITS) - 1)
            size = runs & ((1 << SIZE_BITS) - 1)
            at = np.repeat(start - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())
            code = ta.span_hashes(ta.prefix_hashes(part.data), at, at + LENGTH).view(np.int64)
            doc, tie = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
            columns = [code, np.zeros(len(at), np.int64), np.full(len(at), doc), _pack(np.int64(tie), at, np.int64(1))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["code", "run", "doc", "place"])


def _in_order(suffixes: DataFrame) -> DataFrame:
    """Shards by code, each in document order, scanned for repeats."""
    return suffixes.repartition("code").sortWithinPartitions("doc", "place").mapInArrow(_scan, FOUND)


def _tie(place: Column) -> Column:
    return F.shiftright(place, START_BITS + SIZE_BITS)


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, copy, places in zip(*(batch.column(i) for i in range(4))):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            gone = np.zeros(len(data) + 1, np.int64)
            if copy.as_py() and len(data) >= LENGTH:
                gone[0], gone[-1] = 1, -1
            elif places.is_valid:
                runs = places.values.to_numpy()
                start = runs >> SIZE_BITS & ((1 << START_BITS) - 1)
                np.add.at(gone, start, 1)
                np.add.at(gone, start + (runs & ((1 << SIZE_BITS) - 1)) + LENGTH - 1, -1)
            cut = np.cumsum(gone[:-1]) > 0
            kept = data[~cut].tobytes()
            spans = int(np.count_nonzero(cut[1:] & ~cut[:-1])) + int(len(cut) > 0 and cut[0])
            rows.append((doc_id.as_py(), len(data), int(cut.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        if rows:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the remaining UTF-8 bytes).

    A byte goes if a 100-byte string that covers it also starts earlier: in a
    smaller doc_id, or earlier in the same text. Strings are judged on the
    input. Null doc_ids come last; texts with one doc_id follow each other in
    the order of a hash. A row equal to another in doc_id and text gets the
    same result. A null text counts as empty. Later copies of a whole text are
    known by digest and go without being indexed.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    tie = F.xxhash64(text).bitwiseAND((1 << 20) - 1)
    doc = F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST_ID))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), doc.alias("doc"), tie.alias("tie"), F.md5(text.cast("binary")).alias("digest"), text.alias("text"))
    copies = rows.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    later = settle(rows.select("doc", "digest").join(copies, "digest").where("doc > first").select("doc", "digest").distinct())
    rows = rows.join(spread(later).withColumn("copy", F.lit(True)), ["doc", "digest"], "left")

    texts = rows.where("copy is null").select("doc", "tie", "text")
    found = settle(_in_order(texts.mapInArrow(_suffixes, "code long, run long, doc long, place long")))
    unclear = found.where("not whole").groupBy("doc", _tie(F.col("place")).alias("tie")).agg(F.collect_set("place").alias("places"))
    unclear = spread(settle(unclear), "size(places)", 4 * BROADCAST_ROWS)
    strings = texts.join(unclear, ["doc", "tie"]).mapInArrow(_strings, "code long, run long, doc long, place long")
    gone = found.where("whole").select("doc", "place").union(_in_order(strings).select("doc", "place"))
    gone = gone.groupBy("doc", _tie(F.col("place")).alias("tie")).agg(F.collect_list("place").alias("places"))
    gone = spread(settle(gone), "size(places)", 4 * BROADCAST_ROWS)
    return rows.join(gone, ["doc", "tie"], "left").select("doc_id", "text", "copy", "places").mapInArrow(_cut, KEPT)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    return without_repeated_strings(read_table(spark, tables_dir, "documents")).drop("kept")

"""Find benchmark items in documents, re-parameterised ones included.

Numbers, names and units are replaced by typed placeholders. Windows of the
resulting templates are joined by hash; a window counts if each of its values is
the item's own or the one that mostly stands for it in that copy. Windows of the
plain words, whatever their case, are joined in the same way, so that copies in
capitals or small letters and items made of numbers or names are found too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import text_arrays as ta
from payrisk.llm.frames import read_table

WINDOW = 8
MIN_SHARE = 0.5
FILTER_BITS = 1 << 24

# Units of measure and money that may follow a number.
UNITS = (
    "% percent mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons ounce ounces "
    "pound pounds ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month "
    "months year years cent cents dollar dollars euro euros usd eur gbp degree degrees mph"
).split()

NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))


def _table(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


_DIGIT = _table(b"0123456789")
_EDGE, _STOP = _table(b".,;:!?\"'()[]"), _table(b".!?:")


# Which code points below 65,536 are capitals, in any script.
_CAPITAL = np.array([chr(c) != chr(c).lower() for c in range(1 << 16)])


def _capitalised(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which of the words that begin at these bytes of UTF-8 text begin with a capital."""
    first, second, third = (data[np.minimum(start + i, len(data) - 1)].astype(np.int64) for i in range(3))
    two, three = (first & 0x1F) << 6 | second & 0x3F, (first & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    return _CAPITAL[np.select([first < 0x80, first < 0xE0, first < 0xF0], [first, two, three], 0)]


def _trimmed(part: ta.Slice, found: ta.Words) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends without the punctuation around it."""
    start, end = found.start.copy(), found.end.copy()
    for _ in range(2):
        end -= (end - start > 1) & _EDGE[part.data[end - 1]]
        start += (end - start > 1) & _EDGE[part.data[start]]
    return start, end


def plain_words(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text: the hashes of its words in lower case, without the punctuation at both ends."""
    for part in ta.slices(pc.utf8_lower(column)):
        found = ta.words(part)
        codes = ta.span_hashes(ta.prefix_hashes(part.data), *_trimmed(part, found))
        yield from (codes[a:b] for a, b in zip(found.cuts[:-1], found.cuts[1:]))


def _hash_words(texts: list[str]) -> np.ndarray:
    part = next(ta.slices(pa.array(texts), limit=1 << 62))
    return ta.word_hashes(part, ta.words(part))


def templates(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text: its tokens (word hashes or placeholders), and the hashes of the words they stand for.

    Words lose their case and the punctuation at both ends. A word with a digit
    is a number; a word with a capital of any script that does not begin a sentence is a name; a
    unit counts after a number only. Neighbouring names are one placeholder.
    """
    units = np.sort(_hash_words([" ".join(UNITS)]))
    for part in ta.slices(column):
        found = ta.words(part)
        if not len(found.start):
            yield from ((np.zeros(0, np.uint64), np.zeros(0, np.uint64)) for _ in range(part.first, part.last))
            continue
        start, end = _trimmed(part, found)
        running = ta.prefix_hashes(ta.lower_bytes(part.data))
        codes = ta.span_hashes(running, start, end)
        digits = np.concatenate(([0], np.cumsum(_DIGIT[part.data])))
        breaks = np.concatenate(([0], np.cumsum(part.data == 10)))
        number = digits[end] > digits[start]
        inside = np.zeros(len(start), bool)
        inside[1:] = ~_STOP[part.data[found.end[:-1] - 1]] & (breaks[found.start[1:]] == breaks[found.start[:-1]])
        inside[found.cuts[:-1][found.cuts[:-1] < len(start)]] = False
        name = inside & ~number & _capitalised(part.data, start)
        unit = np.zeros(len(start), bool)
        unit[1:] = number[:-1] & inside[1:] & (units[np.minimum(np.searchsorted(units, codes[1:]), len(units) - 1)] == codes[1:])
        tokens = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, codes)))
        keep = np.ones(len(start), bool)
        keep[1:] = ~(name[1:] & name[:-1] & inside[1:])
        for a, b in zip(found.cuts[:-1], found.cuts[1:]):
            kept = keep[a:b]
            yield tokens[a:b][kept], codes[a:b][kept]


def _template_windows(tokens: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows, and which have at least half of their tokens, and half a full window, literal."""
    filled = np.concatenate(([0], np.cumsum(tokens <= UNIT)))
    held = filled[length:] - filled[:-length]
    return ta.gram_hashes(tokens, length), (2 * held <= length) & (2 * (length - held) >= WINDOW)


def _windows(texts: DataFrame, key: str, known: tuple[np.ndarray, list[int], list[int]] | None = None) -> DataFrame:
    """(key columns, window, length, at, slots): hashed windows of the templates and of the plain words.

    slots are the hashes of the words replaced in a template window. Windows of
    plain words have no slots and no place, and each is listed once per text. A
    text shorter than a window is one window. With known (a bit table, and the
    lengths of template and plain windows), windows of those lengths are
    returned if their bit is set.
    """
    shared = None if known is None else texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, template_lengths, plain_lengths = (None, None, None) if shared is None else shared.value

        def likely(windows: np.ndarray) -> np.ndarray:
            return np.ones(len(windows), bool) if bits is None else bits[(windows % np.uint64(FILTER_BITS)).astype(np.int64)]

        for batch in batches:
            rows, hashes, sizes, places, slots = [], [], [], [], []
            column = batch.column(batch.num_columns - 1)
            for row, ((tokens, codes), plain) in enumerate(zip(templates(column), plain_words(column))):
                for length in template_lengths if bits is not None else [min(len(tokens), WINDOW)]:
                    if not 0 < length <= len(tokens):
                        continue
                    windows, good = _template_windows(tokens, length)
                    held = tokens <= UNIT
                    for i in np.flatnonzero(good & likely(windows)).tolist():
                        rows.append(row)
                        hashes.append(windows[i])
                        sizes.append(length)
                        places.append(i)
                        slots.append(codes[i : i + length][held[i : i + length]].view(np.int64).tolist())
                for length in plain_lengths if bits is not None else [min(len(plain), WINDOW)]:
                    if not 0 < length <= len(plain):
                        continue
                    # Inverted, so that they never meet the windows of templates.
                    windows = ~ta.gram_hashes(plain, length)
                    windows = ta.distinct(windows[likely(windows)])
                    rows += [row] * len(windows)
                    hashes += windows.tolist()
                    sizes += [length] * len(windows)
                    places += [None] * len(windows)
                    slots += [None] * len(windows)
            if rows:
                keys = pa.Table.from_batches([batch]).take(pa.array(rows, pa.int64())).drop_columns(["text"]).combine_chunks()
                new = [
                    pa.array(np.array(hashes, np.uint64).view(np.int64)),
                    pa.array(sizes, pa.int32()),
                    pa.array(places, pa.int64()),
                    pa.array(slots, pa.list_(pa.int64())),
                ]
                columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in keys.columns]
                yield pa.RecordBatch.from_arrays([*columns, *new], names=[*keys.column_names, "window", "length", "at", "slots"])

    return texts.mapInArrow(run, f"{key}, window long, length int, at long, slots array<long>")


def _row_key(docs: DataFrame) -> list:
    text = docs["text"].cast("string")
    return [docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(docs["doc_id"], text).alias("key")]


def _fitting(placed: Column) -> Column:
    """The windows of one placing whose values agree with it, each with whether values were changed.

    placed has structs of window and pairs (mine: the item's value, theirs: the
    document's). A value fits if it is unchanged or the item value's most
    frequent replacement; several values of the item may become the same one.
    """

    def agreed(pairs: Column) -> Column:
        def counted(kind: Column) -> Column:
            return F.struct(kind["mine"].alias("mine"), F.size(F.filter(pairs, lambda p: p == kind)).alias("times"), kind["theirs"].alias("theirs"))

        def usual(kinds: Column) -> Column:
            return F.filter(kinds, lambda k: ~F.exists(kinds, lambda o: (o["mine"] == k["mine"]) & (o > k)))

        kinds = F.transform(F.array_distinct(pairs), counted)
        return F.transform(_bound(kinds, usual), lambda k: F.struct(k["mine"].alias("mine"), k["theirs"].alias("theirs")))

    def changed(pairs: Column) -> Column:
        return F.filter(pairs, lambda p: p["mine"] != p["theirs"])

    def kept(usual: Column) -> Column:
        fits = F.filter(placed, lambda w: F.forall(changed(w["pairs"]), lambda p: F.array_contains(usual, p)))
        return F.transform(fits, lambda w: F.struct(w["window"].alias("window"), (F.size(changed(w["pairs"])) > 0).alias("changed")))

    return _bound(_bound(changed(F.flatten(placed["pairs"])), agreed), kept)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once; a plain expression is computed again for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """doc_id, key, item_id, share (of the item's windows found), changed_values (another number, name or unit stands in its fullest copy).

    A pair is listed when at least min_share of the item's template windows, with
    values that agree within one copy, or of its windows of plain words occur in
    the document; share is the greater of the two. An item shorter than a window
    is found as a whole. Null texts, items without words and rows without item_id
    are never found. key tells rows with one doc_id apart. A fixed-size bit table
    of the items' windows spares the shuffle almost all windows of the documents;
    the join itself decides.
    """
    items = benchmark.select(benchmark["item_id"].cast("long").alias("item_id"), benchmark["text"].cast("string").alias("text"))
    items = items.where("item_id is not null and text is not null").distinct()
    items = _windows(items, "item_id long").withColumnsRenamed({"slots": "item_slots", "at": "item_at"})
    plain = F.col("item_at").isNull().alias("plain")
    bits = np.zeros(FILTER_BITS, bool)
    for row in items.select(F.pmod(F.col("window"), F.lit(FILTER_BITS)).alias("bit")).distinct().toLocalIterator():
        bits[row["bit"]] = True
    lengths = sorted((r["length"], r["plain"]) for r in items.select("length", plain).distinct().collect())
    known = (bits, [n for n, is_plain in lengths if not is_plain], [n for n, is_plain in lengths if is_plain])
    items = items.drop("length")
    sizes = items.groupBy("item_id", plain).agg(F.count_distinct("window").alias("windows"))
    texts = docs.select(*_row_key(docs), docs["text"].cast("string").alias("text")).where("text is not null")
    found = _windows(texts, "doc_id long, key long", known).drop("length").join(items, "window")
    values = F.zip_with("item_slots", "slots", lambda x, y: F.struct(x.alias("mine"), y.alias("theirs")))
    values = F.coalesce(values, F.array().cast("array<struct<mine:bigint,theirs:bigint>>"))
    # One placing of the item in the document is one distance between their window positions.
    placing = found.groupBy("doc_id", "key", "item_id", plain, (F.col("at") - F.col("item_at")).alias("shift"))
    found = placing.agg(F.collect_set(F.struct("window", values.alias("pairs"))).alias("placed"))
    found = found.select("doc_id", "key", "item_id", "plain", _fitting(F.col("placed")).alias("fitting"))
    best = F.max(F.struct(F.size("fitting"), F.forall("fitting", lambda w: ~w["changed"]).alias("same")))
    found = found.groupBy("doc_id", "key", "item_id", "plain").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("fitting.window")))).alias("seen"), best["same"].alias("same")
    )
    share = (F.col("seen") / F.col("windows")).alias("share")
    found = found.join(sizes, ["item_id", "plain"]).select("doc_id", "key", "item_id", share, "same")
    # Of equal shares the unchanged copy is named.
    found = found.groupBy("doc_id", "key", "item_id").agg(F.max(F.struct("share", "same")).alias("best")).where(F.col("best.share") >= min_share)
    return found.select("doc_id", "key", "item_id", "best.share", (~F.col("best.same")).alias("changed_values"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with their own columns."""
    leaks = benchmark_leaks(docs, benchmark).select("doc_id", "key").distinct()
    doc_id, key = _row_key(docs)
    return docs.join(leaks, doc_id.eqNullSafe(leaks["doc_id"]) & (key == leaks["key"]), "left_anti")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    found = benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.drop("key")

"""Remove lines that repeat an earlier line exactly or with one word changed.

Lines are compared by words, which single spaces divide. Two lines are one edit apart when one word is
replaced, added or missing. Exact copies are also found among lines of few words,
such as those of scripts written without spaces. Each line emits a hash for every way to leave out
one word; lines that are one edit apart share such a hash, or one line's hash
equals the other's whole. Per hash only the earliest line is aggregated, so a
template that fills millions of lines costs no more than its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.llm.frames import read_table, spare_name
from payrisk.sources.steps import BROADCAST_ROWS, settle, spread

MIN_WORDS = 5
MIN_CHARS = 10
LINE = ["line1", "line2"]


def _row_key(docs: DataFrame) -> list[Column]:
    text = docs["text"].cast("string")
    return [docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(docs["doc_id"], text).alias("key")]


def _lines(docs: DataFrame, min_words: int, min_chars: int) -> DataFrame:
    """doc_id, key, line_no (from 0), line, n (words, divided by single spaces) and the line's 128-bit hash."""
    rows = docs.select(*_row_key(docs), F.posexplode(F.split(docs["text"].cast("string"), "\n")).alias("line_no", "line"))
    rows = rows.withColumn("n", F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
    rows = rows.where((F.col("n") >= min_words) | (F.length("line") >= min_chars))
    return rows.select("*", F.xxhash64("line").alias("line1"), F.xxhash64(F.lit(1), "line").alias("line2"))


def _halves(line: Column, n: Column) -> Column:
    """Hashes of the first and the last half of a line; lines one edit apart share at least one."""
    hashes = []
    for length in (F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")):
        hashes.append(F.xxhash64(F.lit(0), length, F.call_function("substring_index", line, F.lit(" "), length)))
        hashes.append(F.xxhash64(F.lit(1), length, F.call_function("substring_index", line, F.lit(" "), -length)))
    return F.array_distinct(F.array(*hashes))


def _variants(lines: DataFrame) -> DataFrame:
    """line1, line2, first, gap, variant: the hash of the line without word `gap`, and of the whole line with gap -1.

    Hashes of words at their places are combined by exclusive or, so a line's
    variants cost two running values per word, however long it is.
    """
    words = lines.select(*LINE, "first", F.posexplode("words").alias("at", "word"))
    words = words.select(*LINE, "first", "at", F.xxhash64("word", "at").alias("here"), F.xxhash64("word", F.col("at") - 1).alias("moved"))
    line = Window.partitionBy(*LINE).orderBy("at")
    before = F.coalesce(F.bit_xor("here").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    moved_before = F.bit_xor("moved").over(line.rowsBetween(Window.unboundedPreceding, 0))
    moved_all = F.bit_xor("moved").over(Window.partitionBy(*LINE))
    gaps = words.select(*LINE, "first", F.col("at").alias("gap"), before.bitwiseXOR(moved_before).bitwiseXOR(moved_all).alias("variant"))
    whole = words.groupBy(*LINE).agg(F.first("first").alias("first"), F.bit_xor("here").alias("variant"))
    return gaps.unionByName(whole.withColumn("gap", F.lit(-1)))


def _one_edit(gap: Column, words: Column, other_gap: Column, other: Column) -> Column:
    """Whether two lines are equal once the words at the gaps (-1: none) are left out: at most one edit apart."""

    def without(line: Column, at: Column) -> Column:
        rest = F.concat(F.slice(line, F.lit(1), F.greatest(at, F.lit(0))), F.slice(line, at + 2, F.size(line)))
        return F.when(at < 0, line).otherwise(rest)

    return without(words, gap) == without(other, other_gap)


def near_copies(lines: DataFrame) -> DataFrame:
    """The lines (line1, line2) that are one edit away from an earlier one.

    lines has one row per distinct line: line1, line2, first (place of its first
    occurrence, with line1 and line2 as its last fields) and words.
    """
    variants = settle(_variants(lines))
    # Nearly all variants occur once; only the others go on to the shuffles with whole rows.
    common = variants.groupBy("variant").agg(F.count("*").alias("times")).where("times > 1").select("variant")
    variants = settle(variants.join(spread(settle(common)), "variant", "left_semi"))
    best = variants.groupBy("variant", "gap").agg(F.min("first").alias("earliest"))
    # A replaced word: both lines lack the word at the same place.
    swapped = variants.where("gap >= 0").join(best, ["variant", "gap"]).withColumn("other_gap", F.col("gap"))
    # A missing word: one line without a word is the whole other line.
    whole = best.where("gap = -1").select("variant", "earliest", F.col("gap").alias("other_gap"))
    added = variants.where("gap >= 0").join(whole, "variant")
    shorter = best.where("gap >= 0").groupBy("variant").agg(F.min(F.struct("earliest", "gap")).alias("low"))
    shorter = shorter.select("variant", "low.earliest", F.col("low.gap").alias("other_gap"))
    missing = variants.where("gap = -1").join(shorter, "variant")
    found = [x.where("earliest < first").select(*LINE, "gap", "earliest.line1", "earliest.line2", "other_gap") for x in (swapped, added, missing)]
    names = [*LINE, "gap", "other1", "other2", "other_gap"]
    pairs = found[0].toDF(*names).union(found[1].toDF(*names)).union(found[2].toDF(*names)).distinct()
    other = lines.select(F.col("line1").alias("other1"), F.col("line2").alias("other2"), F.col("words").alias("other_words"))
    pairs = pairs.join(lines.select(*LINE, "words"), LINE).join(other, ["other1", "other2"])
    return pairs.where(_one_edit(F.col("gap"), F.col("words"), F.col("other_gap"), F.col("other_words"))).select(*LINE).distinct()


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, key, gone: the numbers (from 0) of the lines of each document that repeat an earlier line.

    Lines are judged on the input, in the order of doc_id (null last) and line
    number: a line goes if any earlier line equals it or is one word edit away,
    whether that one stays or not. Lines with fewer than min_words words go only as
    exact copies, and stay if they also have fewer than min_chars characters.
    """
    rows = _lines(docs, min_words, min_chars)
    halves = F.when(F.col("n") >= min_words, _halves(F.col("line"), F.col("n")))
    marks = settle(rows.select("doc_id", "key", "line_no", *LINE, halves.alias("halves")))
    place = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), "key", "line_no", *LINE)
    lines = marks.groupBy(*LINE).agg(F.min(place).alias("first"), F.count("*").alias("times"), F.first("halves").alias("halves"))
    lines = settle(lines)

    halves = lines.select(*LINE, F.explode("halves").alias("half"))
    common = halves.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1").select("half")
    likely = halves.join(common, "half", "left_semi").select(*LINE).distinct().join(lines.select(*LINE, "first"), LINE)
    here = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), "key", "line_no", *LINE)
    likely = spread(settle(likely))
    texts = rows.select(here.alias("first"), F.split("line", " ").alias("words")).join(likely, "first").dropDuplicates(LINE)
    near = near_copies(settle(texts)).withColumn("near", F.lit(True))

    judged = lines.join(near, LINE, "left").where("times > 1 or near").select(*LINE, "first", "near")
    judged = spread(settle(judged))
    gone = marks.drop("halves").join(judged, LINE).where(F.col("near") | (place != F.col("first")))
    return settle(gone.groupBy("doc_id", "key").agg(F.collect_set("line_no").alias("gone")))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_chars: int = MIN_CHARS) -> DataFrame:
    """docs with repeated lines removed from text, and n_chars, if there is one, brought up to date.

    Every row stays, with an empty text if all its lines go; a null text stays
    null. Rows that agree in doc_id and text count as one document. All other
    columns are returned as they are.
    """
    gone = spread(repeated_lines(docs, min_words, min_chars), "size(gone)", 4 * BROADCAST_ROWS)
    hidden = spare_name(docs, "gone_lines")
    gone = gone.withColumnRenamed("gone", hidden)
    doc_id, key = _row_key(docs)
    joined = docs.join(gone, doc_id.eqNullSafe(gone["doc_id"]) & (key == gone["key"]), "left")
    lines = F.split(docs["text"].cast("string"), "\n")

    def kept(own: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(own) - 1), gone[hidden])
        return F.array_join(F.transform(places, lambda i: F.get(own, i)), "\n")

    # The one-element array binds the split lines to a variable; a plain expression is split again for every line.
    text = F.when(gone[hidden].isNull(), docs["text"]).otherwise(F.get(F.transform(F.array(lines), kept), F.lit(0)))
    columns = []
    for name in docs.columns:
        column = docs[name]
        if name == "text":
            column = text
        elif name == "n_chars":
            column = F.when(gone[hidden].isNull(), column).otherwise(F.length(text)).cast(docs.schema[name].dataType)
        columns.append(column.alias(name))
    return joined.select(*columns)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents"))

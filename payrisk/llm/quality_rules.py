"""Quality rules: text statistics with fixed limits and a calibrated n-gram classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payrisk.llm import text_arrays as ta
from payrisk.llm.frames import ids_and_texts, read_table
from payrisk.llm.ngram_features import SLOTS, Sample, as_sample, linear_scores, sample_features

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_QUALITY = 0.5
SAMPLE_ROWS = 4000


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression over hashed n-grams: P(good) = sigmoid(slope * score + shift)."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.shift, -30, 30)))


BLOCK_DOCS = 250


@dataclass(frozen=True)
class _Block:
    """Some documents of the sample: their slots and values in one row, and the document of each."""

    slots: np.ndarray
    values: np.ndarray
    rows: np.ndarray
    docs: slice

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.slots], minlength=self.docs.stop - self.docs.start)


def _blocks(sample: Sample) -> list[_Block]:
    out = []
    for first in range(0, len(sample), BLOCK_DOCS):
        part = sample[first : first + BLOCK_DOCS]
        rows = np.repeat(np.arange(len(part), dtype=np.int16), [len(x[1]) for x in part])
        slots, values = (np.concatenate([x[i] for x in part]) for i in (1, 2))
        out.append(_Block(slots, values, rows, slice(first, first + len(part))))
    return out


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make sigmoid(slope * score + shift) a probability, by Newton's method with a small ridge."""
    x = np.column_stack((scores, np.ones_like(scores)))
    good, bad = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - target * z).sum() + 5e-4 * ((w - [1, 0]) ** 2).sum())

    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (w - [1, 0]))
        # A full step can overshoot when the scores tell both labels apart.
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w -= step
        if np.abs(step).max() < 1e-9:
            break
    return max(float(w[0]), 1e-6), float(w[1])


def fit_quality(sample: Sample, steps: int = 150, penalty: float = 1e-6) -> QualityModel:
    """Fit on four fifths of the sample with class-balanced weights, calibrate on the rest.

    Without both labels in both parts there is nothing to learn; every text then gets probability 1.
    Works through the sample in blocks, so that it needs little more memory than the sample itself.
    """
    fold = np.arange(len(sample)) % 5 == 4
    y = np.array([x[0] for x in sample], dtype=np.float64)
    if any(len(set(y[f])) < 2 for f in (fold, ~fold)):
        return QualityModel(np.zeros(2 * SLOTS, np.float32), 1.0, 30.0)
    share = np.where(fold, 0, np.where(y == 1, 0.5 / (y[~fold] == 1).sum(), 0.5 / (y[~fold] == 0).sum()))
    blocks = _blocks(sample)
    weights, bias = np.zeros(2 * SLOTS), 0.0
    mean, spread = np.zeros(2 * SLOTS), np.zeros(2 * SLOTS)
    for step in range(1, steps + 1):
        slope, errors = penalty * weights, 0.0
        for block in blocks:
            p = 1 / (1 + np.exp(-np.clip(block.sums(weights) + bias, -30, 30)))
            error = share[block.docs] * (p - y[block.docs])
            slope += np.bincount(block.slots, block.values * error[block.rows], minlength=2 * SLOTS)
            errors += error.sum()
        bias -= errors
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-5)
    scores = np.concatenate([block.sums(weights) for block in blocks])
    return QualityModel(weights.astype(np.float32), *_calibrate(scores[fold], y[fold]))


def _per_text(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    running = np.concatenate(([0], np.cumsum(flags)))
    return running[cuts[1:]] - running[cuts[:-1]]


def _repeated(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For codes of the texts `owner`: which equal an earlier one of their text, and which occur there twice or more."""
    keys = ta.mix(codes + owner.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, many = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    many[order[1:]] |= same
    many[order[:-1]] |= same
    return again, many


_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80


def text_statistics(part: ta.Slice, found: ta.Words, running: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Rows of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words for the texts of a slice."""
    texts = len(part.bounds) - 1
    n_words = np.diff(found.cuts)
    chars = _per_text((_STARTS_CHAR & ~_IS_SPACE)[part.data], part.bounds)
    symbols = _per_text(_IS_SYMBOL[part.data], part.bounds)

    breaks = np.flatnonzero(part.data == 10)
    start = np.sort(np.concatenate((part.bounds[:-1], breaks + 1)), kind="stable")
    end = np.sort(np.concatenate((part.bounds[1:], breaks)), kind="stable")
    worded = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    start, end = start[worded], end[worded]
    owner = np.searchsorted(part.bounds, start, "right") - 1
    again, _ = _repeated(ta.span_hashes(running, start, end), owner)
    dup_lines = np.bincount(owner[again], minlength=texts)

    owner = np.repeat(np.arange(texts), n_words)
    windows = ta.gram_hashes(codes, 5)
    at = np.flatnonzero(owner[: len(windows)] == owner[len(owner) - len(windows) :])
    _, many = _repeated(windows[at], owner[at])
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, at[many], 1)
    np.add.at(edges, at[many] + 5, -1)
    repeat_words = _per_text(np.cumsum(edges[:-1]) > 0, found.cuts)
    return np.stack((n_words, chars, symbols, dup_lines, repeat_words)).astype(np.int64)


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge(docs: DataFrame, model: QualityModel, min_quality: float = MIN_QUALITY) -> DataFrame:
    """docs (with a string column text) plus the statistics, base_failed, quality (probability of a good text) and kept.

    base_failed: fewer than 10 words, or over 20% of the words lie in 5-word
    windows that occur twice or more. A null text counts as empty. The judged
    columns replace columns of the same names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = [*STATISTICS, "base_failed", "quality", "kept"]
    docs = docs.drop(*added)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch.column(place)):
                found = ta.words(part)
                running = ta.prefix_hashes(part.data)
                codes = ta.span_hashes(running, found.start, found.end)
                numbers = text_statistics(part, found, running, codes)
                quality = shared.value.probability(linear_scores(part, found, codes, shared.value.weights))
                failed = (numbers[0] < MIN_WORDS) | (100 * numbers[4] > MAX_REPEAT_PERCENT * numbers[0])
                rows = batch.slice(part.first, part.last - part.first)
                new = [*map(pa.array, numbers), pa.array(failed), pa.array(quality), pa.array(~failed & (quality >= min_quality))]
                yield pa.RecordBatch.from_arrays([*rows.columns, *new], names=[*rows.schema.names, *added])

    kinds = [*(f"{c} long" for c in STATISTICS), "base_failed boolean", "quality double", "kept boolean"]
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(", ".join(kinds)).fields])
    return docs.mapInArrow(run, schema)


def trained_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn labels.quality from at most `rows` labelled documents, in one task; the driver gets the weights alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit_quality(as_sample([row for batch in batches for row in batch.to_pylist()]))
        row = ([model.weights.tobytes()], [model.slope], [model.shift])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in row], names=["weights", "slope", "shift"])

    label = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label"))
    sample = sample_features(ids_and_texts(docs), label, rows).repartition(1)
    found = sample.mapInArrow(run, "weights binary, slope double, shift double").first()
    return QualityModel(np.frombuffer(found["weights"], np.float32), found["slope"], found["shift"])


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the limits and the classifier, with their own columns only.

    A null text counts as empty and goes; repeated rows stay or go together.
    """
    model = trained_model(docs, labels)
    judged = judge(docs.select(F.struct(*map(docs.__getitem__, docs.columns)).alias("row"), docs["text"].cast("string").alias("text")), model)
    return judged.where("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = trained_model(docs, read_table(spark, tables_dir, "labels"))
    return judge(ids_and_texts(docs), model).drop("text")

"""Hashed word and character n-grams of whole texts, and linear scores over them.

Slots 0..SLOTS-1 hold single words and word pairs, the next SLOTS hold runs of
three bytes. A text's two blocks are averaged separately, so that neither its
length nor the number of its characters per word outweighs the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm import text_arrays as ta

SLOT_BITS = 17
SLOTS = 1 << SLOT_BITS


def _word_slots(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def _byte_slots(data: np.ndarray) -> np.ndarray:
    if len(data) < 3:
        return np.zeros(0, np.int32)
    wide = data.astype(np.uint32)
    code = wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]
    return (code * np.uint32(0x9E3779B1) >> np.uint32(32 - SLOT_BITS)).astype(np.int32) + SLOTS


def _means(weights: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Mean of weights[start..end] for each pair of bounds, 0 where there is none."""
    running = np.concatenate(([0.0], np.cumsum(weights, dtype=np.float64)))
    end = np.minimum(np.maximum(end, start), len(weights))
    start = np.minimum(start, end)
    return (running[end] - running[start]) / np.maximum(end - start, 1)


def linear_scores(part: ta.Slice, found: ta.Words, codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each text of the slice, the sum of its three mean weights (words, word pairs, byte triples)."""
    a, b = found.cuts[:-1], found.cuts[1:]
    total = _means(weights[_word_slots(codes)], a, b)
    total += _means(weights[_word_slots(ta.gram_hashes(codes, 2))], a, b - 1)
    return total + _means(weights[_byte_slots(part.data)], part.bounds[:-1], part.bounds[1:] - 2)


def sparse_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its used slots and their values, so that slots times weights give linear_scores."""
    for part in ta.slices(column):
        found = ta.words(part)
        codes = ta.word_hashes(part, found)
        single, pairs, triples = _word_slots(codes), _word_slots(ta.gram_hashes(codes, 2)), _byte_slots(part.data)
        for a, b, c, d in zip(found.cuts[:-1], found.cuts[1:], part.bounds[:-1], part.bounds[1:]):
            blocks = [x for x in (single[a:b], pairs[a : max(a, b - 1)], triples[c : max(c, d - 2)]) if len(x)]
            if not blocks:
                yield np.zeros(0, np.int32), np.zeros(0, np.float32)
                continue
            slots, places = np.unique(np.concatenate(blocks), return_inverse=True)
            values = np.concatenate([np.full(len(x), 1 / len(x)) for x in blocks])
            yield slots, np.bincount(places, values).astype(np.float32)


SAMPLE_SCHEMA = "doc_id long, label int, slots binary, values binary"
Sample = list[tuple[int, np.ndarray, np.ndarray]]


def sample_features(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """doc_id, label, slots and values of at most `rows` labelled documents, chosen by a hash of their doc_id.

    labels has doc_id and label (0 or 1).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(sparse_features(batch.column(0)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1),
                    batch.column(2),
                    pa.array([x.tobytes() for x, _ in found], pa.binary()),
                    pa.array([x.tobytes() for _, x in found], pa.binary()),
                ],
                names=["doc_id", "label", "slots", "values"],
            )

    usable = labels.where("label in (0, 1) and doc_id is not null")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    found = docs.join(chosen, "doc_id").select("text", "doc_id", F.col("label").cast("int").alias("label"))
    return found.mapInArrow(run, SAMPLE_SCHEMA)


def as_sample(rows: list[dict]) -> Sample:
    """(label, slots, values) of rows of sample_features, in an order that does not depend on theirs."""
    rows = sorted(rows, key=lambda r: (r["doc_id"], r["label"], r["slots"], r["values"]))
    return [(r["label"], np.frombuffer(r["slots"], np.int32), np.frombuffer(r["values"], np.float32)) for r in rows]


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> Sample:
    """The sample on the driver; `rows` and the number of slots bound its size at any corpus size."""
    return as_sample(sample_features(docs, labels, rows).collect())

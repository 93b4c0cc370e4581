"""Quality classifier: learned vectors of hashed n-grams, averaged per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import text_arrays as ta
from payrisk.llm.frames import ids_and_texts, read_table
from payrisk.llm.ngram_features import SLOTS, labelled_sample, linear_scores

SAMPLE_ROWS = 4000
FOLDS, HELD_OUT = 4, 2
CUT = 0.7


def fit_vectors(sample: list[tuple[int, np.ndarray, np.ndarray]], size: int = 8, epochs: int = 12, rate: float = 8.0) -> tuple[np.ndarray, float]:
    """Train n-gram vectors and a two-class softmax by stochastic gradient descent.

    A document is the average of its n-grams' vectors. Both classes weigh the
    same, whatever their shares. Returns one weight per n-gram and a bias: the
    softmax of an average of vectors only depends on these, so scoring needs no
    vectors. With one class only, every weight is 0 and the bias states it.
    """
    labels = np.array([x[0] for x in sample], dtype=np.int64)
    shares = np.bincount(labels, minlength=2)
    if not shares.all():
        return np.zeros(2 * SLOTS, np.float32), float(np.sign(shares[1] - shares[0])) * 3
    random = np.random.default_rng(0)
    vectors = random.uniform(-1 / size, 1 / size, (2 * SLOTS, size)).astype(np.float32)
    output, bias = random.normal(0, 0.5, (2, size)).astype(np.float32), np.zeros(2, np.float32)
    weigh = len(labels) / (2 * shares)
    total, done = epochs * len(sample), 0
    for _ in range(epochs):
        for i in random.permutation(len(sample)):
            label, slots, values = sample[i]
            step = np.float32(rate * (1 - done / total) * min(weigh[label], 4))
            done += 1
            mean = values @ vectors[slots] / 3
            logits = output @ mean + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[label] -= 1
            back = error @ output
            output -= step * 0.05 * np.outer(error, mean)
            bias -= step * 0.01 * error
            vectors[slots] -= np.outer(values * (step / 3), back)
    return (vectors @ (output[1] - output[0]) / 3).astype(np.float32), float(bias[1] - bias[0])


def classify(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """doc_id and score of every row: the probability that its text is good; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch.column(1)):
                found = ta.words(part)
                logit = linear_scores(part, found, ta.word_hashes(part, found), shared.value) + bias
                score = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
                ids = batch.column(0).slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays([ids, pa.array(score)], names=["doc_id", "score"])

    return ids_and_texts(docs).mapInArrow(run, "doc_id long, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~fold)
    label = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label"))
    weights, bias = fit_vectors(labelled_sample(ids_and_texts(docs), label, SAMPLE_ROWS))
    scored = classify(docs, weights, bias)
    return scored.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))

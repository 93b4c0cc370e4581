"""Score whole documents with a gated recurrent language model trained on the corpus.

The network reads a document word by word and keeps its state to the end. It
predicts a class for the next word and, for frequent words, the word within its
class; other words share one class and are told apart by their counts. Tasks
train copies of one network on their own documents by truncated backpropagation
and the copies are averaged. Counts of all words are aggregated by Spark; only
a bounded number of frequent words is sent to the tasks, the rest are joined.
The number of classes, and of words in each, grows with the fourth root of the
vocabulary, so a larger corpus gets a larger output layer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import text_arrays as ta
from payrisk.llm.frames import read_table
from payrisk.llm.table_sums import SCHEMA, blocks_of, total_table
from payrisk.sources.steps import settle

FOLDS, HELD_OUT = 7, 2
HIDDEN = 16
FREQUENT = 1 << 18
LANES, WINDOW = 256, 24
WARM_DOCS = 2000
END = np.uint64(0x9E3779B97F4A7C15)



def class_count(vocabulary: int) -> int:
    """Number of word classes, which is also the number of words in each."""
    return 16 + math.ceil(vocabulary**0.25 / 2)


def _shapes(classes: int) -> dict[str, tuple[int, ...]]:
    return {
        "read": (4 * classes**2, 3 * HIDDEN),
        "keep": (HIDDEN, 3 * HIDDEN),
        "classes": (HIDDEN + 1, classes + 1),
        "words": (classes, HIDDEN + 1, classes),
    }


def unpack(flat: np.ndarray, classes: int) -> dict[str, np.ndarray]:
    """Views of the network's parameters in one flat array."""
    parts, at = {}, 0
    for name, shape in _shapes(classes).items():
        size = int(np.prod(shape))
        parts[name] = flat[at : at + size].reshape(shape)
        at += size
    return parts


def new_network(counts: np.ndarray, classes: int) -> np.ndarray:
    """Random weights; output biases start at the words' own frequencies. counts: words of the classes, then all others together."""
    flat = np.random.default_rng(0).normal(0, 0.1, sum(int(np.prod(s)) for s in _shapes(classes).values())).astype(np.float32)
    net = unpack(flat, classes)
    grouped = counts[:-1].reshape(classes, classes) + 0.5
    net["classes"][-1] = np.log(np.append(grouped.sum(axis=1), counts[-1] + 0.5) / (counts.sum() + 1))
    net["words"][:, -1] = np.log(grouped / grouped.sum(axis=1, keepdims=True))
    return flat


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _step(net: dict[str, np.ndarray], state: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """One word per lane: the new state, and what backpropagation needs."""
    seen, kept = net["read"][inputs], state @ net["keep"]
    gates = _sigmoid(seen[:, : 2 * HIDDEN] + kept[:, : 2 * HIDDEN])
    hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(seen[:, 2 * HIDDEN :] + reset * kept[:, 2 * HIDDEN :])
    return new + hold * (state - new), hold, reset, new, kept[:, 2 * HIDDEN :]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _outputs(net: dict[str, np.ndarray], states: np.ndarray, targets: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each target (its rank; all rarer words share the one after the last class); with slopes, also the error's slope by state."""
    classes = len(net["words"])
    group = targets // classes
    rows = np.arange(len(targets))
    chance = _log_softmax(states @ net["classes"][:-1] + net["classes"][-1])
    logs = chance[rows, group]
    back = None
    if slopes is not None:
        error = np.exp(chance)
        error[rows, group] -= 1
        slopes["classes"][:-1] += states.T @ error
        slopes["classes"][-1] += error.sum(axis=0)
        back = error @ net["classes"][:-1].T
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(classes + 1))
    for c in range(classes):
        own = order[cuts[c] : cuts[c + 1]]
        if not len(own):
            continue
        place = targets[own] % classes
        chance = _log_softmax(states[own] @ net["words"][c, :-1] + net["words"][c, -1])
        logs[own] += chance[np.arange(len(own)), place]
        if slopes is not None:
            error = np.exp(chance)
            error[np.arange(len(own)), place] -= 1
            slopes["words"][c, :-1] += states[own].T @ error
            slopes["words"][c, -1] += error.sum(axis=0)
            back[own] += error @ net["words"][c, :-1].T
    return logs, back


class Trainer:
    """Truncated backpropagation over windows of parallel lanes, with per-parameter step sizes."""

    def __init__(self, flat: np.ndarray, classes: int, rate: float) -> None:
        self.flat, self.classes, self.rate = flat.copy(), classes, rate
        self.net = unpack(self.flat, classes)
        self.spread = np.full(len(flat), 1e-6, np.float32)

    def window(self, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Learn from a window (time, lane); starts marks first words of documents, before which the state is empty."""
        slope = np.zeros_like(self.flat)
        slopes = unpack(slope, self.classes)
        before, kept = [], []
        for t in range(len(inputs)):
            state = np.where(starts[t][:, None], np.float32(0), state)
            before.append(state)
            state, *rest = _step(self.net, state, inputs[t])
            kept.append(rest)
        _, back = _outputs(self.net, np.concatenate(before), targets.ravel(), slopes)
        back = back.reshape(len(inputs), -1, HIDDEN)
        later = np.zeros_like(state)
        read = np.empty((len(inputs), inputs.shape[1], 3 * HIDDEN), np.float32)
        for t in range(len(inputs) - 1, -1, -1):
            hold, reset, new, kept_new = kept[t]
            by_new = later * (1 - hold) * (1 - new * new)
            by_hold = later * (before[t] - new) * hold * (1 - hold)
            by_reset = by_new * kept_new * reset * (1 - reset)
            read[t] = np.concatenate((by_hold, by_reset, by_new), axis=1)
            by_kept = np.concatenate((by_hold, by_reset, by_new * reset), axis=1)
            slopes["keep"] += before[t].T @ by_kept
            later = later * hold + by_kept @ self.net["keep"].T + back[t]
            later[starts[t]] = 0
        ids = inputs.ravel()
        order = np.argsort(ids, kind="stable")
        cuts = np.flatnonzero(np.concatenate(([True], np.diff(ids[order]) > 0)))
        slopes["read"][ids[order][cuts]] = np.add.reduceat(read.reshape(-1, 3 * HIDDEN)[order], cuts)
        slope /= inputs.size
        self.spread += slope * slope
        self.flat -= self.rate * slope / np.sqrt(self.spread)
        return state

    def learn(self, tokens: list[tuple[np.ndarray, np.ndarray]]) -> int:
        """Lay documents (inputs, targets) end to end, cut them into lanes and train on all windows."""
        inputs, targets = (np.concatenate(x) for x in zip(*tokens))
        starts = np.zeros(len(inputs), bool)
        starts[np.cumsum([0, *(len(x[0]) for x in tokens[:-1])])] = True
        lanes = max(1, min(LANES, len(inputs) // WINDOW))
        length = -(-len(inputs) // lanes)
        places = np.minimum(np.arange(length)[:, None] + np.arange(lanes) * length, len(inputs) - 1)
        state = np.zeros((lanes, HIDDEN), np.float32)
        for t in range(0, length, WINDOW):
            at = places[t : t + WINDOW]
            state = self.window(state, inputs[at], targets[at], starts[at])
        return len(inputs)


def score_documents(net: dict[str, np.ndarray], tokens: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Log10 probability of each document's targets; all documents advance together, each with its own state."""
    lengths = np.array([len(x[0]) for x in tokens])
    order = np.argsort(-lengths, kind="stable")
    starts = np.cumsum([0, *lengths[:-1]])[order]
    lengths = lengths[order]
    inputs, targets = (np.concatenate(x) for x in zip(*tokens))
    totals, state = np.zeros(len(tokens)), np.zeros((len(tokens), HIDDEN), np.float32)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0
    for t in range(lengths[0]):
        active = int(np.searchsorted(-lengths, -t, "left"))
        at = starts[:active] + t
        held.append((state[:active], targets[at]))
        waiting += active
        if waiting >= 1 << 14 or t == lengths[0] - 1:
            logs, _ = _outputs(net, np.concatenate([x for x, _ in held]), np.concatenate([x for _, x in held]))
            lanes = np.concatenate([np.arange(len(x)) for _, x in held])
            totals += np.bincount(lanes, logs, minlength=len(totals))
            held, waiting = [], 0
        state = _step(net, state[:active], inputs[at])[0]
    out = np.empty(len(tokens))
    out[order] = totals / np.log(10)
    return out


def _documents(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """Per slice, the hashes of each text's lower-case words and its end."""
    for part in ta.slices(column, lower=True):
        found = ta.words(part)
        codes = ta.word_hashes(part, found)
        yield [np.append(codes[a:b], END) for a, b in zip(found.cuts[:-1], found.cuts[1:])]


def word_counts(texts: DataFrame) -> DataFrame:
    """code (a word's hash) and n, over all texts; every text adds one end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = [d for part in _documents(batch.column(0)) for d in part]
            if docs:
                codes = np.sort(np.concatenate(docs))
                cuts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1], [True])))
                yield pa.RecordBatch.from_arrays([pa.array(codes[cuts[:-1]].view(np.int64)), pa.array(np.diff(cuts))], names=["code", "n"])

    return texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _frequent_words(counts: DataFrame, most: int) -> pd.DataFrame:
    """code and n of the words above the lowest count that at most `most` words reach, most frequent first.

    The limit comes from a small table of rounded counts, so that only the words themselves are brought together.
    """
    size = F.floor(F.log2("n") * 8)
    cut, total = 0, 0
    for row in counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).orderBy(F.desc("size")).collect():
        total += row["words"]
        if total > most:
            cut = row["size"] + 1
            break
    return counts.where(size >= cut).toPandas().sort_values(["n", "code"], ascending=[False, True])


class Vocabulary:
    """The most frequent words, sorted by hash, with counts and ranks, and the number of classes of the first of them."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, classes: int) -> None:
        self.classes = classes
        order = np.argsort(codes)
        self.codes, self.counts, self.ranks = codes[order], counts[order], order

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each code, len(codes) of the vocabulary if unknown, and its count, 0 if unknown."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        return np.where(known, self.ranks[at], len(self.codes)), np.where(known, self.counts[at], 0)

    def tokens(self, codes: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Network inputs (own rows for frequent words, shared ones for others) and targets."""
        named = self.classes**2
        shared = named + (codes % np.uint64(3 * named)).astype(np.int64)
        return np.where(ranks < named, ranks, shared), np.where(ranks < named, ranks, named)


def _trained(texts: DataFrame, words: Vocabulary, flat: np.ndarray, rate: float) -> np.ndarray:
    """Average of the copies that the tasks train on their own texts, weighted by words."""
    shared = texts.sparkSession.sparkContext.broadcast((words, flat))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, flat = shared.value
        trainer, seen = Trainer(flat, words.classes, rate), 0
        for batch in batches:
            for part in _documents(batch.column(0)):
                seen += trainer.learn([words.tokens(codes, words.find(codes)[0]) for codes in part])
        yield from blocks_of(np.append(trainer.flat.astype(np.float64), 1.0) * seen)

    total = total_table(texts.mapInArrow(train, SCHEMA), (len(flat) + 1,))
    return (total[:-1] / total[-1]).astype(np.float32) if total[-1] else flat


def score_corpus(docs: DataFrame, training: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """docs (doc_id, held_out, text) scored by a model learned from training (text).

    Adds n_tokens (words and one end), n_known (tokens that occur in training),
    train_tokens, base_score (log10 probability under add-one word counts) and
    score (log10 probability under the network), without text. Null texts have
    only an end. Every row is scored by itself, repeated ones too. Without
    training texts all words are unknown and the network is untrained.
    """
    training = training.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = settle(word_counts(training))
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = _frequent_words(counts, frequent)
    codes, often = top["code"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    classes = class_count(sums["v"])
    words, n_named = Vocabulary(codes, often, classes), classes**2
    named = np.zeros(n_named + 1)
    named[: min(n_named, len(often))] = often[:n_named]
    named[-1] = sums["n"] - named[:-1].sum()

    # Every text adds one end, so its count is that of the texts.
    texts = int(often[codes == END].sum()) or 1
    chosen = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1 << 40)) < int(min(1, WARM_DOCS / texts) * (1 << 40))
    flat = _trained(training.where(chosen).repartition(1), words, new_network(named, classes), 0.05)
    flat = _trained(training, words, flat, 0.02)
    shared = docs.sparkSession.sparkContext.broadcast((words, flat))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, flat = shared.value
        net = unpack(flat, words.classes)
        for batch in batches:
            found = [d for part in _documents(batch.column(2)) for d in part]
            if not found:
                continue
            sizes = np.array([len(d) for d in found])
            codes = np.concatenate(found)
            ranks, often = words.find(codes)
            cuts = np.cumsum(sizes)[:-1]
            inputs, targets = words.tokens(codes, ranks)
            scores = score_documents(net, list(zip(np.split(inputs, cuts), np.split(targets, cuts))))
            owner, logs, known = np.repeat(np.arange(len(found)), sizes), np.log10(often + 1), often > 0
            tail = known & (ranks >= n_named)
            rest = [codes[~known].view(np.int64), np.append(0, np.cumsum(np.bincount(owner[~known], minlength=len(found))))]
            columns = [
                *batch.columns[:2],
                pa.array(sizes),
                *(pa.array(np.bincount(owner, x, minlength=len(found)).astype(np.int64)) for x in (known, ranks >= n_named)),
                *(pa.array(np.bincount(owner, x, minlength=len(found))) for x in (logs, logs * tail)),
                pa.array(scores),
                pa.ListArray.from_arrays(pa.array(rest[1].astype(np.int32)), pa.array(rest[0])),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "held_out", "n_tokens", "known", "n_tail", "logs", "tail_logs", "network", "rare"]
    schema = "doc_id long, held_out boolean, n_tokens long, known long, n_tail long, logs double, tail_logs double, network double, rare array<long>"
    rows = docs.select("doc_id", "held_out", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    scored = settle(rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("code")).groupBy("row", "code").agg(F.count("*").alias("times"))
    rare = rare.join(counts, "code").groupBy("row").agg(F.sum("times").alias("times"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"))
    out = scored.drop("rare").join(rare, "row", "left").fillna(0, ["times", "more"])
    all_words = float(np.log10(sums["n"] + sums["v"] + 1))
    tail_words = float(np.log10(named[-1] + max(sums["v"] - n_named, 0) + 1))
    return out.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.col("times")).alias("n_known"),
        F.lit(int(sums["n"])).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("more") - F.col("n_tokens") * all_words).alias("base_score"),
        (F.col("network") + F.col("tail_logs") + F.col("more") - F.col("n_tail") * tail_words).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document; a seventh of the documents is held out from training."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), fold.alias("held_out"), "text")
    return score_corpus(docs, docs.where("not held_out"))

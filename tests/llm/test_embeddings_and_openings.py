"""Whitening, fingerprints and the prefix trie against plain Python on small invented rows."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.llm import order_minhash, prefix_trie, whitening
from payrisk.llm.eigen import leading_pairs


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_leading_pairs_match_numpy(size):
    a = np.random.default_rng(size).normal(size=(size + 3, size))
    a = a.T @ a
    values, vectors = leading_pairs(a, 4)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:4], rtol=1e-12)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-11 * values[0])


def test_equal_eigenvalues_give_an_orthonormal_basis():
    values, vectors = leading_pairs(np.diag([5.0, 5, 1, 5]), 4)
    assert np.allclose(values, [5, 5, 5, 1])
    assert np.allclose(vectors.T @ vectors, np.eye(4))


def _whitened(spark, rows, components=4):
    steps = whitening.stepped(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string, label int"))
    model = whitening.fit_whitening(steps, components)
    return model, {r["vec_id"]: r for r in whitening.whiten(steps, model).collect()} if model else {}


def test_whitening_counts_each_distinct_vector_once(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(60, 6)) * [5, 4, 3, 2, 1, 0]
    rows = [(i, [float(c) for c in v], "own", 1) for i, v in enumerate(vectors)]
    rows += [(100 + i, rows[7][1], None, None) for i in range(200)]
    odd = [None, [], [1.0, None, 1.0], [math.nan] * 6, [math.inf] * 6, [1e300] * 6, [1.0, 2.0]]
    rows += [(900 + i, v, None, None) for i, v in enumerate(odd)]
    model, got = _whitened(spark, rows)
    x = np.floor(256 * vectors)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert model.n == 60 and model.identity_error < 1e-10
    assert sorted(got) == [*range(60), *range(100, 300)]
    assert np.allclose(np.abs([got[i]["whitened"] for i in range(60)]), np.abs(white), atol=1e-9)
    assert got[150]["whitened"] == got[7]["whitened"]
    far = [int(((60 * v - x.sum(0)) ** 2).sum()) for v in x]
    assert [int(got[i]["deviation"]) for i in range(60)] == far


def test_whitening_of_nothing_and_of_one_vector(spark):
    assert _whitened(spark, [(1, None, None, None)]) == (None, {})
    model, got = _whitened(spark, [(1, [1.0, 2.0], None, None)] * 3)
    assert model.n == 1 and got[1]["whitened"] == [] and got[1]["deviation"] == 0


def _likeness(spark, texts):
    rows = order_minhash.with_fingerprint(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).cache()
    one, two = rows.select(F.col("doc_id").alias("i"), F.col("fingerprint").alias("a")), rows.select(F.col("doc_id").alias("j"), F.col("fingerprint").alias("b"))
    pairs = one.join(two, F.col("i") < F.col("j")).select("i", "j", order_minhash.likeness(F.col("a"), F.col("b")).alias("l"))
    return {(r["i"], r["j"]): r["l"] for r in pairs.collect()}


def test_fingerprints_fall_with_edits_and_with_moves(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(400)]
    text = " ".join(words)
    few = " ".join(w if i % 40 else "new" for i, w in enumerate(words))
    many = " ".join(w if i % 8 else "new" for i, w in enumerate(words))
    moved = " ".join(words[200:] + words[:200])
    got = _likeness(spark, [text, text, few, many, moved, "quite another text"])
    assert got[0, 1] == 1
    assert 1 > got[0, 2] > got[0, 3] > got[0, 5] == 0
    # The moved text keeps nearly all pieces, but half of all pairs change their order.
    assert 0.2 < got[0, 4] < 0.75


def test_fingerprints_see_repeats_long_words_and_unspaced_scripts(spark):
    got = _likeness(spark, ["la la la la", "la la la la la la", "x" * 3000 + "y" * 20, "x" * 3000 + "z" * 20, "漢字仮名交じり文" * 4, "漢字仮名交じり文" * 3 + "漢字仮名交じり分", "", None, " \n"])
    assert got[0, 1] < 1 and 0.5 < got[2, 3] < 1 and 0 < got[4, 5] < 1
    assert got[6, 7] == got[6, 8] == 1 and got[0, 6] == 0


def _trie(conversations):
    """Every node by plain enumeration of all openings."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, ids in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
            leaves[path[:depth]] += not children[path]
    out = set()
    for path, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if conversations[i] == path)
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((min(ids), len(path), parent, len(ids), children[path], leaves[path], saved[path], digest))
    return out


@pytest.mark.parametrize("shard_turns", [1_000_000, 40])
def test_prefix_trie_matches_enumeration(spark, shard_turns):
    # Invented chat turns: one opening is shared by half of all conversations, and many are the same throughout.
    draw = random.Random(8)
    said = [("user", "hi"), ("user", "héllo"), ("bot", "hi"), ("", ""), ("bot", "yes")]
    conversations = {i: tuple(draw.choices(said, k=draw.randint(0, 5))) for i in range(150)}
    conversations |= {i: (said[0], said[4], said[1]) for i in range(150, 400)}
    conversations[500] = tuple(said[:1] * 60)
    rows = [(c, n if n else None, *(x or None for x in t), 1) for c, turns in conversations.items() for n, t in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns.repartition(5), ids, shard_turns).collect()]
    assert len(got) == len(set(got)) and set(got) == _trie(conversations)


def test_prefix_trie_of_nothing(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0

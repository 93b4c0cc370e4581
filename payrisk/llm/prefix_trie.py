"""Shared openings of conversations as a trie with totals for every node.

A conversation becomes a path: 16 digest bytes for each turn. Spark sorts all
paths by range, ties by conversation, and hands every shard the paths at its
neighbours' ends. A node whose turns open such a path may go on in another
shard: these nodes form the skeleton, at most two paths for each shard. All
other nodes lie in one shard, which finishes them in a single pass over its
sorted paths. Skeleton nodes leave each shard as partial sums, which are added
up afterwards. Even if a third of all conversations are the same, they spread
over many shards, and only their ids reach the task that hashes them in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.session import checkpoint_root
from payrisk.sources.steps import settle, spread

DIGEST = 16
SHARD_TURNS = 1_000_000
PIECE_IDS = 1000
ROOT = b""


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path (digests of its turns in order, joined) and sizes (UTF-8 bytes of each text).

    Turns are ordered by turn, null first, ties by content. A null role or text
    counts as empty; rows without conv_id are left out. `conversations` may add
    conv_ids that have no turns.
    """
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where(turns["conv_id"].isNotNull()).select(
        turns["conv_id"].cast("long").alias("conv_id"),
        F.struct(turns["turn"].alias("turn"), digest.alias("digest"), F.octet_length(text).alias("size")).alias("at"),
    )
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(ids.distinct().select("conv_id", F.lit(None).cast(rows.schema["at"].dataType).alias("at")))
    ordered = F.sort_array(F.collect_list("at"))
    # A list of digests joined as text would not keep their bytes, so they are joined as hexadecimal digits.
    path = F.unhex(F.array_join(F.transform("at", lambda t: F.hex(t["digest"])), ""))
    return rows.groupBy("conv_id").agg(ordered.alias("at")).select("conv_id", path.alias("path"), F.col("at.size").alias("sizes"))


def _shared(a: bytes, b: bytes | None) -> int:
    """Number of turns that two paths have in common from the start; -1 without a second path."""
    if b is None:
        return -1
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * DIGEST] == b[: middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


@dataclass
class _Node:
    """An open node of a shard's pass: its own sums and what its finished children left to it."""

    depth: int
    size: int
    conv_id: int
    key: bytes | None
    carried: bool
    is_parent: bool = False
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list = field(default_factory=list)
    below: list = field(default_factory=list)


COLUMNS = "conv_id long, depth long, parent_key binary, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
SHARD_SCHEMA = f"{COLUMNS}, ends_sha256 string, key binary, shard int, piece int, ends string"
NODE_SCHEMA = f"{COLUMNS}, ends_sha256 string, key binary"


class _Shard:
    """One pass over the sorted paths of a shard."""

    def __init__(self, number: int, before: bytes | None, after: bytes | None) -> None:
        self.number, self.before, self.after = number, before, after
        self.open: list[_Node] = []
        self.done: list[tuple] = []
        self.last: bytes | None = None

    def _enter(self, path: bytes, depth: int, size: int, conv_id: int, skeleton: int, carried: int) -> None:
        key = None
        if depth <= skeleton:
            above = self.open[-1].key if depth else None
            key = hashlib.blake2b(above + path[(depth - 1) * DIGEST : depth * DIGEST], digest_size=DIGEST).digest() if depth else ROOT
        self.open.append(_Node(depth, size, conv_id, key, depth <= carried))

    def _close(self) -> None:
        node = self.open.pop()
        above = self.open[-1] if self.open else None
        goes_on = node.depth <= _shared(self.last, self.after)
        node.n_leaves += not node.is_parent and not goes_on
        node.saved += node.size * (node.n_convs - (not node.carried))
        if above is not None:
            above.is_parent = True
            above.n_convs += node.n_convs
            above.conv_id = min(above.conv_id, node.conv_id)
            above.n_children += not node.carried
            above.n_leaves += node.n_leaves
            above.saved += node.saved
        sums = (node.n_convs, node.n_children, node.n_leaves, node.saved)
        self.done += [(conv_id, depth, None, node.conv_id, *rest) for conv_id, depth, *rest in node.below]
        above_key = above.key if above is not None else None
        if node.key is not None:
            for piece, first in enumerate(range(0, max(len(node.ends), 1), PIECE_IDS)):
                ids = ",".join(map(str, node.ends[first : first + PIECE_IDS]))
                own = (0, 0, 0, 0) if piece else sums
                self.done.append((node.conv_id, node.depth, above_key, None, *own, None, node.key, self.number, piece, ids))
            return
        ends = hashlib.sha256(",".join(map(str, node.ends)).encode()).hexdigest()
        rest = (*sums, ends, None, None, None, None)
        if above_key is None:
            above.below.append((node.conv_id, node.depth, *rest))
        else:
            self.done.append((node.conv_id, node.depth, above_key, None, *rest))

    def add(self, conv_id: int, path: bytes, sizes: list[int]) -> None:
        keep = _shared(path, self.last)
        while len(self.open) > keep + 1:
            self._close()
        length = len(path) // DIGEST
        if len(self.open) <= length:
            carried = _shared(path, self.before)
            skeleton = max(0, carried, _shared(path, self.after))
            for depth in range(len(self.open), length + 1):
                self._enter(path, depth, sizes[depth - 1] if depth else 0, conv_id, skeleton, carried)
        node = self.open[-1]
        node.n_convs += 1
        node.conv_id = min(node.conv_id, conv_id)
        node.ends.append(conv_id)
        self.last = path

    def finish(self) -> None:
        while self.open:
            self._close()


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(","))])


def _added_up(rows: DataFrame) -> DataFrame:
    """One row for each skeleton node: its partial sums added, the ids of its last turns hashed piece by piece."""
    schema = _arrow(NODE_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, done = None, []

        def finished() -> tuple:
            return (conv_id, depth, parent, None, *sums, ends.hexdigest(), key)

        for batch in batches:
            for row in batch.to_pylist():
                if row["key"] != key:
                    if key is not None:
                        done.append(finished())
                    key, depth, parent, conv_id = row["key"], row["depth"], row["parent_key"], row["conv_id"]
                    sums, ends, first = [0] * 4, hashlib.sha256(), True
                conv_id = min(conv_id, row["conv_id"])
                sums = [a + row[c] for a, c in zip(sums, ("n_convs", "n_children", "n_leaves", "saved_tokens"))]
                if row["ends"]:
                    ends.update((row["ends"] if first else "," + row["ends"]).encode())
                    first = False
            if done:
                yield _batch(done, schema)
                done = []
        if key is not None:
            yield _batch([finished()], schema)

    dealt = rows.repartition("key").sortWithinPartitions("key", "shard", "piece")
    return dealt.mapInArrow(run, NODE_SCHEMA)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct opening (first turns, role and text) of the conversations, the empty one included.

    conv_id and depth name a node: the smallest conversation that opens so, and
    the number of turns. parent_conv_id names the node one turn shorter. n_convs
    counts the conversations that open so, n_children the nodes one turn longer,
    n_leaves the nodes below (or itself) that nothing continues. saved_tokens
    adds up, over the node and all below, the bytes of its last text once for
    every conversation but the first. ends_sha256 hashes the ids of the
    conversations that consist of these turns alone, rising, joined by commas.
    See conversation_paths for nulls, ties and conversations without turns; no
    conversations give no rows. A shard holds about `shard_turns` turns.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    paths = settle(conversation_paths(turns, conversations))
    total = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // shard_turns))
    # A checkpoint keeps the shards as they are, so that all later passes see the same ones.
    ranged = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    ranged = ranged.withColumn("shard", F.spark_partition_id())
    ends = sorted(tuple(r) for r in ranged.groupBy("shard").agg(F.min("path"), F.max("path")).collect())
    neighbours = {
        shard: (ends[i - 1][2] if i else None, ends[i + 1][1] if i + 1 < len(ends) else None) for i, (shard, _, _) in enumerate(ends)
    }
    shared = spark.sparkContext.broadcast(neighbours)
    schema = _arrow(SHARD_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = None
        for batch in batches:
            for row in batch.to_pylist():
                if walk is None:
                    before, after = (bytes(p) if p is not None else None for p in shared.value[row["shard"]])
                    walk = _Shard(row["shard"], before, after)
                walk.add(row["conv_id"], row["path"], row["sizes"])
            if walk is not None and walk.done:
                yield _batch(walk.done, schema)
                walk.done = []
        if walk is not None:
            walk.finish()
            yield _batch(walk.done, schema)

    found = settle(ranged.mapInArrow(run, SHARD_SCHEMA))
    skeleton = settle(_added_up(found.where("key is not null")))
    nodes = found.where("key is null").select(skeleton.columns).unionByName(skeleton)
    parents = spread(skeleton.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent")))
    below = nodes.where("parent_key is not null").join(parents, "parent_key")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return nodes.where("parent_key is null").select(columns).unionByName(below.withColumn("parent_conv_id", F.col("parent")).select(columns))
